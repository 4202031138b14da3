"""Which language each word of a text is in, also where texts switch between languages.

Words are labelled by a linear-chain conditional random field.  A word speaks for a language by
its beginning, its end, the n-grams inside and, if it was seen often, by itself; learnt transitions
say how readily a text changes its language.  Forward-backward sums over all ways to label a
stretch of words give each word its chance of every language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slocast.llm.batches import add_results, quoted
from slocast.llm.words import ALPHANUMERIC, Words, mix, ranges, split_words
from slocast.session import ship_package

# The model is fitted on at most this many stretches of text, the same number for each language.
SAMPLE_STRETCHES = 4_000
# Languages that are learnt at most; of more, those with the most texts.
LANGUAGES = 64
# Words that are labelled together.  Longer texts are several stretches.
STRETCH = 64
# A sampled stretch has parts of about this many words in different languages.
PART = 16
FEATURE_BITS = 17
LEXICON_TIMES = 3      # words seen this often in the sample are features of their own
ROUNDS = 40
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Weights by feature and language, and of changing from one language to another."""

    languages: list[str]
    lexicon: np.ndarray        # sorted hashes of known words
    weights: np.ndarray        # hashed features, then the words of the lexicon
    transitions: np.ndarray


def word_features(words: Words, chosen: np.ndarray, lexicon: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the chosen words and, for each, which of these it belongs to.

    Beginnings and ends have up to four bytes, n-grams three.
    """
    start, length = words.start[chosen], (words.end - words.start)[chosen]
    data = np.append(words.data, np.zeros(4, np.uint8)).astype(np.uint64)
    owners, codes = [], []
    everyone = np.arange(len(chosen))
    for size in (1, 2, 3, 4):
        has = everyone[length >= size]
        for kind, at in enumerate((start[has], (start + length)[has] - size)):
            code = np.full(len(has), size << 1 | kind, np.uint64)
            for k in range(size):
                code = code << np.uint64(8) | data[at + k]
            owners.append(has)
            codes.append(code)
    counts = np.maximum(length - 2, 0)
    at = ranges(start, counts)
    owners.append(np.repeat(everyone, counts))
    codes.append(data[at] | data[at + 1] << np.uint64(8) | data[at + 2] << np.uint64(16) | np.uint64(1 << 40))
    hashed = (mix(np.concatenate(codes)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    place = np.minimum(np.searchsorted(lexicon, hashes), max(len(lexicon) - 1, 0))
    known = np.flatnonzero(lexicon[place] == hashes) if len(lexicon) else everyone[:0]
    return np.concatenate([hashed, (1 << FEATURE_BITS) + place[known]]), np.concatenate([*owners, known])


def evidence(model: LanguageModel, words: Words) -> np.ndarray:
    """What each word by itself says for each language."""
    hashes, first, again = np.unique(words.hashes(), return_index=True, return_inverse=True)
    features, owner = word_features(words, first, model.lexicon, hashes)
    out = np.stack([np.bincount(owner, weights[features], len(first)) for weights in model.weights.T], 1)
    return out[again]


def chances(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over stretches of scores ``(word, stretch, label)``.

    Returns each word's chances of the labels, how often labels are expected to follow each
    other, and the logarithm of each stretch's sum over all ways to label it.
    """
    steps, n, labels = scores.shape
    inside = np.arange(steps)[:, None] < lengths
    top = scores.max(axis=2, keepdims=True)
    emit = np.exp(scores - top)
    emit[~inside] = 1.0
    change, ones = np.exp(transitions), np.ones(labels)
    forward, scale = np.empty_like(emit), np.empty((steps, n))
    for t in range(steps):
        now = emit[t] * (forward[t - 1] @ change) if t else emit[t]
        scale[t] = now @ ones
        forward[t] = now / scale[t, :, None]
    backward, pairs = np.ones((n, labels)), np.zeros((labels, labels))
    posterior = np.empty_like(emit)
    for t in reversed(range(steps)):
        posterior[t] = forward[t] * backward
        if t:
            ahead = emit[t] * backward / scale[t, :, None]
            ahead[~inside[t]] = 0.0
            pairs += forward[t - 1].T @ ahead * change
            backward = ahead @ change.T
            backward[~inside[t]] = 1.0
    posterior /= (posterior @ ones)[:, :, None]
    total = np.where(inside, np.log(scale) + top[:, :, 0], 0.0).sum(axis=0)
    return posterior, pairs, total


def stretches(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of each stretch, for texts whose words end at ``bounds``."""
    sizes = np.diff(bounds)
    counts = -(-sizes // STRETCH)
    number = ranges(np.zeros(len(counts), np.int64), counts)
    return np.repeat(bounds[:-1], counts) + number * STRETCH, np.minimum(np.repeat(sizes, counts) - number * STRETCH, STRETCH)


def _places(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Word numbers by position and stretch; places after a stretch's end repeat its first word."""
    step = np.arange(lengths.max(initial=1))[:, None]
    return first + np.where(step < lengths, step, 0)


def label_words(model: LanguageModel, words: Words) -> np.ndarray:
    """Each word's chances of the languages."""
    first, lengths = stretches(words.bounds)
    places = _places(first, lengths)
    found = chances(evidence(model, words)[places], model.transitions, lengths)[0]
    return found.transpose(1, 0, 2)[np.arange(len(places)) < lengths[:, None]]


def fit_words(languages: list[str], texts: list[str], labels: np.ndarray) -> LanguageModel:
    """The most likely model for stretches of text whose words have these labels, joined, as numbers of languages."""
    groups = list(split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True))
    hashes, times = np.unique(np.concatenate([w.hashes() for w in groups]), return_counts=True)
    lexicon = hashes[times >= LEXICON_TIMES]
    size, k = (1 << FEATURE_BITS) + len(lexicon), len(languages)
    model = LanguageModel(languages, lexicon, np.zeros((size, k)), np.zeros((k, k)))
    parts, at = [], 0
    for words in groups:
        unique, one, again = np.unique(words.hashes(), return_index=True, return_inverse=True)
        features, owner = word_features(words, one, lexicon, unique)
        first, lengths = stretches(words.bounds)
        inside = np.arange(lengths.max(initial=1)) < lengths[:, None]
        label = labels[at:at + len(again)]
        follows = np.ones(len(label), bool)
        follows[first] = False
        told = np.zeros((k, k))
        np.add.at(told, (label[:-1][follows[1:]], label[1:][follows[1:]]), 1)
        parts.append((features, owner, len(unique), again, _places(first, lengths), lengths, inside, np.eye(k)[label], told))
        at += len(again)
    squares = [np.full((size, k), 1e-6), np.full((k, k), 1e-6)]
    for _ in range(ROUNDS):
        slopes = [-0.1 * model.weights, -0.1 * model.transitions]
        for features, owner, n, again, places, lengths, inside, truth, told in parts:
            alone = np.stack([np.bincount(owner, w[features], n) for w in model.weights.T], 1)
            found, pairs, _ = chances(alone[again][places], model.transitions, lengths)
            rest = truth - found.transpose(1, 0, 2)[inside]
            for j in range(k):
                slopes[0][:, j] += np.bincount(features, np.bincount(again, rest[:, j], n)[owner], size)
            slopes[1] += told - pairs
        for values, slope, square in zip((model.weights, model.transitions), slopes, squares, strict=True):
            square += slope**2
            values += 0.2 * slope / np.sqrt(square)
    return model


def _parts_of(texts: pa.Array, n: int) -> pa.Array:
    """Up to ``n`` parts of each text, spread evenly, as words with blanks between; very long words are left out."""
    out = []
    for words in split_words(texts, ALPHANUMERIC, lower=True):
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            some = min(n, -(-int(b - a) // PART))
            starts = [int(a + (b - a - PART) * (2 * i + 1) / (2 * some)) if b - a > PART else a for i in range(some)]
            spans = [[(words.start[i], words.end[i]) for i in range(s, min(s + PART, b))] for s in starts]
            out.append([b" ".join(words.data[x:y].tobytes() for x, y in span if y - x <= 64).decode(errors="ignore")
                        for span in spans])
    return pa.array(out, pa.list_(pa.string()))


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", sample: int = SAMPLE_STRETCHES) -> LanguageModel:
    """Learn from texts with a language; rows without either are left out.

    A random sample of at most ``sample`` stretches is used, spread evenly over the languages.  Texts
    are taken to be in one language each, so parts of different ones are put together to show the model
    what a change looks like.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(quoted(lang_col)).alias("lang"), F.col(quoted(text_col)).alias("text")).dropna()
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not sizes:
        return LanguageModel([], np.empty(0, np.uint64), np.zeros((1 << FEATURE_BITS, 0)), np.zeros((0, 0)))
    wanted = sample * STRETCH // PART // len(sizes)
    plan = {r["lang"]: (max(wanted - 4 * wanted**0.5, 1) / r["count"], -(-wanted // r["count"])) for r in sizes}
    shares = spark.createDataFrame([(lang, *v) for lang, v in plan.items()], "lang string, share double, n int")
    picked = rows.join(F.broadcast(shares), "lang").where(F.rand(0) < F.col("share"))
    most = max(n for _, n in plan.values())
    cut = add_results(picked, "text", "parts", {"texts": T.ArrayType(T.StringType())}, lambda texts: [_parts_of(texts, most)],
                      keep_text=False)
    cut = cut.select("lang", F.explode(F.slice("parts.texts", F.lit(1), F.col("n"))).alias("part")).where("part <> ''").toArrow()
    languages = sorted(plan, key=lambda x: x.encode())
    number = {lang: i for i, lang in enumerate(languages)}
    texts, labels = cut["part"].to_pylist(), np.array([number[x] for x in cut["lang"].to_pylist()], np.int64)
    order = np.random.default_rng(0).permutation(len(texts))
    each = STRETCH // PART
    joined = [" ".join(texts[i] for i in order[at:at + each]) for at in range(0, len(order), each)]
    return fit_words(languages, joined, np.repeat(labels[order], [texts[i].count(" ") + 1 for i in order]))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "language",
             keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct ``name``: ``value``, ``score`` and ``runs``.

    Words are runs of letters, digits and non-ASCII characters.  ``runs`` are the stretches of words in
    one language, in order, each with its ``language`` and number of words ``n_words``.  ``value`` is
    the language that most words speak for and ``score`` their mean chance of it, numbers left aside.
    Null and empty texts, and texts without a letter, are ``und`` with a score of 0; so is every text if
    nothing was learnt.  Rows are judged one by one.  A column called ``name`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = pa.array([*model.languages, UNKNOWN])
    run_type = T.ArrayType(T.StructType([T.StructField("language", T.StringType()), T.StructField("n_words", T.LongType())]))

    def run(texts: pa.Array) -> list[pa.Array]:
        model, k = sent.value, len(names) - 1
        value, score, runs = [np.empty(0, np.int64)], [np.empty(0)], [pa.array([], pa.list_(pa.struct([
            ("language", pa.string()), ("n_words", pa.int64())])))]
        for words in split_words(texts, ALPHANUMERIC, lower=True):
            found = label_words(model, words) if k and len(words.start) else np.zeros((len(words.start), 1))
            text = words.text_of_word()
            beyond_digits = np.append(0, np.cumsum(words.data > 0x39))
            counts = beyond_digits[words.end] > beyond_digits[words.start]
            votes = np.stack([np.bincount(text[counts], chance[counts], words.n_texts) for chance in found.T], 1)
            best = votes.argmax(axis=1)
            value.append(best if k else np.zeros(len(best), np.int64))
            score.append(votes[np.arange(len(best)), best] / np.maximum(np.bincount(text[counts], minlength=words.n_texts), 1))
            label = found.argmax(axis=1)
            starts = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (text[1:] != text[:-1]))[:len(label)])
            lengths = np.diff(np.append(starts, len(label)))
            runs.append(pa.ListArray.from_arrays(
                pa.array(np.searchsorted(starts, words.bounds), pa.int32()),
                pa.StructArray.from_arrays([names.take(pa.array(label[starts])), pa.array(lengths)], ["language", "n_words"])))
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        value = np.where(letters, np.concatenate(value), k)
        return [names.take(pa.array(value)), pa.array(np.where(letters, np.minimum(np.concatenate(score), 1.0), 0.0)),
                pa.concat_arrays(runs)]

    return add_results(docs, text_col, name, {"value": T.StringType(), "score": T.DoubleType(), "runs": run_type}, run, keep_text)
