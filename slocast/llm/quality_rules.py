"""Rules that tell prose from junk by how its characters and words are distributed.

The corpus itself says what a language looks like: all documents of each language
are counted for its common words and for their shares of character classes, of
which the middle ones are averaged so that junk does not shape its own measure.  A
document is then compared with every language by Jensen-Shannon distance and
judged by the nearest one, so wrong language labels do no harm.  Documents of a language
with too little text to tell what it looks like are not compared.  Short documents
have uneven histograms by chance alone, so each comparison needs a minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slocast.llm.batches import add_results, quoted
from slocast.llm.words import ALPHANUMERIC, Words, covered, mix, split_words, window_hashes, window_starts
from slocast.session import ship_package
from slocast.sources.sinks import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# A word is common from this share of its language's words on, so a language has 200 at most.
COMMON_SHARE = 0.005
# Text it takes to tell what a language looks like, however large the rest of the corpus is.
MIN_LANGUAGE_WORDS, MIN_LANGUAGE_TEXTS = 10_000, 20

# Distances above which a document is unlike every language, and the words it takes to tell.
# Characters vary more in short texts, which are allowed SHORT_ALLOWANCE / sqrt(words) on top.
MAX_CHARACTER_DISTANCE, MIN_CHARACTER_WORDS, SHORT_ALLOWANCE = 0.12, 50, 0.6
MAX_WORD_DISTANCE, MIN_WORD_WORDS = 0.3, 100

# Shares of a class are counted in steps of a square-root scale, which is finer for rare classes.
# Of these the middle part is averaged, and each class gets SMOOTHING besides.
STEPS = 400
MIDDLE = 0.1, 0.8
SMOOTHING = 0.005

# Classes of characters, by their first byte: lower-case, capitals, digits, white space, sentence
# marks, other ASCII signs, and letters beyond ASCII.  Bytes inside a character have class 7.
CLASSES = 7
_CLASS = np.full(256, 5, np.uint8)
_CLASS[0x61:0x7B], _CLASS[0x41:0x5B], _CLASS[0x30:0x3A] = 0, 1, 2
_CLASS[[0x20, *range(0x09, 0x0E)]] = 3
_CLASS[[ord(c) for c in ".,;:?'\"()-"]] = 4
_CLASS[0xC0:] = 6
_CLASS[0x80:0xC0] = 7
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True

RESULT = {"n_words": T.LongType(), "word_chars": T.LongType(), "n_symbols": T.LongType(),
          "n_dup_lines": T.LongType(), "n_repeat_words": T.LongType(), "character_distance": T.DoubleType(),
          "word_distance": T.DoubleType()}


@dataclass
class Language:
    """What one language looks like: shares of character classes, and of common words and all others."""

    name: str
    classes: np.ndarray
    words: np.ndarray
    shares: np.ndarray


def _classes(words: Words) -> np.ndarray:
    """Characters of each class in each text."""
    text = np.repeat(np.arange(words.n_texts), np.diff(words.text_at))
    return np.bincount(text * 8 + _CLASS[words.data], minlength=words.n_texts * 8).reshape(-1, 8)[:, :CLASSES]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word, and each share of a character class, occurs in the languages of a batch."""
    for batch in batches:
        languages, index = np.unique(np.array(batch.column(0).to_pylist(), object).astype(str), return_inverse=True)
        shares = np.zeros((len(languages), CLASSES * (STEPS + 1)), np.int64)
        prints, owners = [], []
        for words in split_words(batch.column(1)):
            classes = _classes(words)
            step = np.rint(np.sqrt(classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)) * STEPS).astype(int)
            step += np.arange(CLASSES) * (STEPS + 1)
            owner = index[words.first_row:words.first_row + words.n_texts]
            np.add.at(shares, (owner[:, None], step), np.diff(words.bounds)[:, None] > 0)
        for words in split_words(batch.column(1), ALPHANUMERIC, lower=True):
            prints.append(words.hashes())
            owners.append(index[words.first_row + words.text_of_word()])
        prints, owners = np.concatenate(prints or [np.empty(0, np.uint64)]), np.concatenate(owners or [index[:0]])
        for k, language in enumerate(languages):
            found, counts = np.unique(prints[owners == k], return_counts=True)
            steps = np.flatnonzero(shares[k])
            n = len(found) + len(steps)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language]).take(pa.array(np.zeros(n, np.int32))),
                 pa.array(np.arange(n) < len(steps)),
                 pa.array(np.append(steps, found.view(np.int64))),
                 pa.array(np.append(shares[k][steps], counts))], names=["language", "is_class", "item", "n"])


def _middle_mean(steps: np.ndarray) -> float:
    """Mean share of the middle documents, from how many documents have each step."""
    upto = np.cumsum(steps) / max(steps.sum(), 1)
    weight = np.diff(np.clip(upto, *MIDDLE), prepend=MIDDLE[0])
    return float((weight * (np.arange(STEPS + 1) / STEPS) ** 2).sum() / (MIDDLE[1] - MIDDLE[0]))


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[Language]:
    """Histograms of each language that has enough text, from all documents that name one."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(quoted(lang_col)).cast("string"), F.col(quoted(text_col))).dropna()
    counts = stored(texts.mapInArrow(_count, "language string, is_class boolean, item bigint, n bigint")
                    .groupBy("language", "is_class", "item").agg(F.sum("n").alias("n")), "word-counts")
    # Every text with words has one share of each class.
    sizes = counts.groupBy("language").agg(F.sum(F.when(~F.col("is_class"), F.col("n"))).alias("size"),
                                           (F.sum(F.when(F.col("is_class"), F.col("n"))) / CLASSES).alias("texts"))
    large = sizes.where((F.col("size") >= MIN_LANGUAGE_WORDS) & (F.col("texts") >= MIN_LANGUAGE_TEXTS)).drop("texts")
    common = counts.join(F.broadcast(large), "language") \
        .where(F.col("is_class") | (F.col("n") >= COMMON_SHARE * F.col("size")))
    found: dict[str, tuple[dict, dict, int]] = {}
    for r in common.collect():
        found.setdefault(r.language, ({}, {}, r["size"]))[0 if r.is_class else 1][r.item] = r.n
    out = []
    for name, (classes, words, size) in sorted(found.items()):
        steps = np.array([classes.get(c, 0) for c in range(CLASSES * (STEPS + 1))]).reshape(CLASSES, -1)
        histogram = np.array([_middle_mean(x) for x in steps]) + SMOOTHING
        prints = np.array(sorted(words), np.int64)
        shares = np.array([words[p] for p in prints.tolist()], float) / size
        order = np.argsort(prints.view(np.uint64))
        out.append(Language(name, histogram / histogram.sum(), prints.view(np.uint64)[order],
                            np.append(shares[order], 1 - shares.sum())))
    return out


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row of counts from the reference; 1 for rows without any."""
    total = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(total, 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        b = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.where(total[:, 0] > 0, np.sqrt(np.maximum((a + b) / 2, 0)), 1.0)


def _nearest(distances: list[np.ndarray], n: int) -> np.ndarray:
    return np.min(distances, axis=0) if distances else np.zeros(n)


def _measure(languages: list[Language]):
    def base(words: Words) -> list[np.ndarray]:
        n, data = words.n_texts, words.data
        text = words.text_of_word()
        letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        word_chars = np.bincount(text, letters[words.end] - letters[words.start], n).astype(np.int64)
        symbols = np.append(0, np.cumsum(_SYMBOL[data]))[words.text_at]
        lines = np.zeros(n, np.int64)
        whole = data.tobytes()
        for i in range(n):
            seen = set()
            for line in whole[words.text_at[i]:words.text_at[i + 1]].split(b"\n"):
                if line in seen:
                    lines[i] += 1
                elif line and not line.isspace():
                    seen.add(line)
        repeated = np.zeros(len(text), bool)
        starts = window_starts(words.bounds, 3)
        if len(starts):
            prints = window_hashes(words.hashes(), 3)[starts] ^ mix(text[starts].astype(np.uint64) + np.uint64(1))
            _, which, often = np.unique(prints, return_inverse=True, return_counts=True)
            repeated = covered(len(text), starts[often[which] > 1], 3)
        return [np.diff(words.bounds), word_chars, np.diff(symbols), lines,
                np.bincount(text[repeated], minlength=n)]

    def common(words: Words) -> np.ndarray:
        prints, text, found = words.hashes(), words.text_of_word(), []
        for language in languages:
            k = len(language.words)
            which = np.searchsorted(language.words, prints)
            if k:
                which[which == k] = 0
                which = np.where(language.words[which] == prints, which, k)
            counts = np.bincount(text * (k + 1) + which, minlength=words.n_texts * (k + 1)).reshape(-1, k + 1)
            found.append(distance(counts, language.shares))
        return _nearest(found, words.n_texts)

    def run(texts: pa.Array) -> list[pa.Array]:
        rows, words_away = [], []
        for words in split_words(texts):
            classes = _classes(words)
            rows.append([*base(words), _nearest([distance(classes, x.classes) for x in languages], words.n_texts)])
        for words in split_words(texts, ALPHANUMERIC, lower=True):
            words_away.append(common(words))
        columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [np.empty(0)] * 6
        columns.append(np.concatenate(words_away) if words_away else np.empty(0))
        return [pa.array(c.astype(np.int64 if i < 5 else float)) for i, c in enumerate(columns)]
    return run


def measure_quality(docs: DataFrame, languages: list[Language], text_col: str = "text", name: str = "quality",
                    keep_text: bool = True, lang_col: str = "lang") -> DataFrame:
    """``docs`` with a struct ``name``: word, symbol and repetition counts, and two distances.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in stretches of three that the text has more than once.
    ``character_distance`` and ``word_distance`` are those from the nearest language; both
    are 0 without languages to compare with, and for documents that name a language which is
    not among ``languages``.  Null and empty texts have counts of 0 and
    distances of 1.  Every row is measured by itself.  A column called ``name`` is replaced.
    """
    measured = add_results(docs, text_col, name, RESULT, _measure(languages), keep_text)
    unknown = ~F.col(quoted(lang_col)).cast("string").isin([x.name for x in languages])
    found = F.col(quoted(name))
    return measured.withColumn(name, F.struct(*[
        F.when(unknown, 0.0).otherwise(found[c]).alias(c) if c.endswith("_distance") else found[c].alias(c)
        for c in RESULT]))


def base_failed(quality: Column) -> Column:
    """Too short, or mostly repetition."""
    return (quality["n_words"] < MIN_WORDS) \
        | (100 * quality["n_repeat_words"] > MAX_REPEAT_PERCENT * quality["n_words"])


def is_prose(quality: Column) -> Column:
    """Whether a document passes the plain rules and looks like some language."""
    odd_characters = (quality["n_words"] >= MIN_CHARACTER_WORDS) \
        & (quality["character_distance"] > MAX_CHARACTER_DISTANCE + SHORT_ALLOWANCE / F.sqrt(quality["n_words"]))
    odd_words = (quality["n_words"] >= MIN_WORD_WORDS) & (quality["word_distance"] > MAX_WORD_DISTANCE)
    return ~base_failed(quality) & ~odd_characters & ~odd_words
