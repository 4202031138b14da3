"""A classifier of text quality: naive Bayes features under a linear support vector machine.

A text is described by which n-grams it has: of three bytes, and of words that only
repeat what the text already said.  Each n-gram counts by the logarithm of the ratio
of its shares in good and bad texts.  A linear hinge-loss model on these, fitted by
dual coordinate descent, gives the margin, and a logistic curve fitted on rows left aside turns it into a probability.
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
from slocast.llm.words import mix, split_words, window_hashes, window_starts
from slocast.session import ship_package

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
# Labels that are used at most, picked by a hash of their id, so that they can go to the texts.
LABELS = 40_000
# Rows that the linear model is fitted on at most, picked by a hash of their text; the n-gram
# ratios come from all labelled rows.
SAMPLE_ROWS = 8_000
EPOCHS = 12
PENALTY = 1.0
REPEAT_RUNS = (4, 16, 64)   # lengths of n-grams of repeated words


@dataclass
class QualityModel:
    """Weights of the n-grams and the curve from margin to probability."""

    weight: np.ndarray   # share of an n-gram in the margin, before division by the text's norm
    square: np.ndarray   # share of an n-gram in the squared norm
    bias: float
    slope: float
    offset: float

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of texts, and the text and feature of every distinct n-gram, group by group."""
    for words in split_words(texts):
        data = words.data.astype(np.uint32)
        text = np.repeat(np.arange(words.n_texts), np.diff(words.text_at))
        codes = data[:-2] | data[1:-1] << 8 | data[2:] << 16 if len(data) > 2 else data[:0]
        within = text[:len(codes)] == text[len(text) - len(codes):]
        codes = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
        keys = [(text[:len(codes)].astype(np.uint64) << np.uint64(FEATURE_BITS) | codes)[within]]
        starts, owner = window_starts(words.bounds, 3), words.text_of_word()
        if len(starts):
            prints = window_hashes(words.hashes(), 3)[starts] ^ mix(owner[starts].astype(np.uint64) + np.uint64(1))
            _, first = np.unique(prints, return_index=True)
            again = np.ones(len(starts), np.int64)
            again[first] = 0
            sums = np.append(0, np.cumsum(again))
            for k, run in enumerate(REPEAT_RUNS):
                full = np.flatnonzero(sums[run:] - sums[:-run] == run) if len(starts) >= run else starts[:0]
                full = full[owner[starts[full]] == owner[starts[full + run - 1]]]
                keys.append(owner[starts[full]].astype(np.uint64) << np.uint64(FEATURE_BITS) | np.uint64(k))
        keys = np.unique(np.concatenate(keys))
        yield words.n_texts, (keys >> np.uint64(FEATURE_BITS)).astype(np.int64), \
            (keys & np.uint64(FEATURES - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each class have each n-gram, and at FEATURES how many there are."""
    totals, texts = np.zeros((2, FEATURES), np.int64), np.zeros(2, np.int64)
    for batch in batches:
        good, at = batch.column(1).to_numpy(zero_copy_only=False) > 0, 0
        texts += np.bincount(good, minlength=2)
        for n, text, feature in text_features(batch.column(0)):
            for label in (0, 1):
                totals[label] += np.bincount(feature[good[at + text] == label], minlength=FEATURES)
            at += n
    seen = np.flatnonzero(totals.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, FEATURES))]
                                     + [pa.array(np.append(totals[k][seen], texts[k])) for k in (0, 1)],
                                     names=["feature", "bad", "good"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for n, text, feature in text_features(batch.column(0)):
            at = np.searchsorted(text, np.arange(n + 1))
            packed += [feature[a:b].astype(np.uint32).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], names=["features", "label"])


def coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, costs: np.ndarray,
                       size: int, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of a linear hinge-loss model; rows are places and values of unit length."""
    weights, alpha, rng = np.zeros(size), np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, values = rows[i]
            slope = signs[i] * (weights[at] @ values) - 1
            new = min(max(alpha[i] - slope / (values @ values), 0.0), costs[i])
            if new != alpha[i]:
                weights[at] += (new - alpha[i]) * signs[i] * values
                alpha[i] = new
    return weights


def _curve(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, kept from running off to infinity."""
    x = np.stack([margin, np.ones(len(margin))], 1)
    n_good = good.sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (len(good) - n_good + 2))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def _share(rows: int, of: int) -> float:
    """Share of rows to pick by hash so that hardly ever more than ``rows`` come out."""
    return max(rows - 4 * rows**0.5, 0) / max(of, 1)


def _chance(column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(quoted(column), F.lit(1)), 1) / F.lit(2.0**63)


def with_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "label",
                rows: int = LABELS) -> DataFrame:
    """The documents that have a label, joined with it; of more than ``rows`` labels a random part is used.

    A document with several labels occurs once for each.  A column of ``docs`` called
    ``label_col`` is replaced, other columns of ``labels`` are left out.
    """
    picked = labels.where(_chance(id_col) < _share(rows, labels.count())).select(quoted(id_col), quoted(label_col))
    return docs.drop(label_col).join(F.broadcast(picked), id_col)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label",
        sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from texts with a label, 1 for good and 0 for bad; rows without either are left out.

    Without rows of both classes every text gets the share of good rows as its score,
    or a half if there are none.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(quoted(text_col)), F.col(quoted(label_col)).cast("int").alias("label")).dropna()
    counts = rows.mapInArrow(_count, "feature bigint, bad bigint, good bigint").groupBy("feature") \
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()   # FEATURES + 1 rows at most
    table = np.ones((2, FEATURES + 1))
    for k, name in enumerate(("bad", "good")):
        table[k][counts["feature"].to_numpy()] += counts[name].to_numpy()
    n_rows = table[:, FEATURES].sum() - 2
    table = table[:, :FEATURES]
    ratio = np.log(table[1] / table[1].sum()) - np.log(table[0] / table[0].sum())
    sample = rows.where(_chance(text_col) < _share(sample_rows, n_rows)).mapInArrow(_describe, "features binary, label int").toArrow()
    good = sample["label"].to_numpy() > 0
    if good.all() or not good.any():
        share = good.mean() if len(good) else 0.5
        odds = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0, odds)
    described = []
    for packed in sample["features"].to_pylist():
        at = np.frombuffer(packed, np.uint32)
        norm = np.sqrt((ratio[at] ** 2).sum()) or 1.0
        described.append((np.append(at, FEATURES), np.append(ratio[at] / norm, 1.0)))
    aside = np.arange(len(good)) % 5 == 4
    costs = PENALTY * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    use = np.flatnonzero(~aside)
    weights = coordinate_descent([described[i] for i in use], np.where(good, 1, -1)[use], costs[use], FEATURES + 1)
    check = np.flatnonzero(aside) if aside.sum() >= 50 else np.arange(len(good))
    margins = np.array([weights[described[i][0]] @ described[i][1] for i in check])
    slope, offset = _curve(margins, good[check])
    return QualityModel(weights[:-1] * ratio, ratio**2, float(weights[-1]), slope, offset)


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "score",
          keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct ``name`` whose ``value`` is the probability of good quality.

    Every row is scored by its whole text alone; null and empty texts get the score of
    a text without n-grams.  A column called ``name`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> list[pa.Array]:
        model, out = sent.value, [np.empty(0)]
        for n, text, feature in text_features(texts):
            norm = np.sqrt(np.bincount(text, model.square[feature], n))
            margin = np.bincount(text, model.weight[feature], n) / np.where(norm > 0, norm, 1) + model.bias
            out.append(model.probability(margin))
        return [pa.array(np.concatenate(out))]

    return add_results(docs, text_col, name, {"value": T.DoubleType()}, run, keep_text)
