"""Finding documents that contain benchmark items.

Every item is cut into windows of ``window`` words, and a document is hit where a
whole window occurs.  A window is a set of shingles all of which the document
must have, so the set join needs only a prefix of one shingle of each window when
shingles are ordered by rarity: its rarest in the corpus.  Places that have such a
shingle are checked for room (the window must start and end inside the
document) and then compared word by word.

Items are the stated query set: they go to the tasks in blocks of at most
``BLOCK_BYTES`` of text, so what is broadcast stays bounded however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slocast.llm.batches import add_results, free_name, quoted
from slocast.llm.words import (
    ALPHANUMERIC, Words, covered, ranges, split_words, window_hashes, window_starts,
)
from slocast.session import ship_package
from slocast.sources.sinks import stored

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
BLOCK_BYTES = 16 << 20
FILTER_BITS = 20

RESULT = {"n_words": T.LongType(), "n_hit": T.LongType(),
          "hits": T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])),
          "items": T.ArrayType(T.StringType())}


def prefix_length(shingles: int, shared: int) -> int:
    """How many of a set's rarest shingles must be looked up if ``shared`` of them have to occur."""
    return shingles - shared + 1


class Shingles:
    """A sorted set of shingle hashes with a bit table that turns most others away at once."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.may_have = np.zeros(1 << FILTER_BITS, bool)
        self.may_have[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known shingles, and which ones they are."""
        at = np.flatnonzero(self.may_have[hashes >> np.uint64(64 - FILTER_BITS)])
        which = np.searchsorted(self.hashes, hashes[at])
        which[which == len(self.hashes)] = 0
        same = self.hashes[which] == hashes[at] if len(self.hashes) else np.zeros(0, bool)
        return at[same], which[same]


@dataclass
class Windows:
    """Windows of one length and their shingles, as offsets into the words of the items."""

    size: int
    first: np.ndarray      # first word of each window
    item: np.ndarray       # its item
    width: int             # words in a shingle
    shingles: Shingles
    which: np.ndarray | None   # windows x shingles: places in ``shingles``, until the prefix is chosen
    # The prefix: for each shingle the windows to try, and where in the window it stands.
    post_at: np.ndarray | None = None
    post_window: np.ndarray | None = None
    post_offset: np.ndarray | None = None


class Items:
    """One block of benchmark items, ready for lookup."""

    def __init__(self, ids: list[str | None], texts: pa.Array, window: int):
        groups = list(split_words(texts, ALPHANUMERIC, lower=True))
        self.ids = ids
        self.data = np.concatenate([g.data for g in groups]) if groups else np.empty(0, np.uint8)
        shift = np.cumsum([0] + [len(g.data) for g in groups])
        self.start = np.concatenate([g.start + s for g, s in zip(groups, shift)] or [np.empty(0, np.int64)])
        self.end = np.concatenate([g.end + s for g, s in zip(groups, shift)] or [np.empty(0, np.int64)])
        self.hashes = np.concatenate([g.hashes() for g in groups] or [np.empty(0, np.uint64)])
        counts = np.concatenate([np.diff(g.bounds) for g in groups] or [np.empty(0, np.int64)])
        bounds = np.append(0, np.cumsum(counts))
        self.sizes: list[Windows] = []
        for size in np.unique(np.minimum(counts[counts > 0], window)).tolist():
            own = np.flatnonzero(counts == size if size < window else counts >= window)
            first = np.concatenate([np.arange(bounds[i], bounds[i + 1] - size + 1) for i in own])
            item = np.repeat(own, counts[own] - size + 1)
            width = min(SHINGLE_WORDS, size)
            all_shingles = window_hashes(self.hashes, width)
            hashes = all_shingles[first[:, None] + np.arange(size - width + 1)]
            shingles = Shingles(hashes)
            self.sizes.append(Windows(size, first, item, width, shingles, np.searchsorted(shingles.hashes, hashes)))

    def order_by_rarity(self, counts: list[tuple[int, int, int]]) -> None:
        """Keep of each window the prefix of its shingles that has to be looked up."""
        for k, windows in enumerate(self.sizes):
            often = np.zeros(len(windows.shingles.hashes), np.int64)
            mine = np.array([c[1:] for c in counts if c[0] == k], np.int64).reshape(-1, 2)
            often[mine[:, 0]] = mine[:, 1]
            n = windows.which.shape[1]
            rare_first = np.lexsort((windows.which, often[windows.which]), axis=1)[:, :prefix_length(n, n)]
            chosen = np.take_along_axis(windows.which, rare_first, 1).ravel()
            order = np.argsort(chosen, kind="stable")
            old = windows.shingles.hashes
            windows.shingles = Shingles(old[chosen])
            windows.post_at = np.append(np.flatnonzero(np.diff(chosen[order], prepend=-1)), len(order))
            windows.post_window = np.repeat(np.arange(len(windows.first)), rare_first.shape[1])[order]
            windows.post_offset = rare_first.ravel()[order]
            windows.which = None

    def _same_words(self, words: Words, at: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
        """Whether ``size`` words from ``at`` are those from ``first`` in the items, letter by letter."""
        a, b = (at[:, None] + np.arange(size)).ravel(), (first[:, None] + np.arange(size)).ravel()
        length = words.end[a] - words.start[a]
        same = length == self.end[b] - self.start[b]
        a, b, length, pair = a[same], b[same], length[same], np.flatnonzero(same)
        letters = words.data[ranges(words.start[a], length)] == self.data[ranges(self.start[b], length)]
        same[np.repeat(pair, length)[~letters]] = False
        return same.reshape(-1, size).all(axis=1)

    def find(self, words: Words) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Words at which windows occur, their items, and the windows' size."""
        hashes, found = words.hashes(), []
        for w in self.sizes:
            at, which = w.shingles.find(window_hashes(hashes, w.width))
            counts = np.diff(w.post_at)[which]
            posting = ranges(w.post_at[which], counts)
            window = w.post_window[posting]
            start = np.repeat(at, counts) - w.post_offset[posting]
            text = np.searchsorted(words.bounds, np.repeat(at, counts), "right") - 1
            room = (start >= words.bounds[text]) & (start + w.size <= words.bounds[text + 1])
            start, window = start[room], window[room]
            for k in range(w.size):
                same = hashes[start + k] == self.hashes[w.first[window] + k]
                start, window = start[same], window[same]
            same = self._same_words(words, start, w.first[window], w.size) if len(start) else slice(0)
            found.append((start[same], w.item[window[same]], w.size))
        return found

    def mark(self, texts: pa.Array) -> list[pa.Array]:
        n_words, n_hit, hits, items = [], [], [], []
        for words in split_words(texts, ALPHANUMERIC, lower=True):
            found = self.find(words)
            hit = np.zeros(len(words.start), bool)
            for start, _, size in found:
                hit |= covered(len(hit), start, size)
            sums = np.append(0, np.cumsum(hit))
            n_words += np.diff(words.bounds).tolist()
            own = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
            n_hit += own.tolist()
            spans, names = [[] for _ in own], [set() for _ in own]
            for i in np.flatnonzero(own):
                lo, hi = words.bounds[i], words.bounds[i + 1]
                edges = np.flatnonzero(np.diff(hit[lo:hi], prepend=False, append=False)).tolist()
                spans[i] = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
            for start, item, _ in found:
                text = np.searchsorted(words.bounds, start, "right") - 1
                for i, k in np.unique(np.stack([text, item], 1), axis=0).tolist() if len(start) else []:
                    if self.ids[k] is not None:
                        names[i].add(self.ids[k])
            hits += spans
            items += [sorted(x) for x in names]
        return [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(items, pa.list_(pa.string()))]


def _count(sizes: list[tuple[int, Shingles]]):
    """How often each shingle occurs in a batch of documents, for every width and its shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [np.zeros(len(shingles.hashes), np.int64) for _, shingles in sizes]
            for words in split_words(batch.column(0), ALPHANUMERIC, lower=True):
                hashes = words.hashes()
                for (width, shingles), total in zip(sizes, totals, strict=True):
                    _, which = shingles.find(window_hashes(hashes, width))
                    total += np.bincount(which, minlength=len(total))
            for k, total in enumerate(totals):
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(seen), k, np.int32)), pa.array(seen), pa.array(total[seen])],
                    names=["size", "shingle", "n"])
    return run


def _join_hits(a: Column, b: Column) -> Column:
    """Stretches of words that ``a`` or ``b`` covers, joined where they touch."""
    def add(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))) \
            .otherwise(F.concat(done, F.array(x)))
    return F.aggregate(F.array_sort(F.concat(a, b)), F.slice(a, 1, 0), add)


def _hits_only(sent):
    """Hits and items of those texts that have any, under the texts' digests."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, n_hit, hits, items = sent.value.mark(batch.column(1))
            hit = pc.greater(n_hit, 0)
            yield pa.RecordBatch.from_arrays([x.filter(hit) for x in (batch.column(0), hits, items)],
                                             names=["digest", "hits", "items"])
    return run


def _add_hits(marked: DataFrame, name: str, digest: str, found: DataFrame) -> DataFrame:
    """``marked`` with the hits that ``found`` has for the same texts added to its column ``name``."""
    more = free_name(marked, f"{name}_more")
    found = found.groupBy(F.col("digest").alias(digest)).agg(F.struct(
        F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items")).alias(more))
    own, other = F.col(quoted(name)), F.col(more)
    hits = _join_hits(own["hits"], other["hits"])
    joined = F.struct(
        own["n_words"].alias("n_words"),
        F.aggregate(hits, F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"]).alias("n_hit"),
        hits.alias("hits"), F.array_sort(F.array_union(own["items"], other["items"])).alias("items"))
    result = F.when(other.isNull(), own).otherwise(joined).alias(name)
    return marked.join(found, digest, "left").select(
        *[result if c == name else F.col(quoted(c)) for c in marked.columns if c != digest])


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", name: str = "contamination",
                       window: int = WINDOW_WORDS, keep_text: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``name``: ``n_words``, ``n_hit``, ``hits`` and ``items``.

    ``benchmark`` has ``item_id`` and ``text``.  Words are runs of letters, digits and
    non-ASCII characters, A-Z taken as a-z.  ``hits`` are the stretches of words inside
    occurring windows, ``n_hit`` counts their words, ``items`` names their items.  An
    item with fewer words than the window is one window; one without words is never
    found.  Null and empty texts have no words and no hits.  Rows are judged one by
    one, so repeated rows get the same result.  An item without an id marks words but
    is not named.  A column called ``name`` is replaced; all others stay as they are.

    Each block of items is a pass of its own over the texts, so that tasks hold one at a
    time.  Passes before the last keep only the hits, once for equal texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    text, digest, found = F.col(quoted(text_col)), free_name(docs, f"{name}_digest"), None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        part = part.distinct().toArrow()
        index = Items(part["id"].to_pylist(), part["text"], window)
        shingles = [(w.width, w.shingles) for w in index.sizes]
        counts = docs.select(text).mapInArrow(_count(shingles), "size int, shingle bigint, n bigint") \
            .groupBy("size", "shingle").agg(F.sum("n").alias("n"))
        index.order_by_rarity([tuple(r) for r in counts.collect()])
        sent = spark.sparkContext.broadcast(index)
        if block < blocks - 1:
            hits = docs.select(F.unhex(F.sha2(text, 256)), text).mapInArrow(
                _hits_only(sent), "digest binary, hits array<struct<start:bigint,end:bigint>>, items array<string>")
            hits = stored(hits.dropDuplicates(["digest"]), "contamination")
            found = hits if found is None else found.unionByName(hits)
    if found is not None:
        docs = docs.withColumn(digest, F.unhex(F.sha2(text, 256)))
    marked = add_results(docs, text_col, name, RESULT, lambda texts: sent.value.mark(texts), keep_text)
    return marked if found is None else _add_hits(marked, name, digest, found)


def is_contaminated(result: Column, percent: int = 5) -> Column:
    """Whether benchmark windows make up at least ``percent`` of a document's words."""
    return (result["n_hit"] > 0) & (100 * result["n_hit"] >= percent * result["n_words"])
