"""Ranked search: the documents that fit each item of a stated set best, over the whole corpus.

Only the items' terms matter for a score, so each document is reduced to its bag of those and to
its relative length.  Documents that agree in both are one class, however many copies there are:
it is scored once, and the ranking takes its members in order of their ids.  Tasks keep the best
classes of each item, so little more than the results is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slocast.llm.batches import add_results, quoted
from slocast.llm.words import ALPHANUMERIC, ranges, split_words
from slocast.session import ship_package
from slocast.sources.sinks import stored

TOP = 50
# Items are searched in blocks of about this many bytes of text, as every task holds a block.
BLOCK_BYTES = 4 << 20
# Pairs of a class's term and an item that are added up at a time.
PAIRS = 2_000_000


@dataclass
class ItemTerms:
    """Terms of a block of items; a term is known by its 64-bit hash."""

    ids: pa.Array
    terms: np.ndarray      # sorted hashes
    first: np.ndarray      # place in items of each term's first item, and the end of the last
    items: np.ndarray      # items with the first term, with the second, ...

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> ItemTerms:
        item, term = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for words in split_words(texts, ALPHANUMERIC, lower=True):
            item.append(words.first_row + words.text_of_word())
            term.append(words.hashes())
        terms, number = np.unique(np.concatenate(term), return_inverse=True)
        pairs = np.unique(np.stack([number, np.concatenate(item)]), axis=1)
        return cls(ids, terms, np.searchsorted(pairs[0], np.arange(len(terms) + 1)), pairs[1])

    def bags(self, texts: pa.Array) -> list[pa.Array]:
        """Number of terms of each text, and its items' terms with their frequencies as pairs of 32-bit numbers."""
        lengths, bags = [pa.array([], pa.int64())], [pa.array([], pa.binary())]
        for words in split_words(texts, ALPHANUMERIC, lower=True):
            hashes = words.hashes()
            place = np.minimum(np.searchsorted(self.terms, hashes), max(len(self.terms) - 1, 0))
            known = self.terms[place] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
            keys, times = np.unique(words.text_of_word()[known] * len(self.terms) + place[known], return_counts=True)
            text, term = np.divmod(keys, max(len(self.terms), 1))
            ends = (8 * np.searchsorted(text, np.arange(words.n_texts + 1))).astype(np.int32)
            pairs = np.stack([term, times], 1).astype(np.uint32)
            lengths.append(pa.array(np.diff(words.bounds)))
            bags.append(pa.Array.from_buffers(pa.binary(), words.n_texts, [None, pa.py_buffer(ends), pa.py_buffer(pairs)]))
        return [pa.concat_arrays(lengths), pa.concat_arrays(bags)]


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and frequency of all entries of some bags."""
    sizes = pc.binary_length(bags).to_numpy(zero_copy_only=False) // 8
    joined = np.frombuffer(b"".join(bags.to_pylist()), np.uint32).reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), sizes), joined[:, 0], joined[:, 1]


def _count(n_terms: int):
    """Texts with each term; then, as two more numbers, texts that have any term at all, and all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            lengths = batch.column(0).to_numpy()
            totals[:n_terms] += np.bincount(_pairs(batch.column(1))[1], minlength=n_terms)
            totals[n_terms:] += [np.count_nonzero(lengths), lengths.sum()]
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["term", "n"])
    return run


def _best(rows: pa.Table, top: int) -> pa.Table:
    """The ``top`` classes of each item; of equal scores, those with the lowest ids."""
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("item", "ascending"), ("score", "descending"), ("first", "ascending")],
                                     null_placement="at_start"))
    item = rows["item"].to_numpy()
    return rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < top))


def _score(index: ItemTerms, weights: np.ndarray, top: int):
    """The classes of a task that fit each item best."""
    n_items, n_of = len(index.ids), np.diff(index.first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = None, np.ones(n_items, np.int64)
        for batch in batches:
            row, term, times = _pairs(batch.column(0))
            length = batch.column(1).to_numpy()[row]
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length))
            work = np.cumsum(np.bincount(row, n_of[term], len(batch)) + n_items)
            at = 0
            while at < len(batch):
                upto = max(at + 1, int(np.searchsorted(work, (work[at - 1] if at else 0) + PAIRS, "right")))
                a, b = np.searchsorted(row, [at, upto])
                n = n_of[term[a:b]]
                cells = np.repeat((row[a:b] - at) * n_items, n) + index.items[ranges(index.first[term[a:b]], n)]
                scores = np.zeros((upto - at) * n_items, np.int64)
                np.add.at(scores, cells, np.repeat(value[a:b], n))
                good = np.flatnonzero(scores.reshape(-1, n_items) >= least)
                members = batch.column(2).take(pa.array(at + good // n_items))
                found = pa.table({"item": good % n_items, "score": scores[good], "members": members,
                                  "first": pc.struct_field(pc.list_element(members, 0), 0)})
                best = _best(pa.concat_tables([best, found]) if best else found, top)
                item, score = best["item"].to_numpy(), best["score"].to_numpy()
                full = np.flatnonzero(np.bincount(item, minlength=n_items) == top)
                least[full] = score[np.searchsorted(item, full, "right") - 1]
                at = upto
        if best:
            ids = index.ids.take(best["item"].combine_chunks())
            yield from best.append_column("item_id", ids).select(["item_id", "item", "score", "members"]).combine_chunks().to_batches()
    return run


def _search_block(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, top: int) -> DataFrame:
    spark = docs.sparkSession
    block = items.toArrow()
    index = ItemTerms.of(block["item_id"].combine_chunks(), block["text"].combine_chunks())
    n_terms = len(index.terms)
    sent = spark.sparkContext.broadcast(index)
    bags = add_results(docs.select(F.col(quoted(id_col)).alias("doc_id"), F.col(quoted(text_col)).alias("text")), "text", "terms",
                       {"n": T.LongType(), "bag": T.BinaryType()}, lambda texts: sent.value.bags(texts), keep_text=False)
    bags = stored(bags.select("doc_id", "terms.*"), "search-bags")
    counts = bags.select("n", "bag").mapInArrow(_count(n_terms), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    totals = np.zeros(n_terms + 2, np.int64)
    for term, n in counts.collect():    # the terms of one block
        totals[term] = n
    n_docs, n_all = int(totals[-2]), int(totals[-1])
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in totals[:-2]], np.int64)
    relative = F.expr(f"50 + (50 * n * {n_docs}L) div {max(n_all, 1)}L").alias("length")
    alike = ["print", "length", "bag"]      # the hash only makes comparing cheap
    classes = bags.where(F.octet_length("bag") > 0).select("doc_id", "bag", relative) \
        .withColumn("print", F.xxhash64("length", "bag"))
    classes = classes.withColumn("turn", F.row_number().over(Window.partitionBy(*alike).orderBy("doc_id"))) \
        .where(F.col("turn") <= top).groupBy(*alike).agg(F.sort_array(F.collect_list(F.struct("doc_id"))).alias("members"))
    schema = T.StructType([T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("item", T.LongType()),
                           T.StructField("score", T.LongType()), T.StructField("members", classes.schema["members"].dataType)])
    found = classes.select("bag", "length", "members").mapInArrow(_score(index, weights, top), schema)
    first = Window.partitionBy("item").orderBy(F.desc("score"), F.col("members")[0])
    found = found.withColumn("turn", F.row_number().over(first)).where(F.col("turn") <= top) \
        .select("item_id", "item", "score", F.explode("members.doc_id").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", top: int = TOP,
           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item the ``top`` documents that share its terms, best first.

    ``items`` has ``item_id`` and ``text``.  Terms are runs of letters, digits and non-ASCII
    characters, A-Z taken as a-z.  Rare terms weigh more, repeated ones add less each time, and
    long documents need more of them.  Equal scores are ranked by id, nulls first.  Documents and
    items without terms, or with none in common, give no rows.  Repeated documents are ranked one
    by one; items that are equal in id and text are searched once.
    """
    ship_package(docs.sparkSession)
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        ranked = _search_block(docs, part, id_col, text_col, top)
        found = ranked if found is None else found.union(ranked)
    return found
