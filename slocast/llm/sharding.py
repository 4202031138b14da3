"""A uniform shuffle of documents into shards of equal size.

Rows are first put in random order within their partitions.  How many rows each
partition gives to each shard is then drawn from the multivariate hypergeometric
distribution, as if all rows had been dealt from one shuffled deck, so shard sizes
are exact before any row moves.  One exchange brings the rows to their shards, where
they are ordered anew.  The matrix of partitions by shards is the only thing the
driver holds; it is no larger than the size table it keeps of any such exchange.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slocast.functions.joins import broadcast_if_small
from slocast.llm.batches import packed_rows, quoted
from slocast.sources.sinks import stored

# A shard is put in order in blocks of about this many rows, each by a task of its own.
BLOCK_ROWS = 5_000
# The matrix goes to all tasks up to this size; a larger one is joined like any table.
MATRIX_BYTES = 256 << 20
# Numpy's generator takes fewer rows than this.
GENERATOR_ROWS = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are good, for any numbers of rows, by inverting the distribution around its middle."""
    total = good + bad
    least, most = max(0, drawn - bad), min(drawn, good)
    middle = min(max((drawn + 1) * (good + 1) // (total + 2), least), most)
    spread = int(12 * (drawn * (good / total) * (bad / total)) ** 0.5) + 12
    k = np.arange(max(least, middle - spread), min(most, middle + spread), dtype=float)
    # Each chance follows from the one before, so no large factorials are needed.
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    chances = np.append(0.0, np.cumsum(steps))
    chances = np.cumsum(np.exp(chances - chances.max()))
    return int(max(least, middle - spread) + np.searchsorted(chances, rng.random() * chances[-1], "right"))


def communication_matrix(partitions: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition gives to each shard; shard sizes differ by one at most.

    The rows of all partitions are halved again and again, and each time it is drawn how many rows of
    every shard come from the first half.
    """
    if not partitions:
        return np.zeros((0, shards), np.int64)
    rng, total = np.random.default_rng(seed), sum(partitions)
    upto = np.append(0, np.cumsum(partitions, dtype=np.int64))
    counts = np.full((1, shards), total // shards, np.int64)
    counts[0, :total % shards] += 1
    edges = np.array([0, len(partitions)])
    while len(edges) <= len(partitions):
        cut = (edges[:-1] + edges[1:]) // 2
        drawn, left = upto[cut] - upto[edges[:-1]], counts.sum(axis=1)
        first = np.empty_like(counts)
        for s in range(shards):
            good, others = counts[:, s], left - counts[:, s]
            small = (good < GENERATOR_ROWS) & (others < GENERATOR_ROWS)
            first[small, s] = rng.hypergeometric(good[small], others[small], drawn[small])
            for i in np.flatnonzero(~small):
                first[i, s] = hypergeometric(rng, int(good[i]), int(others[i]), int(drawn[i]))
            drawn, left = drawn - first[:, s], others
        counts = np.stack([first, counts - first], 1).reshape(-1, shards)
        edges = np.append(np.stack([edges[:-1], cut], 1).reshape(-1), edges[-1])
        keep = np.diff(edges) > 0    # half of a single partition is nothing
        counts, edges = counts[keep], np.append(edges[:-1][keep], edges[-1])
    return counts


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard``, 0 to ``shards`` - 1, and ``slot``, its place there, from 0 without gaps.

    Every row goes somewhere, whatever its values; repeated rows are dealt one by one, like all
    others.  The numbers of rows of two shards differ by one at most, so with fewer rows
    than shards some stay empty.  Columns called ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    # A row's place in the table tells equal rows apart.
    key = F.xxhash64(F.lit(seed), quoted(id_col), quoted(text_col), F.monotonically_increasing_id())
    local = docs.select(packed_rows(docs), key.alias("key")).sortWithinPartitions("key").withColumns({
        "part": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
    local = stored(local, "shuffled-partitions")
    sizes = sorted(tuple(r) for r in local.groupBy("part").count().collect())
    upto = communication_matrix([n for _, n in sizes], shards, seed).cumsum(axis=1)
    cuts = stored(spark.createDataFrame([(part, row.tolist()) for (part, _), row in zip(sizes, upto, strict=True)],
                                        "part int, upto array<bigint>"), "communication-matrix")
    per_shard = -(-sum(n for _, n in sizes) // shards)
    blocks = max(1, -(-per_shard // BLOCK_ROWS))
    again = F.xxhash64(F.lit(seed + 1), "key", "part", "rank")
    placed = local.join(broadcast_if_small(cuts, MATRIX_BYTES), "part").withColumns({
        "shard": F.size(F.filter("upto", lambda x: x <= F.col("rank"))), "again": again,
    }).drop("upto").withColumn("block", F.shiftright(F.shiftrightunsigned("again", 33) * F.lit(blocks), 31))
    counts = stored(placed.groupBy("shard", "block").count(), "shard-blocks")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    offsets = stored(offsets, "shard-offsets")
    # Blocks are ranges of the new random order, so their orders one after another are that of the shard.
    turn = F.row_number().over(Window.partitionBy("shard", "block").orderBy(F.shiftrightunsigned("again", 1), "part", "rank"))
    return placed.join(broadcast_if_small(offsets), ["shard", "block"]) \
        .withColumn("slot", (F.col("before") + turn - 1).cast("bigint")).select("row.*", "shard", "slot")
