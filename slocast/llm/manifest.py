"""A manifest of a dataset: one digest for all rows, and a proof for each row that it belongs to it.

Rows are the leaves of one hash tree per group, and the roots of these trees are the leaves of
one more tree.  Builders take aligned blocks of leaves and append each node when its subtree is
complete.  A subtree of known size has a known number of nodes, so the place of any node in such
a log follows from its level and number, and proofs are read from the log without an index.  The
roots of blocks are the leaves of the next tier of builders, so no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slocast.functions.joins import broadcast_if_small
from slocast.llm.batches import quoted
from slocast.session import ship_package
from slocast.sources.sinks import stored

FAN_OUT = 8
# A builder's block has FAN_OUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 4
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values in order, each with its length in bytes, so that no two rows read alike."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.when(c.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat(*map(field, columns)), 256)


def proven_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _hash(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FAN_OUT), height + 1
    return height


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a subtree of ``levels`` levels above its leaves, each after those below it."""
    log, runs = [], [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves, 1):
        level = 0
        while True:
            log.append(node)
            runs[level].append(node)
            if level == levels or (len(runs[level]) < FAN_OUT and i < len(leaves)):
                break
            node = _hash(runs[level])
            runs[level].clear()
            level += 1
    return log


def place_in_log(level: int, number: int, leaves: int) -> int:
    """Where the log of a subtree with that many leaves has the node with this number on its level."""
    last = min((number + 1) * FAN_OUT**level, leaves) - 1    # the leaf that completes it
    place, rest = last + level, last // FAN_OUT
    while rest:
        place, rest = place + rest, rest // FAN_OUT
    return place


def read_proofs(log: list[str], leaves: int, levels: int, above: list) -> list[list]:
    """For each leaf its siblings before and after it, level by level, followed by ``above``."""
    paths = [above]
    for level in reversed(range(levels)):
        row = [log[place_in_log(level, i, leaves)] for i in range(-(-leaves // FAN_OUT**level))]
        first = [i - i % FAN_OUT for i in range(len(row))]
        paths = [[("".join(row[f:i]), "".join(row[i + 1:f + FAN_OUT])), *paths[i // FAN_OUT]]
                 for i, f in enumerate(first)]
    return paths


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves ``tree, key, digest, row`` with their place ``at`` in their tree and its size ``n``."""
    order = ["tree", "key", "digest", "tie"]    # ties are told apart, so that equal rows can be split
    ranged = leaves.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order) \
        .sortWithinPartitions(*order).withColumns({
            "part": F.spark_partition_id(),
            "rank": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
    ranged = stored(ranged.drop("key", "tie"), "manifest-leaves")
    sizes = ranged.groupBy("tree", "part").agg(F.count("*").alias("count"), F.min("rank").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("part")) - F.col("count")
    sizes = stored(sizes.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("count").over(tree).alias("n")),
                   "manifest-sizes")
    return ranged.join(broadcast_if_small(sizes), ["tree", "part"]) \
        .select("tree", (F.col("rank") + F.col("shift")).alias("at"), "n", "digest", "row")


def _build(leaves: DataFrame) -> DataFrame:
    """One row per block: ``tree, block, n, log, rows``, from ``tree, at, n, digest, row``."""
    block_levels, size = BLOCK_LEVELS, FAN_OUT**BLOCK_LEVELS

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        n = block["n"][0].as_py()
        log = append_log(block["digest"].to_pylist(), min(block_levels, _height(n)))
        rows = block["row"].combine_chunks()
        rows = rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1], "n": [n], "log": [log],
                         "rows": pa.LargeListArray.from_arrays([0, len(rows)], rows).cast(pa.list_(rows.type))})

    schema = T.StructType([T.StructField("tree", T.StringType()), T.StructField("block", T.LongType()),
                           T.StructField("n", T.LongType()), T.StructField("log", T.ArrayType(T.StringType())),
                           T.StructField("rows", T.ArrayType(leaves.schema["row"].dataType))])
    blocks = leaves.withColumn("block", F.floor(F.col("at") / size).cast("bigint"))
    return stored(blocks.groupBy("tree", "block").applyInArrow(build, schema), "manifest-log")


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """Logs of all builders, from the leaves up; a tree ends in the first tier that has one block of it."""
    size, tiers = FAN_OUT**BLOCK_LEVELS, []
    while True:
        tiers.append(_build(leaves))
        taller = tiers[-1].where(F.col("n") > size)
        if taller.isEmpty():
            return tiers
        leaves = taller.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / size).cast("bigint").alias("n"),
                               F.element_at("log", -1).alias("digest"), F.struct("block").alias("row"))


def _roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree, root`` of every tree."""
    size, found = FAN_OUT**BLOCK_LEVELS, None
    for tier in tiers:
        ended = tier.where(F.col("n") <= size).select("tree", F.element_at("log", -1).alias("root"))
        found = ended if found is None else found.union(ended)
    return found


def _proofs(tiers: list[DataFrame], onward: DataFrame | None = None) -> DataFrame:
    """``tree, leaf, row, proof`` for every leaf; ``onward`` has the way on from each ``tree``'s root."""
    block_levels, size = BLOCK_LEVELS, FAN_OUT**BLOCK_LEVELS
    proof_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                tree, block, n, log, above = (batch[c][i].as_py() for c in ("tree", "block", "n", "log", "above"))
                leaves, levels = min(size, n - block * size), min(block_levels, _height(n))
                proofs = read_proofs(log, leaves, levels, [(run["before"], run["after"]) for run in above])
                digests = [log[place_in_log(0, k, leaves)] for k in range(leaves)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * leaves, pa.string()), pa.array(digests, pa.string()), batch["rows"][i].values,
                     pa.array(proofs, proof_type)], names=["tree", "leaf", "row", "proof"])

    found, none = None, F.array().cast(PROOF)
    for tier_number, tier in reversed(list(enumerate(tiers))):
        above = none
        if found is not None:    # the leaves of the tier above are the blocks of this one
            found = found.select("tree", "row.block", F.col("proof").alias("up"))
            tier, above = tier.join(found, ["tree", "block"], "left"), F.coalesce("up", none)
        if onward is not None and tier_number == 0:
            tier, above = tier.join(onward.withColumnRenamed("proof", "on"), "tree"), F.concat(above, "on")
        schema = T.StructType([T.StructField("tree", T.StringType()), T.StructField("leaf", T.StringType()),
                               T.StructField("row", tier.schema["rows"].dataType.elementType),
                               T.StructField("proof", T.ArrayType(T.StructType([
                                   T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])))])
        found = tier.select("tree", "block", "n", "log", "rows", above.alias("above")).mapInArrow(read, schema)
    return found


@dataclass
class Manifest:
    """The logs of the groups' trees and of the tree over their roots, and the digest of everything."""

    groups: list[DataFrame]
    top: list[DataFrame]
    root: str | None    # None without rows


def build_manifest(leaves: DataFrame, digest_col: str, group_col: str, order_col: str) -> Manifest:
    """Hash trees over rows with a digest (see ``row_digest``), one for each value of ``group_col``.

    In a tree, rows follow each other by ``order_col``, nulls first, and rows that tie by digest, so
    the result doesn't depend on how the table is stored.  Trees follow each other by the bytes of
    their group, rows without one first.  Every row is a leaf, repeated ones too.  All columns stay
    with their leaf, so leave out long texts.
    """
    ship_package(leaves.sparkSession)
    group = F.col(quoted(group_col)).cast("string")
    rows = leaves.select(
        F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group)).alias("tree"), F.col(quoted(order_col)).alias("key"),
        F.col(quoted(digest_col)).alias("digest"), F.struct(*map(quoted, leaves.columns)).alias("row"))
    groups = _tiers(_numbered(rows))
    roots = _roots(groups).select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"),
                                  F.struct("tree").alias("row"))
    top = _tiers(_numbered(roots))
    root = _roots(top).first()
    return Manifest(groups, top, root and root["root"])


def prove_rows(manifest: Manifest) -> DataFrame:
    """Each row of the manifest with ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``proof`` has the siblings on the way from the leaf to the root, those before the row's own node
    and those after it joined; see ``proven_root``.  ``subroot`` is the root of the row's group.
    Columns with these names are replaced.
    """
    above = stored(_proofs(manifest.top).select("row.tree", F.col("leaf").alias("subroot"), "proof"), "manifest-roots")
    found = _proofs(manifest.groups, above.select("tree", "proof")).join(above.select("tree", "subroot"), "tree")
    added = {"leaf": F.col("leaf"), "subroot": F.col("subroot"), "root": F.lit(manifest.root), "proof": F.col("proof")}
    kept = [c for c in manifest.groups[0].schema["rows"].dataType.elementType.names if c.lower() not in added]
    return found.select(*[F.col("row")[c].alias(c) for c in kept], *[c.alias(name) for name, c in added.items()])
