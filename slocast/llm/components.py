"""Connected components of a distributed edge list.

Alternates two star operations until the edges stop changing: every node first
points its larger neighbours, then its smaller ones, at the smallest node it
knows.  Each step is a grouped minimum and a join, so a node with very many
neighbours is split like any skewed join key.  The steps are written tables in
the shared checkpoint folder, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slocast.sources.sinks import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Edges ``a, b`` (a > b) after pointing the neighbours of each node at the smallest one."""
    near = links
    if larger:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = stored(near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "component-minima")
    joined = near.join(lowest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a > b")
    return stored(moved.distinct(), "component-edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two bigint columns, any names).

    A component is named after its smallest node.  Loops and repeated edges
    change nothing; an edge with a null end only contributes its other end.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = stored(edges.select(a.cast("bigint").alias("a"), b.cast("bigint").alias("b")), "component-input")
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = _star(_star(links, larger=True), larger=False)
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    return nodes.join(links.withColumnsRenamed({"a": "node", "b": "component"}), "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))
