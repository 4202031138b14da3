"""Ordered, per-series computations that stay parallel when one series is huge.

A window partitioned by ``series_id`` alone sends a whole series to one task,
so a host holding a third of all rows would stall the job.  The helpers here
split the ordered work into bounded pieces:

* ``number_rows``   -- 1-based row numbers via per-block counts and a prefix sum
                       over blocks, then ``row_number`` inside each block.
* ``running_sum``   -- the same two-level prefix scheme for cumulative sums.
* ``with_halo``     -- cut a numbered series into chunks of ``chunk_rows`` and
                       copy the few neighbouring rows each chunk needs, so that
                       look-behind/look-ahead windows (lag, lead, bounded frames)
                       run per ``(series_id, chunk)`` with exact results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 100_000
DEFAULT_BLOCK_SECONDS = 86_400

CHUNK = "_chunk"
HOME = "_home"


def time_block(ts: Column, seconds: int = DEFAULT_BLOCK_SECONDS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def number_rows(df: DataFrame, key: str, order: list[str], block: Column,
                out: str = "seq") -> DataFrame:
    """Add a 1-based row number per ``key`` in ``order``.

    ``block`` must be non-decreasing in ``order`` (e.g. the day of ``ts``).
    Rows are ranked inside each (key, block), and only the small per-block table
    is ordered per key to turn sizes into offsets.  ``df`` is read twice, so a
    costly one should be written before.
    """
    per_block = Window.partitionBy(key, "_blk")
    ranked = (df.withColumn("_blk", block)
                .withColumn("_r", F.row_number().over(per_block.orderBy(*order)))
                .withColumn("_n", F.count(F.lit(1)).over(per_block)))
    sizes = ranked.where(F.col("_r") == 1).select(key, "_blk", "_n")
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (ranked.join(offsets, [key, "_blk"])
                  .withColumn(out, (F.col("_base") + F.col("_r")).cast("bigint"))
                  .drop("_blk", "_base", "_r", "_n"))


def running_sum(df: DataFrame, key: str, order: list[str], block: Column,
                values: dict[str, Column]) -> DataFrame:
    """Add cumulative sums (inclusive of the current row) of ``values`` per ``key``.

    Same two-level scheme as ``number_rows``: sums within each (key, block),
    offsets from a prefix sum over the small per-block totals.
    """
    per_block = Window.partitionBy(key, "_blk")
    within = per_block.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = df.select("*", *[v.alias(f"_v_{k}") for k, v in values.items()]).withColumn("_blk", block)
    staged = staged.withColumn("_r", F.row_number().over(per_block.orderBy(*order)))
    for k in values:
        staged = staged.withColumn(f"_c_{k}", F.sum(f"_v_{k}").over(within)) \
                       .withColumn(f"_t_{k}", F.sum(f"_v_{k}").over(per_block))
    totals = staged.where(F.col("_r") == 1).select(key, "_blk", *[f"_t_{k}" for k in values])
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_blk", *[
        F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_b_{k}") for k in values])
    out = staged.join(offsets, [key, "_blk"])
    for k in values:
        out = out.withColumn(k, F.col(f"_b_{k}") + F.col(f"_c_{k}"))
    drop = ["_blk", "_r"] + [f"_{p}_{k}" for k in values for p in ("v", "c", "t", "b")]
    return out.drop(*drop)


def with_halo(df: DataFrame, seq: str = "seq", behind: int = 1, ahead: int = 0,
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assign rows to chunks of ``chunk_rows`` consecutive ``seq`` values, with halo copies.

    Each row appears once as a home row of its own chunk and once more in every
    other chunk whose home rows lie within ``behind`` rows after it or ``ahead``
    rows before it.  Window results are exact for home rows as long as frames
    reach at most ``behind`` rows back and ``ahead`` rows forward.
    """
    p = F.col(seq) - 1
    lo = F.floor((p - ahead) / chunk_rows).cast("bigint")
    hi = F.floor((p + behind) / chunk_rows).cast("bigint")
    home = F.floor(p / chunk_rows).cast("bigint")
    return (df.withColumn(CHUNK, F.explode(F.sequence(F.greatest(lo, F.lit(0)), hi)))
              .withColumn(HOME, F.col(CHUNK) == home))


def chunk_window(key: str = "series_id", seq: str = "seq"):
    return Window.partitionBy(key, CHUNK).orderBy(seq)


def home_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(HOME)).drop(CHUNK, HOME)
