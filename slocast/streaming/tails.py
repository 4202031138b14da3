"""Micro-batches of archive lines that go on where the one before ended.

What a stream has to know of the past is the last few records of each host.  Every micro-batch
leaves them in a table named after it and reads those of the one before, so the batch operators
work on a stream's records as they are, in parallel for one host too, and a micro-batch that is
run again after a failure does and leaves the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slocast import SLO_MS
from slocast.operators.archive import RECORD_COLUMNS, classify_lines, number_records
from slocast.operators.rollup import flag_slo
from slocast.sources.sinks import no_rows, stored

RECORD_SCHEMA = ("series_id string, seq bigint, ts timestamp, cpu double, mem double, violations bigint, mean bigint, "
                 "violation boolean")
# Lines are compared in blocks of this many consecutive line numbers, so that a host is split.
BLOCK_BITS = 17


def accept_in_order(lines: DataFrame, reached: DataFrame) -> DataFrame:
    """Records later than all accepted before them, in ``line_id`` order within their host.

    ``reached`` has ``series_id, reached``, the last time accepted earlier.  ``lines`` is read twice.
    """
    lines = lines.withColumn("_blk", F.shiftright("line_id", BLOCK_BITS))
    highest = lines.groupBy("series_id", "_blk").agg(F.max("ts").alias("_top"))
    before = Window.partitionBy("series_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    highest = highest.select("series_id", "_blk", F.max("_top").over(before).alias("_top")) \
        .join(reached, "series_id", "left").select("series_id", "_blk", F.greatest("_top", "reached").alias("_top"))
    earlier = Window.partitionBy("series_id", "_blk").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = lines.withColumn("_max", F.max("ts").over(earlier)).join(highest, ["series_id", "_blk"])
    latest = F.greatest("_max", "_top")
    return ranked.where(latest.isNull() | (F.col("ts") > latest)).drop("_blk", "_max", "_top")


def read_batch(like: DataFrame, folder: str, batch_id: int, schema: str) -> DataFrame:
    """What a micro-batch left below ``folder``; the one before the first left nothing."""
    spark = like.sparkSession
    return spark.read.schema(schema).parquet(f"{folder}/{batch_id}") if batch_id >= 0 else no_rows(spark, schema)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/{batch_id}")


def go_on(lines: DataFrame, batch_id: int, folder: str, keep: int, slo_ms: int = SLO_MS) -> DataFrame:
    """Numbered records of a micro-batch, after the last ``keep`` of each host from earlier ones.

    Adds ``done``, how many records the host had before this micro-batch: those of it have a higher ``seq``.
    A record that is not later than the last one of its host is left out.
    """
    fresh = stored(classify_lines(lines).where("kind = 'record'").drop("kind", "line"), "micro-batch")
    last = read_batch(lines, f"{folder}/last", batch_id - 1, RECORD_SCHEMA)
    reached = last.groupBy("series_id").agg(F.max("ts").alias("reached"), F.max("seq").alias("done"))
    accepted = stored(accept_in_order(fresh, reached.drop("done")), "accepted")
    done = F.coalesce("done", F.lit(0))
    numbered = flag_slo(number_records(accepted), slo_ms).select(*RECORD_COLUMNS).join(reached, "series_id", "left")
    rows = numbered.select("series_id", (F.col("seq") + done).alias("seq"), *RECORD_COLUMNS[2:], done.alias("done")) \
        .unionByName(last.join(reached.drop("reached"), "series_id"))
    rows = stored(rows, "records-and-last")
    newest = rows.groupBy("series_id").agg(F.max("seq").alias("newest"))
    write_batch(rows.join(newest, "series_id").where(F.col("seq") > F.col("newest") - keep).drop("done", "newest"),
                f"{folder}/last", batch_id)
    return rows
