"""The rollup archive: JSON lines of ``line_id, series_id, line``, one folder per UTC date.

``line`` is a rollup as published.  ``line_id`` rises with time within an append and from
one append to the next, so where a second was written again the later line has the
greater number, for batch and streaming readers alike.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slocast.functions.time import utc_date

LINES_SCHEMA = "line_id bigint, series_id string, line string"


def write_rollup_archive(wire: DataFrame, path: str, mode: str = "append", append: int | None = None) -> None:
    """Write rendered rollups (``series_id, ts, value``) as archive lines.

    ``append`` numbers the appends to one archive; the clock does if it is not given.
    """
    number = int(time.time()) if append is None else append
    line_id = F.lit(number << 32) + F.unix_seconds("ts")
    wire.select(line_id.alias("line_id"), "series_id", F.col("value").cast("string").alias("line"),
                utc_date(F.col("ts")).alias("date")).write.mode(mode).partitionBy("date").json(path)


def read_rollup_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Lines of an archive as ``line_id, series_id, line``, as a batch or as a file stream."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(LINES_SCHEMA + ", date date").json(path).drop("date")
