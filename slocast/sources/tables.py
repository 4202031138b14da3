"""Explicit schemas of the input tables and a reader for a folder of them.

Each table is one Parquet file (or folder) named ``<table>.parquet`` below a
base folder.  Reading with a declared schema avoids inference and makes the
column types part of the job's interface.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Topic dumps: one row per stored message, as a Kafka consumer would see it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("line", T.StringType()),
])

PAGE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("request_type", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("reply", T.StringType()),
    T.StructField("session_end", T.BooleanType()),
])

PAGE_CAPTURE_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

HOST_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("instance_type", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

PAGE_KIND_SCHEMA = T.StructType([
    T.StructField("request_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("writes", T.BooleanType()),
])

# Tables the jobs write.
MESSAGE_TABLE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("series_id", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("cpu", T.IntegerType()), T.StructField("mem", T.IntegerType()),
    T.StructField("response_ms", T.LongType()), T.StructField("broker_ts", T.TimestampType()),
])
REJECT_TABLE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key_text", T.StringType()),
    T.StructField("value_text", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])
ARCHIVE_TABLE_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("line_id", T.LongType()), T.StructField("cpu", T.DoubleType()),
    T.StructField("mem", T.DoubleType()), T.StructField("violations", T.LongType()),
    T.StructField("mean", T.LongType()),
])
ROLLUP_TABLE_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("cpu", T.IntegerType()), T.StructField("mem", T.IntegerType()),
    T.StructField("summation", T.LongType()), T.StructField("count", T.LongType()),
    T.StructField("max", T.LongType()), T.StructField("violations", T.LongType()),
    T.StructField("mean", T.LongType()), T.StructField("violation", T.BooleanType()),
])
SCHEMAS = {
    "stat_messages": MESSAGE_SCHEMA,
    "response_messages": MESSAGE_SCHEMA,
    "rollup_archive": ARCHIVE_SCHEMA,
    "training_archive": ARCHIVE_SCHEMA,
    "page_requests": PAGE_REQUEST_SCHEMA,
    "page_captures": PAGE_CAPTURE_SCHEMA,
    "hosts": HOST_SCHEMA,
    "page_kinds": PAGE_KIND_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
