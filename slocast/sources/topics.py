"""Message topics: Kafka when a broker is configured, a Parquet topic dump otherwise.

The dump has the same columns a Kafka consumer sees (``key, value, topic,
partition, offset, timestamp``), which is also the layout of the recorded
input tables, so every job can run from a broker or from files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slocast.sources.tables import MESSAGE_SCHEMA


# A micro-batch over a topic dump reads about this much at most, however long the backlog is.
TRIGGER_BYTES = 1 << 30


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               stream: bool = True) -> DataFrame:
    """Subscribe to a Kafka topic (needs the spark-sql-kafka package on the classpath)."""
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", topic).option("startingOffsets", starting).option("includeHeaders", "true").load())
    return df.select("key", "value", "topic", "partition", "offset", "timestamp", "headers")


def batch_header(batch_id: int) -> Column:
    """Message headers that say which micro-batch published a message."""
    return F.array(F.struct(F.lit("batch").alias("key"), F.encode(F.lit(str(batch_id)), "UTF-8").alias("value")))


def published_once(messages: DataFrame, within: str = "1 hour") -> DataFrame:
    """Messages without those that a micro-batch published again when it was run again after a failure.

    These have the same key, value and batch number.  A stream remembers messages for the time ``within``
    after they were published, so the publisher has to be up again by then.
    """
    said = ["topic", "key", "value", "headers"]
    if not messages.isStreaming:
        return messages.dropDuplicates(said)
    return messages.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(said)


def stream_path(path: str) -> str:
    """File streams watch folders; a single ``.parquet`` file is watched through a glob."""
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def read_files_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Files below ``path`` as a stream; without a limit, all that are there make up one micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(stream_path(path))


def read_topic_dump(spark: SparkSession, path: str, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet topic dump, as a batch or as a file stream."""
    if not stream:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return read_files_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger, TRIGGER_BYTES)


def write_topic(df: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key``/``value`` rows to Kafka (batch)."""
    (df.select("key", "value", *[c for c in df.columns if c == "headers"]).write.format("kafka").option("kafka.bootstrap.servers", servers)
       .option("topic", topic).save())


def write_topic_dump(df: DataFrame, path: str, topic: str, mode: str = "append") -> None:
    """Append ``key``/``value`` rows to a Parquet topic dump (no broker offsets)."""
    (df.select(F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit(topic).alias("topic"))
       .write.mode(mode).parquet(path))
