"""The aggregator service: a streaming per-second rollup of both topics.

A second is over once both topics have messages from more than the delay (6 s by default) later;
the slower topic counts, as the topics differ in size and one may be read ahead of the other.
Each micro-batch rolls up the seconds that it ends with the batch operators and leaves the
messages of the others in a table named after it, which the next one reads.  So what is kept
between micro-batches is a few seconds of messages, however large a backlog is.  Each second is
emitted once; messages that come after that are dropped, and the second is never revised.

Each micro-batch is written by ``foreachBatch`` into folders named after the
batch id (rollup table, JSON-lines archive, topic dump or Kafka), so a batch
replayed after a restart overwrites its own output and nothing is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slocast import SLO_MS
from slocast.functions.time import utc_date
from slocast.operators import messages as M
from slocast.operators import rollup as R
from slocast.session import scratch_path
from slocast.sources.archive import write_rollup_archive
from slocast.sources.tables import MESSAGE_TABLE_SCHEMA, REJECT_TABLE_SCHEMA, ROLLUP_TABLE_SCHEMA
from slocast.sources.topics import batch_header, read_topic_dump, write_topic, write_topic_dump
from slocast.sources.versioned import PartitionedTable, merge_batches, path_exists, remove_folder
from slocast.streaming.tails import read_batch, write_batch

ROLLUP_COLUMNS = ["series_id", "ts", "cpu", "mem", "summation", "count", "max", "violations", "mean",
                  "violation"]
LATEST_SCHEMA = "kind string, latest bigint"
# Partitions that a task writes side by side; beyond these it sorts its rows.
OPEN_FILES = 4
# What a rollup needs of a message.
MESSAGES = T.StructType([f for f in MESSAGE_TABLE_SCHEMA.fields if f.name not in ("topic", "broker_ts")])


def _is_over(latest: dict[str, int], delay: str) -> Column:
    """Whether a message's second is over, by the ``latest`` event second of each kind of message."""
    if len(latest) < 2:
        return F.lit(False)
    return F.col("ts") <= F.expr(f"timestamp_seconds({min(latest.values())}) - interval {delay} - interval 1 second")


def roll_up_batch(fresh: DataFrame, batch_id: int, folder: str, delay: str = "6 seconds", slo_ms: int = SLO_MS) -> DataFrame:
    """Rollups of the seconds that end with a micro-batch of typed messages; what the next one needs is kept in ``folder``.

    ``fresh`` is read several times.
    """
    before = read_batch(fresh, f"{folder}/latest", batch_id - 1, LATEST_SCHEMA)
    seen = fresh.groupBy("kind").agg(F.max(F.unix_seconds("ts")).alias("latest")).unionByName(before)
    write_batch(seen.groupBy("kind").agg(F.max("latest").alias("latest")), f"{folder}/latest", batch_id)
    after = read_batch(fresh, f"{folder}/latest", batch_id, LATEST_SCHEMA)
    was_over, is_over = (_is_over({r["kind"]: r["latest"] for r in at.collect()}, delay) for at in (before, after))
    messages = fresh.where(~was_over).unionByName(read_batch(fresh, f"{folder}/open", batch_id - 1, MESSAGES))
    write_batch(messages.where(~is_over), f"{folder}/open", batch_id)
    ended = messages.where(is_over)
    return R.rollup(ended.where("kind = 'sample'"), ended.where("kind = 'response'"), slo_ms)


def _serve_batch(out_dir: str, delay: str, servers: str | None, topic: str, then: Callable[[DataFrame, int], None] | None):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"batch_id={batch_id}"
        # Parsed once; each kind of message is then read by itself.
        # A task has messages of few kinds and days, so it keeps their files open instead of sorting by them.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
        staged = scratch_path(spark, "arrived")
        batch.write.partitionBy("kind").parquet(staged)
        fresh = spark.read.schema(MESSAGES).parquet(staged)
        roll_up_batch(fresh, batch_id, f"{out_dir}/state", delay).withColumn("date", utc_date(F.col("ts"))) \
            .write.mode("overwrite").partitionBy("date").parquet(f"{out_dir}/rollups/{part}")
        remove_folder(spark, staged)    # made above
        rollups = spark.read.schema(ROLLUP_TABLE_SCHEMA).parquet(f"{out_dir}/rollups/{part}").select(*ROLLUP_COLUMNS)
        body = F.to_json(F.struct(
            F.unix_seconds("ts").alias("timestamp"), "cpu", "mem", "summation", "count", "max", "violations", "mean"))
        wire = rollups.select("series_id", "ts", F.encode("series_id", "UTF-8").alias("key"), body.alias("value"),
                              batch_header(batch_id).alias("headers"))
        write_rollup_archive(wire, f"{out_dir}/archive/{part}", mode="overwrite", append=batch_id)
        if servers:
            write_topic(wire, servers, topic)
        else:
            write_topic_dump(wire, f"{out_dir}/topic/{part}", topic, mode="overwrite")
        if then:
            then(rollups, batch_id)
    return run


def start_rollup_service(spark: SparkSession, stats_path: str, responses_path: str, out_dir: str,
                         checkpoint: str, delay: str = "6 seconds", available_now: bool = True,
                         servers: str | None = None, topic: str = "aggregate",
                         max_files_per_trigger: int | None = None):
    """Start the service over topic dumps; returns the StreamingQuery."""
    stats = read_topic_dump(spark, stats_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    resp = read_topic_dump(spark, responses_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    return serve_rollups(stats, resp, out_dir, checkpoint, delay, available_now, servers, topic)


def reject_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The malformed messages that ``start_reject_sink`` kept."""
    return PartitionedTable(spark, path, REJECT_TABLE_SCHEMA, time_col="broker_ts")


def start_reject_sink(stats: DataFrame, responses: DataFrame, path: str, checkpoint: str):
    """Keep each malformed message of two streams once in the table at ``path``; returns the StreamingQuery."""
    columns = REJECT_TABLE_SCHEMA.names
    rejects = M.classify_stat_messages(stats).select(*columns).unionByName(
        M.classify_response_messages(responses).select(*columns)).where("reason is not null")
    return rejects.writeStream.foreachBatch(merge_batches(reject_table(stats.sparkSession, path), M.MESSAGE_ID)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def serve_rollups(stats: DataFrame, responses: DataFrame, out_dir: str, checkpoint: str, delay: str = "6 seconds",
                  available_now: bool = True, servers: str | None = None, topic: str = "aggregate",
                  then: Callable[[DataFrame, int], None] | None = None):
    """Start the service over two streams of messages, such as ``read_topic`` gives; returns the StreamingQuery.

    ``then`` gets the rollups of each micro-batch and its number after they are published.  A
    micro-batch that is run again after a restart has the same number and the same rollups.
    """
    writer = (M.typed_messages(stats, responses).select(*MESSAGES.names).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_serve_batch(out_dir, delay, servers, topic, then)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_service_rollups(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rollups written so far by a service writing to ``out_dir``."""
    if not path_exists(spark, f"{out_dir}/rollups"):
        return spark.createDataFrame([], ROLLUP_TABLE_SCHEMA)
    return spark.read.parquet(f"{out_dir}/rollups").select(*ROLLUP_COLUMNS)
