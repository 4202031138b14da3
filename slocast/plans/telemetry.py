"""Jobs over the raw topic dumps: parsing, quarantine and per-second rollups.

Every function takes the session and the folder holding the input tables and
returns a DataFrame; jobs whose purpose is to persist a table write it below
an output folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slocast import SLO_MS
from slocast.functions.time import epoch_seconds, to_minute
from slocast.operators import archive as A
from slocast.operators import evaluate as E
from slocast.operators import messages as M
from slocast.operators import quality as Q
from slocast.operators import rollup as R
from slocast.operators.requests import request_facts, request_latencies
from slocast.session import scratch_path
from slocast.sources.archive import write_rollup_archive
from slocast.sources.sinks import split_rejects, stored, write_by_date, write_table
from slocast.sources.tables import read_table
from slocast.sources.topics import write_topic, write_topic_dump

ROLLUP_COLUMNS = ["series_id", "ts", "cpu", "mem", "summation", "count", "max", "violations",
                  "mean", "violation"]


def parse_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed host samples, one row per valid message; the others are kept in the table's rejected part."""
    messages = M.classify_stat_messages(read_table(spark, tables_dir, "stat_messages"))
    return M.valid_stats(split_rejects(messages, F.col("reason").isNotNull(), "stats").where("not rejected"))


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request latencies, one row per valid message; the others are kept in the table's rejected part."""
    messages = M.classify_response_messages(read_table(spark, tables_dir, "response_messages"))
    return M.valid_responses(split_rejects(messages, F.col("reason").isNotNull(), "responses").where("not rejected"))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages of both topics with the reason they were refused."""
    return M.message_rejects(read_table(spark, tables_dir, "stat_messages"),
                             read_table(spark, tables_dir, "response_messages"))


def latest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cpu/mem reading per host and second, last arrival winning."""
    samples = M.parse_stats(read_table(spark, tables_dir, "stat_messages"), dedupe=False)
    return R.latest_stats(samples, with_counts=True)


def response_rollup(spark: SparkSession, tables_dir: str, slo_ms: int = SLO_MS) -> DataFrame:
    """Per host and second latency statistics (0 ms replies not counted)."""
    resp = M.parse_responses(read_table(spark, tables_dir, "response_messages"), dedupe=False)
    return R.response_rollup(resp, slo_ms=slo_ms)


def rollup_frame(spark: SparkSession, tables_dir: str, slo_ms: int = SLO_MS,
                 keep_zeros: bool = False) -> DataFrame:
    """The per-second rollup as a lazy DataFrame (no side effects)."""
    samples = M.parse_stats(read_table(spark, tables_dir, "stat_messages"), dedupe=False)
    resp = M.parse_responses(read_table(spark, tables_dir, "response_messages"), dedupe=False)
    return R.rollup(samples, resp, slo_ms=slo_ms, keep_zeros=keep_zeros)


def run_batch_rollup(spark: SparkSession, tables_dir: str, out_dir: str,
                     slo_ms: int = SLO_MS) -> DataFrame:
    """Rollup over the whole message history, persisted.

    Writes ``<out_dir>/message_rejects`` (quarantine) and ``<out_dir>/rollups``
    partitioned by UTC date, then returns the rollup table as written.
    """
    stat_raw = read_table(spark, tables_dir, "stat_messages")
    resp_raw = read_table(spark, tables_dir, "response_messages")
    write_table(M.message_rejects(stat_raw, resp_raw), f"{out_dir}/message_rejects")
    write_by_date(rollup_frame(spark, tables_dir, slo_ms), f"{out_dir}/rollups")
    return spark.read.parquet(f"{out_dir}/rollups").select(*ROLLUP_COLUMNS)


def batch_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the persisted batch rollup into a fresh folder and return its table."""
    return run_batch_rollup(spark, tables_dir, scratch_path(spark, "batch_rollup"))


def rollup_keep_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup variant counting 0 ms replies and keeping zero-cpu seconds."""
    return rollup_frame(spark, tables_dir, keep_zeros=True)


def message_dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic row, message, copy, valid, rejected and same-value counts."""
    return Q.message_dedup_audit(read_table(spark, tables_dir, "stat_messages"),
                                 read_table(spark, tables_dir, "response_messages"))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of messages per topic and host."""
    return Q.late_message_report(
        M.parse_stats_with_broker_time(read_table(spark, tables_dir, "stat_messages")),
        M.parse_responses_with_broker_time(read_table(spark, tables_dir, "response_messages")))


def sample_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of seconds without a host sample."""
    samples = M.parse_stats(read_table(spark, tables_dir, "stat_messages"), dedupe=False)
    return Q.sample_gaps(R.latest_stats(samples, with_counts=False))


def host_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series sending samples, latencies, both or neither, against the inventory."""
    return Q.host_coverage(read_table(spark, tables_dir, "hosts"),
                           M.parse_stats(read_table(spark, tables_dir, "stat_messages")),
                           M.parse_responses(read_table(spark, tables_dir, "response_messages")), rollup_frame(spark, tables_dir))


def hourly_host_slo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly SLO summary per host."""
    return Q.hourly_host_slo(rollup_frame(spark, tables_dir))


def worst_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hosts with most violating seconds."""
    return Q.worst_hosts(rollup_frame(spark, tables_dir))


def role_slo_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violating seconds per host role and hour."""
    return Q.role_slo_summary(rollup_frame(spark, tables_dir), read_table(spark, tables_dir, "hosts"))


def minute_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-host, per-minute latency percentiles."""
    return Q.minute_latency_percentiles(M.parse_responses(read_table(spark, tables_dir, "response_messages")))


def evaluate_rollups_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup, number, stand-in score, alarm, label and report per host from live messages."""
    # Written once, as numbering and reporting each read it again.
    rollups = stored(rollup_frame(spark, tables_dir).select(
        "series_id", "ts", F.col("cpu").cast("double").alias("cpu"), "violation"), "rollups")
    records = stored(A.number_records(rollups), "numbered-rollups")
    scored = E.stand_in_score(records)
    return E.evaluate_per_series(scored, E.label_all(scored))


def rollup_wire(rollups: DataFrame) -> DataFrame:
    """Rollups in the rollup topic's wire format: host key and one JSON object per second."""
    body = F.to_json(F.struct(
        epoch_seconds(F.col("ts")).alias("timestamp"), "cpu", "mem", "summation", "count", "max",
        "violations", "mean"))
    return rollups.select("series_id", "ts", F.encode("series_id", "UTF-8").alias("key"), body.alias("value"))


def publish_rollups_to(spark: SparkSession, tables_dir: str, out_dir: str,
                       servers: str | None = None, topic: str = "aggregate") -> DataFrame:
    """Publish rollups to the rollup topic (Kafka, or a topic dump) and append the JSON
    lines to ``<out_dir>/archive``; returns what was published, read back from the sink."""
    wire = rollup_wire(rollup_frame(spark, tables_dir))
    staged = f"{out_dir}/staged"
    wire.write.parquet(staged)
    wire = spark.read.parquet(staged)
    if servers:
        write_topic(wire, servers, topic)
    else:
        write_topic_dump(wire, f"{out_dir}/topic", topic)
    write_rollup_archive(wire, f"{out_dir}/archive")
    if servers:
        return wire
    dump = spark.read.parquet(f"{out_dir}/topic")
    parsed = F.from_json(F.col("value").cast("string"), "timestamp bigint")
    return dump.select(F.col("key").cast("string").alias("series_id"),
                       F.timestamp_seconds(parsed["timestamp"]).alias("ts"), "key",
                       F.col("value").cast("string").alias("value"))


def publish_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render, publish and archive the rollups; return the published messages."""
    return publish_rollups_to(spark, tables_dir, scratch_path(spark, "publish_rollups"))


def load_test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute by minute what the load-test clients sent and felt, next to load and latency on the hosts."""
    requests = request_latencies(request_facts(read_table(spark, tables_dir, "page_requests")))
    answered = F.when(~F.col("is_error"), F.col("latency_ms"))
    clients = requests.groupBy(to_minute(F.col("started_at")).alias("minute")).agg(
        F.count("*").alias("requests"), F.count_distinct("session_id").alias("sessions"),
        F.count_if("is_error").alias("errors"), F.avg(answered).alias("mean_latency_ms"))
    hosts = rollup_frame(spark, tables_dir).groupBy(to_minute(F.col("ts")).alias("minute")).agg(
        F.count("*").alias("host_seconds"), F.count_if("violation").alias("violating_seconds"), F.avg("cpu").alias("mean_cpu"))
    counts = ["requests", "sessions", "errors", "host_seconds", "violating_seconds"]
    return clients.join(hosts, "minute", "full").fillna(0, counts).select(
        "minute", *counts[:3], "mean_latency_ms", *counts[3:], "mean_cpu")
