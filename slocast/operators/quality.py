"""Data-quality and SLO summary reports over messages and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slocast.functions.joins import broadcast_if_small
from slocast.functions.time import to_hour, to_minute
from slocast.operators import messages as M
from slocast.operators.sequence import DEFAULT_CHUNK_ROWS, chunk_window, home_rows, number_rows, \
    time_block, with_halo

LATE_AFTER_SECONDS = 6


def message_dedup_audit(stat_raw: DataFrame, response_raw: DataFrame) -> DataFrame:
    """Per topic: stored rows, distinct messages, copies, valid/rejected and same-value messages."""
    def audit(raw: DataFrame, classify) -> DataFrame:
        rows = raw.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
        msgs = raw.dropDuplicates(M.MESSAGE_ID)
        c = classify(msgs)
        per = c.groupBy("topic").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("reason").isNull()).alias("valid"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"))
        pairs = (msgs.groupBy("topic", "key", "value").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("topic").agg(F.count(F.lit(1)).alias("pairs")))
        return rows.join(per, "topic").join(pairs, "topic")
    out = audit(stat_raw, M.classify_stat_messages).unionByName(
        audit(response_raw, M.classify_response_messages))
    return out.select("topic", "rows", "messages", (F.col("rows") - F.col("messages")).alias("repeated_rows"),
                      "valid", "rejected", (F.col("messages") - F.col("pairs")).alias("same_value"))


def late_message_report(samples: DataFrame, responses: DataFrame,
                        late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per topic and host: messages, how many arrived more than ``late_after`` s late, worst lateness.

    Lateness is broker time minus the end of the message's event second.
    """
    cols = ["topic", "series_id", "ts", "broker_ts"]
    both = samples.select(*cols).unionByName(responses.select(*cols))
    lateness = (F.unix_micros("broker_ts") - F.unix_micros("ts") - F.lit(1_000_000)) / F.lit(1e6)
    return both.withColumn("lateness_s", lateness.cast("double")).groupBy("topic", "series_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lateness_s") > late_after).alias("late"),
        F.max("lateness_s").alias("max_lateness_s"))


def sample_gaps(seconds: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Maximal runs of missing seconds strictly between two sampled seconds of a host."""
    numbered = number_rows(seconds.select("series_id", "ts"), "series_id", ["ts"], time_block(F.col("ts")))
    h = with_halo(numbered, behind=0, ahead=1, chunk_rows=chunk_rows)
    h = h.withColumn("_next", F.lead("ts", 1).over(chunk_window()))
    g = home_rows(h).where(F.col("_next").isNotNull())
    missing = ((F.unix_micros("_next") - F.unix_micros("ts")) / 1_000_000).cast("bigint") - 1
    g = g.withColumn("seconds", missing).where(F.col("seconds") > 0)
    return g.select("series_id", (F.col("ts") + F.expr("INTERVAL 1 SECOND")).alias("gap_start"),
                    (F.col("_next") - F.expr("INTERVAL 1 SECOND")).alias("gap_end"), "seconds")


def host_coverage(hosts: DataFrame, samples: DataFrame, responses: DataFrame,
                  rollups: DataFrame) -> DataFrame:
    """Which series send samples, latencies, both or neither, against the inventory."""
    inv = hosts.select("series_id").distinct().withColumn("in_inventory", F.lit(True))
    s = samples.groupBy("series_id").agg(F.count(F.lit(1)).alias("samples"))
    r = responses.groupBy("series_id").agg(F.count(F.lit(1)).alias("responses"))
    ro = rollups.groupBy("series_id").agg(F.count(F.lit(1)).alias("rollup_seconds"))
    j = inv.join(s, "series_id", "full").join(r, "series_id", "full").join(ro, "series_id", "full")
    return j.select("series_id", F.coalesce("in_inventory", F.lit(False)).alias("in_inventory"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ["samples", "responses", "rollup_seconds"]])


def hourly_host_slo(rollups: DataFrame) -> DataFrame:
    agg = rollups.groupBy("series_id", to_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("seconds"),
        F.count_if("violation").alias("violating_seconds"),
        F.sum("count").alias("requests"),
        F.sum("violations").alias("slow_requests"),
        F.max("max").alias("max_ms"),
        F.sum("summation").alias("_sum"),
        F.avg("cpu").cast("double").alias("avg_cpu"))
    return agg.select("series_id", "hour", "seconds", "violating_seconds", "requests", "slow_requests",
                      "max_ms", (F.col("_sum") / F.col("requests")).cast("double").alias("mean_ms"), "avg_cpu")


def worst_hosts(rollups: DataFrame, top: int = 10) -> DataFrame:
    per = rollups.groupBy("series_id").agg(
        F.count_if("violation").alias("violating_seconds"),
        F.count(F.lit(1)).alias("seconds"),
        F.sum("violations").alias("slow_requests"))
    order = [F.col("violating_seconds").desc(), F.col("slow_requests").desc(), F.col("series_id").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "series_id", "violating_seconds", "seconds", "slow_requests")


def role_slo_summary(rollups: DataFrame, hosts: DataFrame) -> DataFrame:
    """Violating seconds per host role and hour; unknown hosts count under role 'unknown'."""
    roles = broadcast_if_small(hosts.select("series_id", "role"))
    j = rollups.join(roles, "series_id", "left")
    agg = j.groupBy(F.coalesce(F.col("role"), F.lit("unknown")).alias("role"),
                    to_hour(F.col("ts")).alias("hour")).agg(
        F.count_distinct("series_id").alias("hosts"),
        F.count(F.lit(1)).alias("seconds"),
        F.count_if("violation").alias("violating_seconds"))
    return agg.withColumn("share", (F.col("violating_seconds") / F.col("seconds")).cast("double"))


def minute_latency_percentiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate per-host, per-minute p95/p99 latency of counted (non-zero) responses."""
    counted = responses.where(F.col("response_ms") > 0)
    agg = counted.groupBy("series_id", to_minute(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.max("response_ms").alias("max_ms"),
        F.percentile_approx("response_ms", [0.95, 0.99], accuracy).alias("p"))
    return agg.select("series_id", "minute", "responses", "max_ms",
                      F.col("p")[0].alias("p95"), F.col("p")[1].alias("p99"))
