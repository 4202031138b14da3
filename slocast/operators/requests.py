"""Load-test request log: latencies, failures, sessions and workload mix.

The clients log one row per page request; a reply containing ``ERROR`` is a
failed request (never published to the latency topic) and one containing
``Sorry`` an empty result.  Repeated log rows share a ``request_id`` and count
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slocast.functions.joins import broadcast_if_small
from slocast.functions.time import epoch_millis, epoch_seconds, to_hour
from slocast.operators.sequence import running_sum

PERCENTILE_ACCURACY = 10_000


LATENCY_COLUMNS = ["request_id", "client_id", "session_id", "request_type", "started_at",
                   "latency_ms", "is_error", "is_empty", "session_end"]


def request_facts(requests: DataFrame) -> DataFrame:
    """One row per request with ``latency_ms``, ``is_error``, ``is_empty`` and ``ended_at``.

    Flags are derived before de-duplication so the shuffle carries a few
    narrow columns instead of multi-kilobyte replies; repeated log rows are
    whole-row copies and derive equal rows.
    """
    latency = F.when(F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at")),
                     epoch_millis(F.col("ended_at")) - epoch_millis(F.col("started_at")))
    is_error = F.col("reply").isNull() | F.col("reply").contains("ERROR")
    is_empty = ~is_error & F.col("reply").contains("Sorry")
    return requests.select("request_id", "client_id", "session_id", "request_type", "started_at",
                           latency.alias("latency_ms"), is_error.alias("is_error"),
                           is_empty.alias("is_empty"), "session_end", "ended_at").distinct()


def request_latencies(facts: DataFrame) -> DataFrame:
    return facts.select(*LATENCY_COLUMNS)


def request_type_stats(lat: DataFrame) -> DataFrame:
    """Requests, errors, empty results and latency extremes and mean per page type."""
    return lat.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_error").alias("errors"),
        F.count_if("is_empty").alias("empty_results"),
        F.count("latency_ms").alias("timed"),
        F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"),
        F.avg("latency_ms").cast("double").alias("mean_ms"),
    )


def session_stats(facts: DataFrame) -> DataFrame:
    """Size and duration of completed sessions (those with a ``session_end`` request)."""
    per = facts.groupBy("session_id").agg(
        F.min("client_id").alias("client_id"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_error").alias("errors"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.bool_or("session_end").alias("_done"),
    ).where(F.col("_done"))
    return per.select("session_id", "client_id", "requests", "errors", "started_at", "ended_at",
                      (epoch_millis(F.col("ended_at")) - epoch_millis(F.col("started_at")))
                      .alias("duration_ms"))


def running_latency(lat: DataFrame) -> DataFrame:
    """Running count, total and integer mean latency per client, request by request.

    Cumulative sums run per (client, hour) and are offset by the totals of the
    client's earlier hours, so a very busy client does not land in one task.
    """
    timed = lat.where(F.col("latency_ms").isNotNull()).select(
        "client_id", "request_id", "started_at", "latency_ms")
    block = F.floor(F.unix_micros("started_at") / F.lit(3_600_000_000))
    cum = running_sum(timed, "client_id", ["started_at", "request_id"], block,
                      {"n": F.lit(1).cast("long"), "total_ms": F.col("latency_ms")})
    return cum.select("client_id", "request_id", "n", "total_ms",
                      F.floor(F.col("total_ms") / F.col("n")).cast("bigint").alias("running_mean_ms"))


def workload_mix(lat: DataFrame, kinds: DataFrame) -> DataFrame:
    """Hourly requests by page category, with writes and share of the hour's traffic."""
    kinds = broadcast_if_small(kinds.select("request_type", "category", "writes"))
    j = lat.join(kinds, "request_type", "left")
    agg = j.groupBy(to_hour(F.col("started_at")).alias("hour"),
                    F.coalesce(F.col("category"), F.lit("unknown")).alias("category")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce(F.col("writes"), F.lit(False))).alias("writes"))
    # A handful of categories per hour: the per-hour window is small.
    per_hour = Window.partitionBy("hour")
    return agg.select("hour", "category", "requests", "writes",
                      (F.col("requests") / F.sum("requests").over(per_hour)).cast("double").alias("share"))


def hourly_error_rate(lat: DataFrame) -> DataFrame:
    agg = lat.groupBy(to_hour(F.col("started_at")).alias("hour"), "request_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_error").alias("errors"),
        F.count_if("is_empty").alias("empty_results"))
    return agg.withColumn("error_rate", (F.col("errors") / F.col("requests")).cast("double"))


def latency_percentiles_by_type(lat: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50/p95/p99 latency per page type (mergeable sketches, no sort)."""
    timed = lat.where(F.col("latency_ms").isNotNull())
    agg = timed.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("p"))
    return agg.select("request_type", "requests", F.col("p")[0].alias("p50"),
                      F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def distinct_sessions_per_hour(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sessions and clients per hour, exact distinct requests."""
    hour = to_hour(F.col("started_at")).alias("hour")
    approx = requests.groupBy(hour).agg(
        F.approx_count_distinct("session_id", rsd).alias("sessions"),
        F.approx_count_distinct("client_id", rsd).alias("clients"))
    exact = (requests.select("request_id", to_hour(F.col("started_at")).alias("hour"))
             .dropDuplicates(["request_id"]).groupBy("hour").agg(F.count(F.lit(1)).alias("requests")))
    return approx.join(exact, "hour").select("hour", "sessions", "clients", "requests")


def requests_to_responses(facts: DataFrame) -> DataFrame:
    """Latency-topic wire messages (``millis,epoch``) for successful timed requests."""
    ok = facts.where(~F.col("is_error") & F.col("latency_ms").isNotNull())
    return ok.select("request_id", F.lit("0").alias("key"),
                    F.concat_ws(",", F.col("latency_ms").cast("string"),
                                epoch_seconds(F.col("ended_at")).cast("string")).alias("value"))


END_OF_SESSION = "End of Session"


def page_transitions(facts: DataFrame) -> DataFrame:
    """How often each page type follows another, and with what probability.

    A failed or empty page is left by going back rather than by choosing, so nothing follows it.
    """
    in_session = Window.partitionBy("session_id").orderBy("started_at", "request_id")
    to_type = F.when(F.col("session_end"), F.lit(END_OF_SESSION)).otherwise(F.lead("request_type").over(in_session))
    steps = facts.withColumn("to_type", to_type).where(~F.col("is_error") & ~F.col("is_empty")).where("to_type is not null")
    counts = steps.groupBy(F.col("request_type").alias("from_type"), "to_type").agg(F.count("*").alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("from_type"))   # one row per pair of types
    return counts.withColumn("probability", F.col("transitions") / total)
