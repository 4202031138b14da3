"""Jobs that learn each host's normal load on a fault-free day and watch another day with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slocast import DEFAULT_THRESHOLD
from slocast.operators import drift, recent
from slocast.operators import evaluate as E
from slocast.operators import forecast as FC
from slocast.operators import transitions as TR
from slocast.plans.archive import records as archive_records
from slocast.session import scratch_path
from slocast.sources.sinks import stored
from slocast.sources.tables import table_path
from slocast.sources.topics import read_topic_dump
from slocast.streaming import rollup_service, scorer


def learn_into(records: DataFrame, path: str) -> DataFrame:
    """Learn the days of ``records`` into the model table at ``path``; days learnt before are replaced."""
    TR.learn_transitions(records).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("date").parquet(path)
    return records.sparkSession.read.parquet(path)


def learn_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each cpu level follows each context, per host and day of the training archive."""
    records = archive_records(spark, tables_dir, "training_archive")
    return learn_into(records, scratch_path(spark, "load-model"))


def _model(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = archive_records(spark, tables_dir, "training_archive")
    counts = learn_into(records, scratch_path(spark, "load-model"))
    # Hosts with too few records for a context were learnt as well.
    hosts = records.select("series_id").distinct()
    return stored(TR.shares(counts).unionByName(hosts, allowMissingColumns=True), "load-shares")


def scored_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records of the rollup archive with scores and forecasts."""
    records = archive_records(spark, tables_dir)
    return TR.score_records(records, _model(spark, tables_dir))


def score_with_lookahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record how unexpected its load is and how unsure the next seven are, with the alarm that follows."""
    scored = scored_records(spark, tables_dir)
    return E.raise_alarms(scored).select("series_id", "seq", "ts", "score", "scores",
                                         F.coalesce("alarm", F.lit(False)).alias("alarm"))


def score_fed_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``score_with_lookahead``, but looking ahead step by step, each forecast fed back for the next."""
    model = stored(TR.shares_fed_back(_model(spark, tables_dir)), "fed-back-shares")
    scored = TR.score_records(archive_records(spark, tables_dir), model)
    return scored.select("series_id", "seq", "ts", "score", "scores", "forecasts")


def incident_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident of broken latency objective, with the first alarm before it and the seconds left to act."""
    unsure = F.coalesce(F.exists("scores", lambda x: x > scorer.LIVE_THRESHOLD), F.lit(False))
    alarms = scored_records(spark, tables_dir).select("series_id", "seq", "ts", "violation", ((F.col("seq") > 1) & unsure).alias("alarm"))
    return E.incident_warnings(stored(alarms, "alarms"))


def load_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each host's load has moved from the day its model learnt from."""
    return drift.load_drift(archive_records(spark, tables_dir, "training_archive"), archive_records(spark, tables_dir))


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of each host's load forecast one to seven records ahead, next to expecting no change."""
    records = archive_records(spark, tables_dir, "training_archive")
    return recent.forecast_skill(stored(recent.forecast_recent(records), "forecasts"))


def forecast_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable cpu one to seven records ahead of every record."""
    return scored_records(spark, tables_dir).select("series_id", "seq", F.col("cpu").alias("actual"), "forecasts")


def write_score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pipe-delimited score log by day and return it; ``step_s`` is the time since the record before.

    Errors are averages up to the record, and null while nothing could be compared.
    """
    scored = stored(scored_records(spark, tables_dir), "scored-records")
    errors = FC.forecast_error(FC.align_forecasts(scored.select(
        "series_id", "seq", F.col("cpu").alias("actual"), "forecasts"))).select("series_id", "seq", "mae")
    h = E.with_halo(scored, behind=1)
    timed = E.home_rows(h.withColumn("step_s", F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(E.chunk_window()))))
    keep_nulls = {"ignoreNullFields": "false"}
    log = timed.join(errors, ["series_id", "seq"]).select(
        "series_id", "seq", F.col("cpu").alias("actual"), F.to_json("forecasts", keep_nulls).alias("forecasts"),
        F.to_json("mae", keep_nulls).alias("avg_errors"), F.col("score").alias("anomaly_score"), "step_s",
        F.to_date("ts").alias("date"))
    out = scratch_path(spark, "score-log")
    log.write.partitionBy("date").option("sep", "|").option("header", True).csv(out)
    return spark.read.option("sep", "|").option("header", True).schema(log.schema).csv(out).drop("date")


def choose_alarm_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three alarm scores side by side, each at the threshold with its best F1 over the whole fleet."""
    scored = stored(scored_records(spark, tables_dir), "scored-records")
    records = scored.drop("score", "scores", "forecasts")
    encoded = FC.encoding_change_score(records).select("series_id", "seq", "score")
    candidates = {
        "cpu_change": E.stand_in_score(records),
        "encoding_change": records.join(encoded, ["series_id", "seq"]),
        # No score never raises an alarm.
        "model": scored.withColumn("score", F.coalesce(F.array_max("scores"), F.lit(-1.0))),
    }
    sweeps = None
    for name, candidate in candidates.items():
        sweep = E.threshold_sweep(candidate.select("series_id", "seq", "violation", "score"))
        sweep = sweep.withColumn("score", F.lit(name))
        sweeps = sweep if sweeps is None else sweeps.unionByName(sweep)
    counts = ["tp", "fp", "tn", "fn"]
    lead = F.sum(F.round(F.col("avg_lead_score") * F.col("tp")))
    pooled = sweeps.groupBy("score", "threshold").agg(*[F.sum(c).alias(c) for c in counts], lead.alias("lead"))
    hits = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    total = sum((F.col(c) for c in counts[1:]), F.col("tp"))
    pooled = pooled.select(
        "score", "threshold", total.alias("records"), *counts,
        F.when(F.col("tp") > 0, F.col("lead") / F.col("tp")).alias("avg_lead_score"),
        F.when(total > 0, (F.col("tp") + F.col("tn")) / total).alias("accuracy"),
        F.when(hits > 0, 2 * F.col("tp") / hits).otherwise(0.0).alias("f1"))
    return pooled.groupBy("score").agg(F.max_by(F.struct(*pooled.columns[1:]), F.struct("f1", "threshold")).alias("b")) \
        .select("score", "b.*")


def stream_score(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Score and alarm for each record of the rollup archive as it arrives."""
    out = scratch_path(spark, "stream-score")
    query = scorer.start_scorer(spark, table_path(tables_dir, "rollup_archive"), _model(spark, tables_dir), out,
                                f"{out}/_checkpoint", threshold)
    query.awaitTermination()
    return scorer.read_scores(spark, out)


def run_live_predictions(spark: SparkSession, tables_dir: str, model: DataFrame, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Roll up the messages that arrived since the last run, score each second and deliver alarms; returns all so far."""
    messages = [read_topic_dump(spark, table_path(tables_dir, t), True, max_files_per_trigger)
                for t in ("stat_messages", "response_messages")]
    service = rollup_service.serve_rollups(*messages, out_dir, f"{out_dir}/_checkpoint",
                                           then=scorer.score_rollups(model, f"{out_dir}/predictions"))
    rejects = rollup_service.start_reject_sink(*messages, f"{out_dir}/rejects", f"{out_dir}/_rejects_checkpoint")
    service.awaitTermination()
    rejects.awaitTermination()
    return scorer.read_scores(spark, f"{out_dir}/predictions", scorer.PREDICTION_SCHEMA)


def predict_violations_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From both message topics to a score and an alarm for every second, before latency suffers."""
    return run_live_predictions(spark, tables_dir, _model(spark, tables_dir), scratch_path(spark, "live-predictions"))
