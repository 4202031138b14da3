"""Jobs over the rollup archive: replay, quality, evaluation with the stand-in score.

The stand-in score ``|cpu - previous cpu| / 100`` lets the whole evaluation
chain (alarms, labels, forgiveness, reports, sweeps) run without a trained
model; the model jobs in ``plans.prediction`` feed their own scores to the same
operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slocast import DEFAULT_THRESHOLD, HORIZON
from slocast.functions.parsing import whole_number
from slocast.operators import archive as A
from slocast.operators import evaluate as E
from slocast.operators import forecast as FC
from slocast.session import scratch_path
from slocast.sources.sinks import deliver_alerts, split_rejects, stored
from slocast.sources.tables import read_table
from slocast.sources.topics import write_topic_dump


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rollup_archive")


def records(spark: SparkSession, tables_dir: str, table: str = "rollup_archive") -> DataFrame:
    """Numbered records of an archive, written once for all that a job does with them."""
    return stored(A.replay_archive(read_table(spark, tables_dir, table)), "records")


def replay_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered per-host records with SLO violation flag; unusable lines are kept in the table's rejected part."""
    lines = A.classify_lines(_archive(spark, tables_dir))
    return A.replay_lines(split_rejects(lines, F.col("kind") == "reject", "archive-lines").where("not rejected"))


def archive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank, torn or non-numeric archive lines."""
    return A.archive_rejects(_archive(spark, tables_dir))


def archive_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-host accounting of archive lines and missing seconds."""
    return A.archive_quality_report(_archive(spark, tables_dir))


def scored_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.stand_in_score(records(spark, tables_dir))


def raise_alarms(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per-record stand-in score and alarm."""
    return E.raise_alarms(scored_records(spark, tables_dir), threshold).select(
        "series_id", "seq", "ts", "score", "alarm")


def next_violation(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """First violating record within the next ``horizon`` records."""
    return E.next_violation(records(spark, tables_dir), horizon).select(
        "series_id", "seq", "violation", "nv")


def labelled(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD,
             horizon: int = HORIZON) -> DataFrame:
    return E.label_all(scored_records(spark, tables_dir), threshold, horizon)


def labels_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels without forgiveness or maturity filtering."""
    return E.labels_documented(labelled(spark, tables_dir))


def label_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final labels: forgiven misses, records without a known outcome removed."""
    return E.label_records(labelled(spark, tables_dir))


def evaluate_alarms_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_records(spark, tables_dir)
    return E.evaluate_per_series(scored, E.label_all(scored))


def run_evaluate_alarms(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The model-testing job with the stand-in score; writes ``<out_dir>/report`` and returns it."""
    evaluate_alarms_frame(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def evaluate_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-host confusion counts, lead and accuracy of the stand-in alarms, persisted."""
    return run_evaluate_alarms(spark, tables_dir, scratch_path(spark, "evaluate_alarms"))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-host reports at the 101 thresholds 0.00 .. 1.00."""
    return E.threshold_sweep(scored_records(spark, tables_dir))


def running_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative report every 60 records per host."""
    # Written once, as labels and report points read it.
    scored = stored(scored_records(spark, tables_dir), "scored-records")
    return E.running_report(E.label_records(E.label_all(scored)), scored)


def alert_events_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.alert_events(E.raise_alarms(scored_records(spark, tables_dir)))


def alert_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm and violation events, delivered to an alert sink folder and read back."""
    sink = scratch_path(spark, "alert_events")
    deliver_alerts(alert_events_frame(spark, tables_dir), sink)
    return spark.read.parquet(sink).select("series_id", "seq", "kind", "ts", "model")


def fleet_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pooled evaluation row over all hosts."""
    return E.fleet_confusion(label_records(spark, tables_dir))


def lead_time_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True positives by distance to the violation."""
    return E.lead_time_distribution(label_records(spark, tables_dir))


def violation_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive violating records per host."""
    return E.violation_episodes(records(spark, tables_dir))


def encode_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input encoding of cpu and mem."""
    return FC.encode_metrics(records(spark, tables_dir))


def encoding_change_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly score from the change of the cpu encoding."""
    return FC.encoding_change_score(records(spark, tables_dir))


def best_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable next cpu per host and current cpu."""
    return FC.best_forecast(records(spark, tables_dir))


def align_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actuals paired with the persistence forecasts made 1..7 records earlier."""
    return FC.align_forecasts(FC.persistence_forecasts(records(spark, tables_dir)))


def forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running MAE per horizon of the persistence forecasts."""
    return FC.forecast_error(align_forecasts(spark, tables_dir))


def violations_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violating records per cpu and memory level."""
    return E.violations_by_load(records(spark, tables_dir))


def violation_onset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and latency in the records before violations begin."""
    return E.violation_onset_profile(records(spark, tables_dir))


def republish_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the archived records as host sample messages to a topic dump; returns what was published."""
    value = F.concat_ws(",", F.unix_seconds("ts"), whole_number(F.col("cpu")), whole_number(F.col("mem")))
    messages = stored(records(spark, tables_dir).select(
        "series_id", "ts", F.encode("series_id", "UTF-8").alias("key"), value.alias("value")), "sample-messages")
    write_topic_dump(messages, scratch_path(spark, "stats"), "stats")
    return messages
