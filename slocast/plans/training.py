"""Jobs that train load models: from a stream, in versions, and with several presets side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slocast.operators import evaluate as E
from slocast.operators import patterns as P
from slocast.operators import transitions as TR
from slocast.operators.sequence import chunk_window, home_rows, with_halo
from slocast.plans.archive import records as archive_records
from slocast.session import scratch_path
from slocast.sources.sinks import stored
from slocast.sources.tables import table_path
from slocast.streaming import trainer


def run_trainer(spark: SparkSession, archive_path: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Learn from the archive lines that arrived since the last run; returns all counts so far, by date as ``learn_load`` has them."""
    trainer.start_trainer(spark, archive_path, out_dir, f"{out_dir}/_checkpoint", max_files_per_trigger).awaitTermination()
    return trainer.read_counts(spark, out_dir).groupBy("date", *TR.CONTEXT, "step", "next").agg(F.sum("n").alias("n"))


def stream_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load model as a stream of the rollup archive keeps it current."""
    return run_trainer(spark, table_path(tables_dir, "rollup_archive"), scratch_path(spark, "stream-train"))


def save_load_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish versions while learning from the rollup archive, and load the latest complete one of every host."""
    out = scratch_path(spark, "load-models")
    run_trainer(spark, table_path(tables_dir, "rollup_archive"), out)
    trainer.end_training(spark, out)
    return trainer.load_counts(spark, out)


def curve_of(spark: SparkSession, out_dir: str, records: DataFrame) -> DataFrame:
    """Each published version, and how unexpected it finds the given records on average."""
    h = with_halo(records.select("series_id", "seq", TR.cpu_level(F.col("cpu")).alias("next")), behind=2)
    w = chunk_window()
    levels = home_rows(h.withColumns({"before": F.lag("next", 2).over(w), "level": F.lag("next", 1).over(w)}))
    found = trainer.compare_versions(trainer.read_versions(spark, out_dir), trainer.read_counts(spark, out_dir),
                                     levels.where("before is not null"))
    sizes = records.groupBy("series_id").agg(F.count("*").alias("test_records"))
    return found.join(sizes, "series_id", "left").select(
        "series_id", "version", "records", "last_ts", F.coalesce("test_records", F.lit(0)).alias("test_records"), "test_score")


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each version of a host's model, learnt from a stream of the training day, knows the next day."""
    out = scratch_path(spark, "learning-curve")
    run_trainer(spark, table_path(tables_dir, "training_archive"), out)
    trainer.end_training(spark, out)
    return curve_of(spark, out, archive_records(spark, tables_dir))


def model_training_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and preset how unexpected records were while it was learning, and the size of the saved model."""
    records = archive_records(spark, tables_dir, "training_archive")
    sizes = records.groupBy("series_id").agg(F.count("*").alias("records"))
    report = None
    for preset in P.PRESETS:
        scores = P.score_while_learning(records, preset).join(sizes, "series_id")
        early = F.col("seq") <= F.floor(F.col("records") / 2)
        summary = scores.groupBy("series_id", "records").agg(
            F.avg("score").alias("mean_score"), F.avg(F.when(early, F.col("score"))).alias("early_score"),
            F.avg(F.when(~early, F.col("score"))).alias("late_score"))
        model = stored(P.learn_patterns(records, preset), f"{preset.name}-model")
        # Each state and step takes 4 bytes, each count 8, as does the number of records that a save begins with.
        saved = model.groupBy("series_id").agg(F.sum(4 * F.size("context") + 16).alias("bytes"))
        rows = summary.join(saved, "series_id", "left").select(
            "series_id", F.lit(preset.name).alias("preset"), "records", "mean_score", "early_score", "late_score",
            F.ceil(F.col("records") / trainer.VERSION_RECORDS).cast("bigint").alias("version"),
            (8 + F.coalesce("bytes", F.lit(0))).cast("bigint").alias("snapshot_bytes"))
        report = rows if report is None else report.unionByName(rows)
    return report


def model_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each preset's alarms are worth at 101 thresholds, per host."""
    learnt, watched = (archive_records(spark, tables_dir, t) for t in ("training_archive", "rollup_archive"))
    hosts = learnt.select("series_id").distinct()
    sweep = None
    for preset in P.PRESETS:
        scored = P.score_patterns(watched, P.learn_patterns(learnt, preset), hosts, preset)
        # Any of the scores raises the alarm; no score never does.
        scored = stored(scored.select("series_id", "seq", "violation", F.coalesce(F.array_max("scores"), F.lit(-1.0)).alias("score")),
                        f"{preset.name}-scores")
        rows = E.threshold_sweep(scored).withColumn("preset", F.lit(preset.name))
        sweep = rows if sweep is None else sweep.unionByName(rows)
    counts = ["tp", "fp", "tn", "fn"]
    return sweep.select("series_id", "preset", "threshold", sum((F.col(c) for c in counts[1:]), F.col("tp")).alias("records"),
                        *counts, "avg_lead_score", "accuracy")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The presets side by side over the fleet, each at the threshold with its best F1; ties go to the highest."""
    counts = ["tp", "fp", "tn", "fn"]
    lead = F.sum(F.round(F.col("avg_lead_score") * F.col("tp"))).alias("lead")
    fleet = model_sweep(spark, tables_dir).groupBy("preset", "threshold").agg(
        *[F.sum(c).alias(c) for c in ("records", *counts)], lead)
    hits = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    f1 = F.when(hits > 0, 2 * F.col("tp") / hits).otherwise(0.0)
    best = Window.partitionBy("preset").orderBy(F.desc("f1"), F.desc("threshold"))    # 101 rows each
    return fleet.withColumn("f1", f1).withColumn("turn", F.row_number().over(best)).where("turn = 1").select(
        "preset", "threshold", "records", *counts, F.when(F.col("tp") > 0, F.col("lead") / F.col("tp")).alias("avg_lead_score"),
        F.when(F.col("records") > 0, (F.col("tp") + F.col("tn")) / F.col("records")).alias("accuracy"), "f1")
