"""The load model: a learnt pattern scores low, a break high, and hosts do not mix.  Records are made up."""

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from slocast.operators import evaluate as E
from slocast.operators import transitions as TR
from slocast.plans import archive, prediction
from slocast.sources.tables import ARCHIVE_SCHEMA
from slocast.streaming import scorer

DAY = datetime(2026, 2, 28)
CYCLES = {"a": [10, 30, 50, 70], "007": [70, 50, 30, 10]}


def day(spark, start, cycles, n=400):
    rows = [(s, i + 1, start + timedelta(seconds=i), float(c[i % len(c)])) for s, c in cycles.items() for i in range(n)]
    return spark.createDataFrame(rows, "series_id string, seq bigint, ts timestamp, cpu double")


def test_pattern_scores_low_and_break_high(spark):
    model = TR.shares(TR.learn_transitions(day(spark, DAY, CYCLES), chunk_rows=90)).cache()
    watched = day(spark, DAY + timedelta(days=1), {"a": CYCLES["a"], "007": CYCLES["a"], "new": CYCLES["a"]}, 120)
    watched = watched.withColumn("cpu", F.when((F.col("series_id") == "a") & (F.col("seq") == 50), 95.0).otherwise(F.col("cpu")))
    got = {(r.series_id, r.seq): r for r in TR.score_records(watched, model, chunk_rows=50).collect()}
    assert len(got) == 360
    assert [k for k in range(3, 121) if got["a", k].score > 0] == [50, 51, 52]
    assert all(got["007", k].score == 1.0 for k in range(3, 121))
    assert all(got["new", k].score is None for k in range(1, 121))
    assert got["a", 1].score is None and got["a", 2].score is None
    assert got["a", 10].forecasts == [50.0, 70.0, 10.0, 30.0, 50.0, 70.0, 10.0]
    assert got["a", 10].scores == [0.0] * 8


def test_learning_a_day_again_replaces_it(spark):
    path = tempfile.mkdtemp(prefix="slocast-model-") + "/model"
    first = prediction.learn_into(day(spark, DAY, CYCLES), path).count()
    prediction.learn_into(day(spark, DAY + timedelta(days=1), CYCLES), path)
    again = prediction.learn_into(day(spark, DAY, CYCLES), path)
    assert again.count() == 2 * first
    assert again.groupBy("date").agg(F.sum("n").alias("n")).select("n").distinct().count() == 1


def test_ties_go_to_the_lowest_level(spark):
    counts = spark.createDataFrame([(DAY.date(), "h", 10, 20, 1, v, 4) for v in (60, 40, 80)],
                                   "date date, series_id string, before int, level int, step int, next int, n bigint")
    row = spark.createDataFrame([("h", 20, 10, None)], "series_id string, level int, before int, earlier int")
    assert TR.score_levels(row, TR.shares(counts)).first().forecasts[:2] == [40.0, None]


def test_best_thresholds_are_rows_of_the_sweep(spark, odd):
    chosen = {r.score: r for r in prediction.choose_alarm_score(spark, odd).collect()}
    assert set(chosen) == {"cpu_change", "encoding_change", "model"}
    pooled = archive.threshold_sweep(spark, odd).groupBy("threshold").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "tn", "fn")])
    f1 = {r.threshold: (2 * r.tp / max(1, 2 * r.tp + r.fp + r.fn), r) for r in pooled.collect()}
    best = max(f1, key=lambda t: (f1[t][0], t))
    row = chosen["cpu_change"]
    assert (row.threshold, row.tp, row.fp, row.tn, row.fn) == (best, *f1[best][1][1:])


def test_stream_scores_equal_batch_after_restart(spark):
    model = TR.shares(TR.learn_transitions(day(spark, DAY, CYCLES))).cache()
    records = day(spark, DAY + timedelta(days=1), {"a": [10, 30, 50, 95], "007": CYCLES["007"]}, 60)
    line = F.to_json(F.struct(F.unix_seconds("ts").alias("timestamp"), "cpu", F.lit(5).alias("mem"),
                              F.lit(0).alias("violations"), F.lit(3).alias("mean")))
    lines = records.select(F.col("seq").alias("line_id"), "series_id", line.alias("line"))
    work = tempfile.mkdtemp(prefix="slocast-scorer-")
    for part in (F.col("line_id") <= 25, F.col("line_id") > 25):
        lines.where(part).coalesce(1).to(ARCHIVE_SCHEMA).write.mode("append").parquet(f"{work}/in")
        scorer.start_scorer(spark, f"{work}/in", model, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    columns = ["series_id", "ts", "score", "scores", "forecasts"]
    got, want = scorer.read_scores(spark, f"{work}/out"), TR.score_records(records, model)
    assert os.listdir(f"{work}/out/scores") and got.count() == 120
    assert sorted(map(repr, got.select(columns).collect())) == sorted(map(repr, want.select(columns).collect()))
    assert E.raise_alarms(want).where("alarm").select("series_id").distinct().count() == 1
