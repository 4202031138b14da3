"""Learning from a stream equals learning the archive at once, whatever the cut, and versions stay as published."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import split_table
from slocast.operators import transitions as TR
from slocast.plans import prediction, training
from slocast.plans.archive import records as archive_records
from slocast.streaming import trainer


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def small_versions(monkeypatch):
    monkeypatch.setattr(trainer, "VERSION_RECORDS", 90)
    monkeypatch.setattr(trainer, "ADD_UP_EVERY", 3)


def test_any_cut_learns_the_same(spark, odd, small_versions):
    work = tempfile.mkdtemp(prefix="slocast-train-")
    src = os.path.join(odd, "training_archive.parquet")
    split_table(src, f"{work}/in", "line_id", 5, 0, 2)
    training.run_trainer(spark, f"{work}/in", f"{work}/out", max_files_per_trigger=1)
    early = trainer.read_versions(spark, f"{work}/out").collect()
    first = trainer.load_counts(spark, f"{work}/out", version=1).cache()
    before = rows(first)
    split_table(src, f"{work}/in", "line_id", 5, 2, 5)
    counts = training.run_trainer(spark, f"{work}/in", f"{work}/out", max_files_per_trigger=1)
    at_once = rows(prediction.learn_load(spark, odd).select(*counts.columns))
    assert rows(counts) == at_once
    trainer.end_training(spark, f"{work}/out")
    versions = trainer.read_versions(spark, f"{work}/out").collect()
    assert early and set(early) <= set(versions)
    assert set(before) <= set(rows(trainer.load_counts(spark, f"{work}/out", version=1)))
    assert rows(trainer.load_counts(spark, f"{work}/out")) == at_once
    records = archive_records(spark, odd, "training_archive").groupBy("series_id").agg(F.count("*").alias("n")).collect()
    assert {(r.series_id, r.version, r.records) for r in versions} \
        == {(r.series_id, v, min(90 * v, r.n)) for r in records for v in range(1, -(-r.n // 90) + 1)}


def test_curve_is_the_mean_score_of_each_version(spark, odd, small_versions):
    out = tempfile.mkdtemp(prefix="slocast-curve-")
    training.run_trainer(spark, os.path.join(odd, "training_archive.parquet"), out)
    trainer.end_training(spark, out)
    watched = archive_records(spark, odd)
    curve = {(r.series_id, r.version): r for r in training.curve_of(spark, out, watched).collect()}
    for version in (1, 2):
        model = TR.shares(trainer.load_counts(spark, out, version))
        means = TR.score_records(watched, model).groupBy("series_id").agg(F.avg("score").alias("s"), F.count("*").alias("n"))
        for r in means.where("s is not null").collect():
            assert curve[r.series_id, version].test_score == pytest.approx(r.s)
            assert curve[r.series_id, version].test_records == r.n


def test_training_report(spark, odd):
    report = training.model_training_report(spark, odd).collect()
    sizes = dict(rows(archive_records(spark, odd, "training_archive").groupBy("series_id").count()))
    assert {(r.series_id, r.preset) for r in report} == {(s, p) for s in sizes for p in ("single", "stacked", "stacked_multi")}
    for r in report:
        assert r.records == sizes[r.series_id] and r.version == -(-r.records // 2185) and r.snapshot_bytes > 0
        assert all(x is None or 0 <= x <= 1 for x in (r.mean_score, r.early_score, r.late_score))
        assert (r.early_score is None) == (r.records < 2)


def test_sweep_keeps_its_laws(spark, odd):
    sweep = training.model_sweep(spark, odd).collect()
    by = {}
    for r in sorted(sweep, key=lambda r: r.threshold):
        assert r.tp + r.fp + r.tn + r.fn == r.records
        by.setdefault((r.series_id, r.preset), []).append(r)
    learnt = {r.series_id for r in archive_records(spark, odd, "training_archive").select("series_id").distinct().collect()}
    for (series, _), steps in by.items():
        alarms = [r.tp + r.fp for r in steps]
        assert len(steps) == 101 and alarms == sorted(alarms, reverse=True) and alarms[-1] == 0
        assert series in learnt or alarms[0] == 0
        assert len({r.records for r in steps}) == 1
    scored = prediction.score_with_lookahead(spark, odd).where("seq > 1 and array_max(scores) > 0.5").groupBy("series_id").count()
    assert any(r.tp + r.fp for r in sweep) and scored.count() > 0
