"""Streaming jobs equal their batch forms across micro-batch splits and restarts."""

import os
import tempfile
import time
from datetime import datetime, timezone

import pyarrow.parquet as pq

from conftest import assert_same_rows, spark_rows, split_table
from pyspark.sql import functions as F

from slocast.operators import transitions as TR
from slocast.operators.archive import number_records, replay_archive
from slocast.plans import archive_sql, prediction, streams, telemetry, telemetry_sql
from slocast.sources import topics
from slocast.sources.archive import write_rollup_archive
from slocast.sources.tables import MESSAGE_SCHEMA
from slocast.streaming import scorer, tails


def test_labeller_survives_restart_and_split(spark, odd):
    work = tempfile.mkdtemp(prefix="slocast-label-")
    src = os.path.join(odd, "rollup_archive.parquet")
    split_table(src, f"{work}/in", "line_id", 5, 0, 3)
    streams.run_labeller(spark, f"{work}/in", f"{work}/out", max_files_per_trigger=1)
    split_table(src, f"{work}/in", "line_id", 5, 3, 5)
    labels = streams.run_labeller(spark, f"{work}/in", f"{work}/out", max_files_per_trigger=1)
    assert_same_rows(labels, archive_sql.LABEL_RECORDS_SQL, odd)
    reports = streams.read_folder(spark, f"{work}/out/reports", streams.REPORT_SCHEMA)
    assert_same_rows(reports, archive_sql.RUNNING_REPORT_SQL, odd)


def test_alert_feed_split_and_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="slocast-alerts-")
    src = os.path.join(odd, "rollup_archive.parquet")
    split_table(src, f"{work}/in", "line_id", 4, 0, 2)
    streams.run_alert_feed(spark, f"{work}/in", f"{work}/out", max_files_per_trigger=1)
    split_table(src, f"{work}/in", "line_id", 4, 2, 4)
    events = streams.run_alert_feed(spark, f"{work}/in", f"{work}/out", max_files_per_trigger=1)
    assert_same_rows(events, archive_sql.ALERT_EVENTS_SQL, odd)


def test_archive_files_that_overlap_in_time(spark, odd, monkeypatch):
    monkeypatch.setattr(topics, "TRIGGER_BYTES", 1)
    monkeypatch.setattr(tails, "BLOCK_BITS", 5)
    work = tempfile.mkdtemp(prefix="slocast-overlap-")
    lines = pq.read_table(os.path.join(odd, "rollup_archive.parquet"))
    os.makedirs(f"{work}/in")
    for i in range(3):
        pq.write_table(lines.take(list(range(i, lines.num_rows, 3))), f"{work}/in/part-{i}.parquet")
    assert_same_rows(streams.run_labeller(spark, f"{work}/in", f"{work}/labels"), archive_sql.LABEL_RECORDS_SQL, odd)
    assert_same_rows(streams.run_alert_feed(spark, f"{work}/in", f"{work}/alerts"), archive_sql.ALERT_EVENTS_SQL, odd)
    model = TR.shares(TR.learn_transitions(replay_archive(spark.read.parquet(f"{work}/in")))).cache()
    scorer.start_scorer(spark, f"{work}/in", model, f"{work}/scores", f"{work}/checkpoint").awaitTermination()
    assert scorer.read_scores(spark, f"{work}/scores").count() == replay_archive(spark.read.parquet(f"{work}/in")).count()


def test_rollup_service_single_batch_matches_batch(spark, sf001):
    out = streams.run_rollup_service(spark, sf001, tempfile.mkdtemp(prefix="slocast-svc-"))
    got = set(spark_rows(out))
    from conftest import duck_rows, _norm
    _, rows = duck_rows(telemetry_sql.BATCH_ROLLUP_SQL, sf001)
    expected = {tuple(_norm(x) for x in r) for r in rows}
    assert got <= expected
    latest = max(r[1][1] for r in expected)
    missing = expected - got
    assert all(r[1][1] > _iso_minus(latest, 7) for r in missing)


def _iso_minus(iso: str, seconds: int) -> str:
    t = datetime.fromisoformat(iso).timestamp() - seconds
    return datetime.fromtimestamp(t, tz=timezone.utc).replace(tzinfo=None).isoformat()


def _write_batch(spark, path, rows, i):
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1)
    df.toPandas().to_parquet(f"{path}/b{i}.parquet", index=False)
    mtime = time.time() - 1000 + i
    os.utime(f"{path}/b{i}.parquet", (mtime, mtime))


def test_late_data_is_dropped_once_its_second_closed(spark):
    # Made-up messages: one sample and one 10 ms reply per second, plus two late 500 ms replies.
    work = tempfile.mkdtemp(prefix="slocast-late-")
    os.makedirs(f"{work}/stats"), os.makedirs(f"{work}/resp")
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)

    def at(sec):
        return datetime.fromtimestamp(t0.timestamp() + sec, tz=timezone.utc).replace(tzinfo=None)

    def batch(seconds, extra, i):
        e0 = int(t0.timestamp())
        stats = [(b"h", f"{e0 + s},50,50".encode(), "stats", 0, 1000 * i + s, at(s)) for s in seconds]
        resp = [(b"h", f"10,{e0 + s}".encode(), "responsetime", 0, 1000 * i + s, at(s)) for s in seconds]
        resp += [(b"h", f"500,{e0 + s}".encode(), "responsetime", 1, 1000 * i + s, at(s)) for s in extra]
        _write_batch(spark, f"{work}/stats", stats, i)
        _write_batch(spark, f"{work}/resp", resp, i)

    batch(list(range(100, 111)), [], 0)
    batch([111], [], 1)
    batch([120], [101, 109], 2)
    from slocast.streaming import rollup_service
    q = rollup_service.start_rollup_service(spark, f"{work}/stats", f"{work}/resp", f"{work}/out",
                                            f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    rows = {r["ts"]: r["count"] for r in rollup_service.read_service_rollups(spark, f"{work}/out").collect()}
    assert rows[at(101)] == 1
    assert rows[at(109)] == 2
    assert len([t for t in rows if t == at(101)]) == 1


def test_a_topic_read_ahead_does_not_close_the_seconds_of_the_other(spark):
    # Made-up messages: the samples of two minutes fill two files, the replies twelve.
    work = tempfile.mkdtemp(prefix="slocast-ahead-")
    os.makedirs(f"{work}/stats"), os.makedirs(f"{work}/resp")
    e0 = int(datetime(2026, 3, 2, tzinfo=timezone.utc).timestamp())
    for folder, topic, value, files in (("stats", "stats", "{},50,50", 2), ("resp", "responsetime", "10,{}", 12)):
        each = 120 // files
        for i in range(files):
            rows = [(b"h", value.format(e0 + s).encode(), topic, 0, s, datetime.fromtimestamp(e0 + s))
                    for s in range(i * each, (i + 1) * each)]
            _write_batch(spark, f"{work}/{folder}", rows, i)
    seconds = {}
    for limit in (None, 1):
        out = f"{work}/out-{limit}"
        streams.rollup_service.start_rollup_service(spark, f"{work}/stats", f"{work}/resp", out, f"{out}/_checkpoint",
                                                    max_files_per_trigger=limit).awaitTermination()
        seconds[limit] = sorted(r.ts for r in streams.rollup_service.read_service_rollups(spark, out).collect())
    assert len(seconds[None]) > 110
    assert seconds[1] == seconds[None]


def test_live_predictions_after_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="slocast-live-")
    rollups = number_records(telemetry.rollup_frame(spark, odd)).withColumn("cpu", F.col("cpu").cast("double")).cache()
    hosts = [r.series_id for r in rollups.select("series_id").distinct().orderBy("series_id").collect()]
    # Learnt from half of the hosts' own first records, so that contexts both known and new come up.
    model = TR.shares(TR.learn_transitions(rollups.where(F.col("series_id").isin(hosts[::2]) & (F.col("seq") <= 200)))).cache()
    for start, stop in ((0, 2), (2, 4)):
        for topic in ("stat_messages", "response_messages"):
            split_table(os.path.join(odd, f"{topic}.parquet"), f"{work}/in/{topic}.parquet", "timestamp", 4, start, stop)
        out = prediction.run_live_predictions(spark, f"{work}/in", model, f"{work}/out", max_files_per_trigger=1)
    rows = out.collect()
    served = streams.rollup_service.read_service_rollups(spark, f"{work}/out").withColumn("cpu", F.col("cpu").cast("double"))
    assert rows and len(rows) == len({(r.series_id, r.ts) for r in rows}) == served.count()
    want = {(r.series_id, r.ts): r for r in TR.score_records(number_records(served), model).collect()}
    for r in rows:
        w = want[r.series_id, r.ts]
        if r.series_id not in hosts[::2]:
            assert r.scores is None and not r.alarm
            continue
        unseen = 0.0 if w.seq == 1 else 1.0
        assert r.scores == [w.score or 0.0] + [unseen if x is None else x for x in w.scores[1:]]
        assert r.alarm == (w.seq > 1 and max(r.scores) > 0.85)
    alerts = spark.read.parquet(f"{work}/out/predictions/alerts").select("series_id", "ts").collect()
    assert sorted(alerts) == sorted((r.series_id, r.ts) for r in rows if r.alarm)


def test_the_first_micro_batch_is_not_matched_with_earlier_ones(spark):
    # Made-up records.
    fresh = spark.range(20).selectExpr("'h' as series_id", "timestamp_seconds(id) as ts", "double(id) as cpu")
    model = TR.shares(TR.learn_transitions(fresh.withColumn("seq", F.unix_seconds("ts") + 1)))
    plans = []

    def finish(scored):
        plans.append(scored._jdf.queryExecution().optimizedPlan().toString())
        return scored.select("series_id", "ts", "score")

    out = tempfile.mkdtemp(prefix="slocast-first-")
    for batch_id, part in enumerate([F.col("cpu") < 10, F.col("cpu") >= 8]):
        scorer._score_next(fresh.where(part), batch_id, model, out, finish)
    assert ["reached" in p and "Join" in p.split("InMemoryRelation")[1].split("Window")[0] for p in plans] == [False, True]
    assert spark.read.parquet(f"{out}/scores").count() == 20


def test_messages_are_staged_unsorted(spark, sf001, monkeypatch):
    writers, option, roll_up = [], "spark.sql.maxConcurrentOutputFileWriters", streams.rollup_service.roll_up_batch

    def spy(fresh, *args):
        writers.append(int(fresh.sparkSession.conf.get(option)))
        return roll_up(fresh, *args)

    monkeypatch.setattr(streams.rollup_service, "roll_up_batch", spy)
    assert streams.run_rollup_service(spark, sf001, tempfile.mkdtemp(prefix="slocast-staged-")).count() > 0
    # One for each kind of message; the caller's session stays as it was.
    assert writers and min(writers) >= 2 and spark.conf.get(option) == "0"


def test_archive_replay_takes_slices_in_any_cut(spark, odd):
    work = tempfile.mkdtemp(prefix="slocast-replay-")
    wire = telemetry.rollup_wire(telemetry.rollup_frame(spark, odd)).cache()
    late = F.pmod(F.unix_seconds("ts"), F.lit(3)) == 0
    outdated = wire.where(late).withColumn("value", F.regexp_replace("value", '"cpu":', '"cpu":1'))
    for number, part in enumerate([outdated, wire.where(~late), wire.where(late), wire.where(late)]):
        write_rollup_archive(part, f"{work}/archive", append=number)
        if number != 1:
            got = streams.run_archive_replay(spark, f"{work}/archive", work)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, streams.replay_live_archive(spark, odd).collect()))
    columns = ["series_id", "ts", "cpu", "mem", "violations", "mean", "violation"]
    want = telemetry.rollup_frame(spark, odd).withColumns({c: F.col(c).cast("double") for c in ("cpu", "mem")})
    assert sorted(spark_rows(got, columns)) == sorted(spark_rows(want, columns))
