"""Small hand-traced cases for the boundaries: >= 70 ms, strict thresholds, horizons, forgiveness."""

from datetime import datetime, timezone

from pyspark.sql import Row
from pyspark.sql import functions as F

from slocast.operators import evaluate as E
from slocast.operators import forecast as FC
from slocast.operators import messages as M
from slocast.operators import pages as P
from slocast.operators import rollup as R
from slocast.sources.tables import MESSAGE_SCHEMA


def ts(epoch):
    return datetime.fromtimestamp(epoch, tz=timezone.utc).replace(tzinfo=None)


def messages(spark, topic, values, key=b"h1"):
    rows = [(key, v.encode(), topic, 0, i, ts(1_772_409_600)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_rollup_small_case(spark):
    # Made-up samples and latencies for one host.
    stats = messages(spark, "stats", ["100,20,30", "101,35,31", "102,0,31", "103,50,32", "105,60,33",
                                      "105,65,34", "106,40,30"])
    resp = messages(spark, "responsetime", ["10,100", "15,100", "69,101", "70,101", "200,101", "30,102",
                                            "40,104", "80,105", "0,106", "9,106"])
    out = R.rollup(M.parse_stats(stats, dedupe=False), M.parse_responses(resp, dedupe=False))
    got = {r["ts"]: tuple(r[c] for c in ["cpu", "mem", "summation", "count", "max", "violations", "mean"])
           for r in out.collect()}
    assert got == {
        ts(100): (20, 30, 25, 2, 15, 0, 12),
        ts(101): (35, 31, 339, 3, 200, 2, 113),
        ts(105): (65, 34, 80, 1, 80, 1, 80),
        ts(106): (40, 30, 9, 1, 9, 0, 9),
    }
    zeros = {r["ts"]: (r["count"], r["mean"]) for r in
             R.rollup(M.parse_stats(stats, dedupe=False), M.parse_responses(resp, dedupe=False),
                      keep_zeros=True).collect()}
    assert zeros[ts(102)] == (1, 30) and zeros[ts(106)] == (2, 4)


def test_bad_messages_are_quarantined(spark):
    # Made-up malformed values, one per rejection rule.
    stats = messages(spark, "stats", ["abc,1,2", "100,20", " 100 , 20 , 30\r\n", "1772409600.5,1,2", "12%,1,2"])
    resp = messages(spark, "responsetime", ["-7,100", "8.5,100", "10", "5,100,1", "0,100"])
    good_stats = M.parse_stats(stats).collect()
    assert [(r["cpu"], r["mem"]) for r in good_stats] == [(20, 30)]
    reasons = sorted(r["reason"] for r in M.message_rejects(stats, resp).collect())
    assert reasons == ["malformed"] * 7 + ["negative"]
    assert M.parse_responses(resp).count() == 1


def _records(spark, n, alarms, violations):
    rows = [Row(series_id="s", seq=i, ts=ts(1000 + i), score=1.0 if i in alarms else 0.0,
                violation=i in violations) for i in range(1, n + 1)]
    return spark.createDataFrame(rows)


def test_labels_with_forgiveness_and_maturity(spark):
    recs = _records(spark, 16, {3, 6, 12, 13}, {5, 12})
    lab = E.label_all(recs, threshold=0.5, horizon=3, chunk_rows=4)
    doc = {r["seq"]: r["label"] for r in E.labels_documented(lab).collect()}
    assert [doc[i] for i in range(1, 14)] == ["TN", "FN", "TP", "FN", "FN", "FP", "TN", "TN", "FN",
                                             "FN", "FN", "TP", "FP"]
    final = {r["seq"]: (r["label"], r["lead_score"]) for r in E.label_records(lab).collect()}
    assert sorted(final) == list(range(1, 14))
    assert [final[i][0] for i in range(1, 14)] == ["TN", "FN", "TP", "FN", "FN", "FP", "TN", "TN", "FN",
                                                  "TN", "TN", "TP", "FP"]
    assert final[3][1] == 1 and final[12][1] == 3
    rep = E.confusion(E.label_records(lab), ["series_id"]).first()
    assert (rep["tp"], rep["fp"], rep["tn"], rep["fn"]) == (2, 2, 5, 4)
    assert rep["avg_lead_score"] == 2.0 and abs(rep["accuracy"] - 7 / 13) < 1e-12


def test_forgiveness_across_violations(spark):
    lab = E.label_all(_records(spark, 6, {2}, {1, 3}), threshold=0.5, horizon=3, chunk_rows=2)
    final = {r["seq"]: (r["label"], r["lead_score"]) for r in E.label_records(lab).collect()}
    assert final == {1: ("TN", None), 2: ("TP", 2), 3: ("FN", None)}


def test_alarm_is_strict_and_never_first(spark):
    rows = [Row(series_id="s", seq=1, ts=ts(1), score=1.0, violation=False),
            Row(series_id="s", seq=2, ts=ts(2), score=0.85, violation=False),
            Row(series_id="s", seq=3, ts=ts(3), score=0.875, violation=False)]
    got = [r["alarm"] for r in E.raise_alarms(spark.createDataFrame(rows), 0.85).orderBy("seq").collect()]
    assert got == [False, False, True]


def test_encoding_first_bits(spark):
    df = spark.createDataFrame([(float(v),) for v in [-5, 0, 1, 50, 54, 100, 120]], "x double")
    assert [r[0] for r in df.select(FC.first_bit(F.col("x"))).collect()] == [0, 0, 5, 240, 259, 479, 479]


def test_forecast_error_two_horizons(spark):
    rows = [Row(series_id="s", seq=i + 1, actual=float(a), forecasts=[float(x) for x in f])
            for i, (a, f) in enumerate([(10, [12, 25]), (20, [28, 44]), (30, [35, 50]), (40, [45, 60])])]
    al = FC.align_forecasts(spark.createDataFrame(rows), steps=2, chunk_rows=3)
    last = FC.forecast_error(al, steps=2, chunk_rows=3).where("seq = 4").first()
    assert al.where("seq = 4").first()["aligned"] == [35.0, 44.0]
    assert last["abs_error_sum"] == [15.0, 9.0] and last["mae"] == [5.0, 4.5] and last["pairs"] == [3, 2]


def test_page_extraction(spark):
    # Made-up pages, including a deliberately broken one.
    html = '<IMG SRC="/a.png"><a href="v?itemId=7&page=2"><a href="v?itemId=12"><input name=minBid value=3.5>'
    odd = '<IMG SRC=""x"<img src="/no.png"><IMG SRC="' + "\n" + 'y"itemId=&itemId=-3>itemId=9z'
    caps = spark.createDataFrame([(1, 1, "u", html), (2, 2, "u", odd), (3, 3, "u", None)],
                                 "capture_id long, request_id long, url string, html string")
    assert [(r["capture_id"], r["asset"]) for r in P.extract_assets(caps).orderBy("capture_id", "pos").collect()] == \
        [(1, "/a.png"), (2, '"x'), (2, "\ny")]
    ids = [(r["capture_id"], r["raw"], r["item_id"]) for r in P.extract_item_ids(caps).orderBy("capture_id", "pos").collect()]
    assert ids == [(1, "7", 7), (1, "12", 12), (2, "", None), (2, "-3", -3), (2, "9z", None)]
    assert [r["page"] for r in P.extract_page_numbers(caps).collect()] == [2]
    assert [r["min_bid"] for r in P.extract_min_bids(caps).collect()] == [3.5]
