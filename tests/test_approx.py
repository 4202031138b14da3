"""Approximate aggregates stay inside their stated error bounds."""

import math

from conftest import duck_rows
from slocast.plans import requests, requests_sql, telemetry


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_latency_percentiles_by_type(spark, odd):
    lat = requests.request_latencies(spark, odd).where("latency_ms IS NOT NULL").toPandas()
    for r in requests.latency_percentiles_by_type(spark, odd).collect():
        vals = lat.loc[lat.request_type == r["request_type"], "latency_ms"].tolist()
        assert r["requests"] == len(vals)
        assert r["p50"] <= r["p95"] <= r["p99"]
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            assert _rank_ok(vals, r[col], q)


def test_minute_latency_percentiles(spark, sf001):
    resp = telemetry.parse_responses(spark, sf001).where("response_ms > 0").toPandas()
    resp["minute"] = resp.ts.dt.floor("min")
    for r in telemetry.minute_latency_percentiles(spark, sf001).collect():
        vals = resp.loc[(resp.series_id == r["series_id"]) & (resp.minute == r["minute"]), "response_ms"].tolist()
        assert r["responses"] == len(vals) and r["max_ms"] == max(vals)
        assert r["p95"] <= r["p99"] <= r["max_ms"]
        assert _rank_ok(vals, r["p95"], 0.95) and _rank_ok(vals, r["p99"], 0.99)


def test_distinct_sessions_per_hour(spark, odd):
    _, rows = duck_rows(requests_sql.DISTINCT_SESSIONS_PER_HOUR_SQL, odd)
    exact = {r[0].replace(tzinfo=None): r[1:] for r in rows}
    got = {r["hour"]: (r["sessions"], r["clients"], r["requests"])
           for r in requests.distinct_sessions_per_hour(spark, odd).collect()}
    assert set(got) == set(exact)
    for h, (s, c, n) in got.items():
        es, ec, en = exact[h]
        assert abs(s - es) <= 0.05 * es and abs(c - ec) <= 0.05 * ec and n == en
