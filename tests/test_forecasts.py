"""Forecasts and warnings against plain versions over made-up records."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from slocast.operators import evaluate as E
from slocast.operators import recent
from slocast.operators import transitions as TR

T0 = datetime(2026, 3, 1)


def test_forecasts_follow_a_lasting_change(spark):
    old, new = [10, 30, 50, 70, 90], [10, 50, 90, 30, 70]
    cpu = {"turns": old * 60 + new * 60, "steady": [40] * 50, "one": [7]}
    rows = [(h, i + 1, float(c)) for h, values in cpu.items() for i, c in enumerate(values)]
    forecasts = recent.forecast_recent(spark.createDataFrame(rows, "series_id string, seq bigint, cpu double"), chunk_rows=70)
    skill = {(r.series_id, r.steps_ahead): r for r in recent.forecast_skill(forecasts).collect()}
    assert set(skill) == {(h, k) for h in ("turns", "steady") for k in range(1, 8)}
    for k in range(1, 8):
        r = skill["turns", k]
        assert r.pairs == 600 - k and (k == 5 or r.late_mae < r.unchanged_mae / 2)
        assert r.unchanged_mae == pytest.approx(np.mean([abs(a - b) for a, b in zip(cpu["turns"], cpu["turns"][k:])]))
        assert skill["steady", k].mae == 0


def test_forecasts_use_earlier_records_only(spark):
    rng = random.Random(4)
    cpu = [float(rng.choice([10, 20, 30])) for _ in range(200)]
    df = spark.createDataFrame([("h", i + 1, c) for i, c in enumerate(cpu)], "series_id string, seq bigint, cpu double")
    got = [r.forecasts for r in recent.forecast_recent(df, visits=5, chunk_rows=30).orderBy("seq").collect()]
    visits = defaultdict(list)
    for i, c in enumerate(cpu):
        place = (cpu[i - 1] if i else None, c)
        for k in range(1, 8):
            known = sorted(cpu[j + k] for j in visits[place][-5:] if j + k <= i)
            assert got[i][k - 1] == (known[len(known) // 2] if known else c)
        visits[place].append(i)


def test_steps_ahead_are_a_matrix_product(spark):
    rng = random.Random(6)
    rows = [(h, i + 1, T0 + timedelta(seconds=i), float(rng.choice(levels))) for h, levels in (("a", [0, 20, 40]), ("b", [10, 20]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "series_id string, seq bigint, ts timestamp, cpu double")
    model = TR.shares(TR.learn_transitions(df)).cache()
    got = {(r.series_id, r.before, r.level, r.step, r.next): r.share for r in TR.shares_fed_back(model).collect()}
    for host, levels in (("a", [0, 20, 40]), ("b", [10, 20])):
        places = [(x, y) for x in levels for y in levels]
        one = np.zeros((len(places), len(places)))
        for r in model.where("step = 1").where(model["series_id"] == host).collect():
            one[places.index((r.before, r.level)), places.index((r.level, r.next))] = r.share
        for step in range(1, 8):
            power = np.linalg.matrix_power(one, step)
            for i, place in enumerate(places):
                for level in levels:
                    share = sum(power[i, j] for j, (_, y) in enumerate(places) if y == level)
                    assert got.get((host, *place, step, level), 0.0) == pytest.approx(share)


def test_first_warning_of_each_incident(spark):
    rng = random.Random(8)
    rows, want = [], {}
    for host in ("a", "b"):
        bad = [rng.random() < 0.03 for _ in range(400)]
        alarm = [rng.random() < 0.05 for _ in bad]
        rows += [(host, i + 1, T0 + timedelta(seconds=2 * i), v, a) for i, (v, a) in enumerate(zip(bad, alarm))]
        for i, v in enumerate(bad):
            if v and not any(bad[max(0, i - 10):i]):
                first = next((j for j in range(max(0, i - 10), i) if alarm[j]), None)
                want[host, i + 1] = [i + 1, 0, None if first is None else first + 1, None if first is None else 2 * (i - first)]
                start = i + 1
            if v:
                want[host, start][0] = i + 1
                want[host, start][1] += 1
    df = spark.createDataFrame(rows, "series_id string, seq bigint, ts timestamp, violation boolean, alarm boolean")
    got = E.incident_warnings(df, horizon=10, chunk_rows=60).collect()
    assert {(r.series_id, r.first_seq): [r.last_seq, r.violating_records, r.warning_seq, r.lead_seconds] for r in got} == want
    assert all((r.end_ts - r.start_ts).total_seconds() == 2 * (r.last_seq - r.first_seq) for r in got)
