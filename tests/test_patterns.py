"""Patterns of load against a plain loop over made-up records."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from slocast.operators import patterns as P
from slocast.operators import transitions as TR

T0 = datetime(2026, 2, 28)
SCHEMA = "series_id string, seq bigint, ts timestamp, cpu double, mem double"


def records(spark, hosts):
    return spark.createDataFrame([(h, i + 1, T0 + timedelta(seconds=i), float(c), float(m)) for h, values in hosts.items()
                                  for i, (c, m) in enumerate(values)], SCHEMA)


def some_hosts():
    rng = random.Random(2)
    return {h: [(rng.choice([10, 30, 50]), rng.choice([20, 40])) for _ in range(n)] for h, n in (("a", 150), ("b", 90), ("c", 1))}


def plain(values, preset):
    """Scores of a host's records, each judged before it is learnt."""
    before = [m for _, m in values[:1] + values]
    states = [(c, m - b) if preset.memory else c for (c, m), b in zip(values, before)]
    seen, out = defaultdict(Counter), []
    for i, state in enumerate(states):
        score = 1.0
        for n in sorted(preset.contexts):
            context = tuple(states[i - n:i]) if i >= n else None
            if context and seen[context]:
                score = 1 - seen[context][state] / sum(seen[context].values())
        out.append(score)
        for n in preset.contexts:
            if i >= n:
                seen[tuple(states[i - n:i])][state] += 1
    return out


@pytest.mark.parametrize("preset", P.PRESETS, ids=lambda p: p.name)
def test_scores_while_learning(spark, preset):
    hosts = some_hosts()
    got = {(r.series_id, r.seq): r.score for r in
           P.score_while_learning(records(spark, hosts), preset, chunk_rows=40).collect()}
    want = {(h, i + 1): s for h, values in hosts.items() for i, s in enumerate(plain(values, preset))}
    assert got == pytest.approx(want)


def test_single_is_the_load_model(spark):
    df = records(spark, some_hosts())
    model = P.learn_patterns(df, P.SINGLE, chunk_rows=40)
    pairs = {(r.series_id, *r.context, r.step, r.next): r.n for r in model.collect()}
    assert pairs == {(r.series_id, r.before, r.level, r.step, r.next): r.n for r in TR.learn_transitions(df).collect()}
    hosts = df.select("series_id").distinct()
    own = {(r.series_id, r.seq): r.scores for r in P.score_patterns(df, model, hosts, P.SINGLE, chunk_rows=40).collect()}
    for r in TR.score_records(df, TR.shares(TR.learn_transitions(df))).where("series_id <> 'c'").collect():
        assert own[r.series_id, r.seq] == pytest.approx(r.scores)
    assert own["c", 1] == [None] * 8


def test_second_level_knows_what_needs_four_records(spark):
    # After 10, 30 comes 50 or 70, depending on the two records before.
    cycle = [(c, 40) for c in (20, 90, 10, 30, 50, 80, 90, 10, 30, 70)]
    df = records(spark, {"h": cycle * 30})
    for preset, most in ((P.SINGLE, 0.5), (P.STACKED, 0.0), (P.STACKED_MULTI, 0.0)):
        model = P.learn_patterns(df, preset)
        scores = [r.scores[0] for r in P.score_patterns(df, model, df.select("series_id").distinct(), preset).orderBy("seq").collect()]
        assert max(scores[10:]) == pytest.approx(most)


def test_break_in_memory_alone(spark):
    cycle = [(10, 20), (30, 40), (50, 60)] * 40
    df = records(spark, {"h": cycle})
    watched = df.withColumn("mem", F.when(F.col("seq") == 60, 90.0).otherwise(F.col("mem")))
    for preset, raised in ((P.STACKED, []), (P.STACKED_MULTI, [60, 61, 62])):
        model = P.learn_patterns(df, preset)
        scored = P.score_patterns(watched, model, df.select("series_id").distinct(), preset)
        assert sorted(r.seq for r in scored.where("scores[0] > 0.9").collect())[:3] == raised
