"""A model of normal load per host: which cpu level follows which, one to seven records ahead.

A context is the cpu level of a record and of the one before it.  Learning counts,
for each host and context, the levels seen 1 to ``STEPS`` records later.  A record is
then as anomalous as its level was rare after the context before it, and the most
frequent levels are the forecast.  Counts add up, so days are learnt separately and a
day that is learnt again replaces itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slocast.functions.joins import broadcast_if_small
from slocast.functions.time import utc_date
from slocast.operators.sequence import DEFAULT_CHUNK_ROWS, chunk_window, home_rows, with_halo
from slocast.sources.sinks import stored

STEPS = 7
LEVEL_PERCENT = 5
CONTEXT = ["series_id", "before", "level"]


def cpu_level(cpu: Column) -> Column:
    """The nearest multiple of ``LEVEL_PERCENT`` from 0 to 100."""
    return (F.round(F.least(F.greatest(cpu, F.lit(0.0)), F.lit(100.0)) / LEVEL_PERCENT) * LEVEL_PERCENT).cast("int")


def learn_transitions(records: DataFrame, steps: int = STEPS, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``date, series_id, before, level, step, next, n`` from numbered records."""
    levels = records.select("series_id", "seq", utc_date(F.col("ts")).alias("date"), cpu_level(F.col("cpu")).alias("level"))
    h, w = with_halo(levels, behind=1, ahead=steps, chunk_rows=chunk_rows), chunk_window()
    later = F.array(*[F.struct(F.lit(k).alias("step"), F.lead("level", k).over(w).alias("next"))
                      for k in range(1, steps + 1)])
    seen = home_rows(h.withColumns({"before": F.lag("level").over(w), "later": later}))
    return seen.where("before is not null").select("date", *CONTEXT, F.explode("later").alias("x")) \
        .select("date", *CONTEXT, "x.*").where("next is not null") \
        .groupBy("date", *CONTEXT, "step", "next").agg(F.count("*").alias("n"))


def transitions_into(records: DataFrame, fresh: Column, steps: int = STEPS,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``date, series_id, before, level, step, next`` for each pair that ends at a ``fresh`` record, with its ``seq``.

    Over all records these are the pairs that ``learn_transitions`` counts, but each is there as soon as
    its last record is.  ``records`` needs the ``steps + 1`` records before the fresh ones.
    """
    levels = records.select("series_id", "seq", utc_date(F.col("ts")).alias("date"), cpu_level(F.col("cpu")).alias("next"),
                            fresh.alias("fresh"))
    h, w = with_halo(levels, behind=steps + 1, chunk_rows=chunk_rows), chunk_window()
    earlier = F.array(*[F.struct(F.lag("date", k).over(w).alias("date"), F.lag("next", k + 1).over(w).alias("before"),
                                 F.lag("next", k).over(w).alias("level"), F.lit(k).alias("step")) for k in range(1, steps + 1)])
    pairs = home_rows(h.withColumn("earlier", earlier)).where("fresh").select("series_id", "seq", "next", F.inline("earlier"))
    return pairs.where("before is not null").select("date", *CONTEXT, "step", "next", "seq")


def shares(counts: DataFrame) -> DataFrame:
    """``next, share`` of each context and step over all days learnt."""
    total = Window.partitionBy(*CONTEXT, "step")   # as many rows as there are levels
    summed = counts.groupBy(*CONTEXT, "step", "next").agg(F.sum("n").alias("n"))
    return summed.select(*CONTEXT, "step", "next", (F.col("n") / F.sum("n").over(total)).alias("share"))


def shares_fed_back(model: DataFrame, steps: int = STEPS) -> DataFrame:
    """Shares of later levels by feeding forecasts back: each step is the learnt next one after the step before.

    ``model`` is the result of ``shares``, of which only the next step counts; the result can take its place.
    A context's later levels are a row of a power of the host's transition matrix, multiplied as a join.
    A way that ends in a context never left again is lost, so shares of later steps may add up to less than 1.
    """
    step = stored(model.where("step = 1").select(*CONTEXT, "next", "share"), "next-steps")
    at = step.select(*CONTEXT, F.col("level").alias("last"), "next", "share")
    done = at.withColumn("step", F.lit(1))
    for k in range(2, steps + 1):
        then = step.select("series_id", F.col("before").alias("last"), F.col("level").alias("next"), F.col("next").alias("then"),
                           F.col("share").alias("chance"))
        at = at.join(then, ["series_id", "last", "next"]).groupBy(*CONTEXT, F.col("next").alias("last"), F.col("then").alias("next")) \
            .agg(F.sum(F.col("share") * F.col("chance")).alias("share"))
        at = stored(at, "fed-back")
        done = done.unionByName(at.withColumn("step", F.lit(k)))
    return done.groupBy(*CONTEXT, "step", "next").agg(F.sum("share").alias("share")) \
        .unionByName(model.where("step is null").select(*CONTEXT, "step", "next", "share"))


def score_levels(records: DataFrame, model: DataFrame, steps: int = STEPS) -> DataFrame:
    """Add ``score``, ``scores`` and ``forecasts`` to records with ``level`` and the two levels before it.

    ``model`` is the result of ``shares``; ``before`` and ``earlier`` are the levels one and two
    records back.  ``score`` is null for hosts that were not learnt and while two earlier
    records are missing; ``scores`` adds how unsure the next steps are.  Steps never seen after
    a context have no forecast.  ``known`` marks hosts that were learnt.
    """
    hosts = model.select("series_id").distinct().withColumn("known", F.lit(True))
    model = model.where("step is not null")     # rows without a step only name a host
    first = model.where("step = 1").select("series_id", F.col("before").alias("earlier"), F.col("level").alias("before"),
                                           F.col("next").alias("level"), "share")
    # The most frequent level; ties go to the lowest.
    best = model.groupBy(*CONTEXT, "step").agg(F.max(F.struct("share", (-F.col("next")).alias("low"))).alias("b"))
    ahead = best.groupBy(*CONTEXT).agg(F.map_from_entries(F.collect_list(F.struct("step", "b"))).alias("ahead"))
    scored = records.join(broadcast_if_small(hosts), "series_id", "left") \
        .join(broadcast_if_small(first), ["series_id", "earlier", "before", "level"], "left") \
        .join(broadcast_if_small(ahead), CONTEXT, "left")
    score = F.when(F.col("known") & F.col("earlier").isNotNull(), 1 - F.coalesce("share", F.lit(0.0)))
    step = [F.try_element_at("ahead", F.lit(k)) for k in range(1, steps + 1)]
    return scored.withColumns({
        "score": score, "scores": F.array(score, *[1 - s["share"] for s in step]),
        "forecasts": F.array(*[(-s["low"]).cast("double") for s in step]),
    }).drop("share", "ahead")


def score_records(records: DataFrame, model: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every numbered record with ``score``, ``scores`` and ``forecasts``."""
    h = with_halo(records.withColumn("level", cpu_level(F.col("cpu"))), behind=2, chunk_rows=chunk_rows)
    w = chunk_window()
    levels = home_rows(h.withColumns({"before": F.lag("level", 1).over(w), "earlier": F.lag("level", 2).over(w)}))
    return score_levels(levels, model).drop("level", "before", "earlier", "known")
