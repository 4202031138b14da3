"""Load patterns over several records: which state of a host follows which series of states.

A preset says what a record's state is, how many records make up a context and how far ahead it
looks.  ``single`` knows the cpu level after the last two.  ``stacked`` adds a second level whose
context is two such pairs, four records in all, and falls back to the last pair where it has not
seen the four.  ``stacked_multi`` does the same for cpu and memory together and doesn't look ahead.
Memory counts by how much it changed since the record before, as its level moves from day to day.

Models are counts: ``series_id, context, step, next, n``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slocast.functions.joins import broadcast_if_small
from slocast.operators.sequence import DEFAULT_CHUNK_ROWS, chunk_window, home_rows, number_rows, with_halo
from slocast.operators.transitions import STEPS, cpu_level
from slocast.sources.sinks import stored

PLACE = ["series_id", "context"]


@dataclass(frozen=True)
class Preset:
    name: str
    contexts: tuple[int, ...]    # numbers of records that make up a context
    steps: int                   # how many records ahead are learnt
    memory: bool = False

    def state(self) -> Column:
        cpu = cpu_level(F.col("cpu"))
        change = F.col("mem") - F.coalesce(F.lag("mem").over(chunk_window()), F.col("mem"))
        size = F.when(change < 0, -cpu_level(-change)).otherwise(cpu_level(change))
        return cpu * 1000 + size if self.memory else cpu


SINGLE = Preset("single", (2,), STEPS)
STACKED = Preset("stacked", (2, 4), STEPS)
STACKED_MULTI = Preset("stacked_multi", (2, 4), 1, memory=True)
PRESETS = [SINGLE, STACKED, STACKED_MULTI]


def _states(records: DataFrame, preset: Preset, behind: int, ahead: int, chunk_rows: int) -> DataFrame:
    """Chunks of records with their ``state``; those up to ``behind`` rows back have theirs too."""
    return with_halo(records, behind=behind + preset.memory, ahead=ahead, chunk_rows=chunk_rows).withColumn("state", preset.state())


def _contexts(preset: Preset, upto: int) -> Column:
    """The series of states that end ``upto`` records back, as far as there are records."""
    w = chunk_window()
    found = [F.when(F.lag("state", upto + n - 1).over(w).isNotNull(),
                    F.array(*[F.lag("state", upto + i).over(w) for i in reversed(range(n))])) for n in preset.contexts]
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def learn_patterns(records: DataFrame, preset: Preset, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """How often each state came 1 to ``steps`` records after each context, from numbered records."""
    h = _states(records.select("series_id", "seq", "cpu", "mem"), preset, max(preset.contexts) - 1, preset.steps, chunk_rows)
    later = F.array(*[F.struct(F.lit(k).alias("step"), F.lead("state", k).over(chunk_window()).alias("next"))
                      for k in range(1, preset.steps + 1)])
    seen = home_rows(h.withColumns({"contexts": _contexts(preset, 0), "later": later}))
    return seen.select("series_id", F.explode("contexts").alias("context"), "later") \
        .select(*PLACE, F.inline("later")).where("next is not null").groupBy(*PLACE, "step", "next").agg(F.count("*").alias("n"))


def score_while_learning(records: DataFrame, preset: Preset, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``series_id, seq, score`` of every record by what its host did before it, as if learnt one by one.

    The score is the share of earlier times on which something else followed; 1 where the host has not
    been in this place before.  How often it was is a running count by host and context, so records are
    scored in parallel.
    """
    h = _states(records.select("series_id", "seq", "cpu", "mem"), preset, max(preset.contexts), 0, chunk_rows)
    before = home_rows(h.withColumn("contexts", _contexts(preset, 1)))
    none = F.array(F.array().cast("array<int>"))
    cases = before.select("series_id", "seq", "state", F.explode(
        F.when(F.size("contexts") > 0, F.col("contexts")).otherwise(none)).alias("context"))
    block = F.floor(F.col("seq") / chunk_rows)
    cases = stored(cases.withColumn("place", F.struct(*PLACE)), "cases")
    cases = stored(number_rows(cases, "place", ["seq"], block, "times"), "cases-by-context")
    cases = number_rows(cases.withColumn("place", F.struct(*PLACE, "state")), "place", ["seq"], block, "alike")
    share = F.when((F.size("context") > 0) & (F.col("times") > 1), (F.col("alike") - 1) / (F.col("times") - 1))
    longest = F.max(F.when(share.isNotNull(), F.struct(F.size("context").alias("size"), share.alias("share"))))
    return cases.groupBy("series_id", "seq").agg(longest.alias("known")) \
        .select("series_id", "seq", (1 - F.coalesce("known.share", F.lit(0.0))).alias("score"))


def score_patterns(records: DataFrame, model: DataFrame, hosts: DataFrame, preset: Preset,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Numbered records with ``scores``: how unexpected the record is and how unsure the next ``steps`` are.

    The longest context that was learnt counts.  The record's own score is 1 where none was; steps never
    learnt have no score.  ``hosts`` lists the ``series_id`` that were learnt: others have no scores at
    all, and neither have a host's first records, before there is a context.
    """
    per_step = model.groupBy(*PLACE, "step").agg(
        F.sum("n").alias("total"), F.max("n").alias("most"), F.map_from_entries(F.collect_list(F.struct("next", "n"))).alias("nexts"))
    # One row per context: what came next, and how sure each step was.
    at_once = F.when(F.col("step") == 1, F.struct("total", "nexts"))
    sure = F.map_from_entries(F.collect_list(F.struct("step", F.col("most") / F.col("total"))))
    learnt = stored(per_step.groupBy(*PLACE).agg(F.first(at_once, ignorenulls=True).alias("at_once"), sure.alias("sure"))
                    .select(*PLACE, "at_once.*", "sure"), "patterns")
    h = _states(records, preset, max(preset.contexts), 0, chunk_rows)
    placed = stored(home_rows(h.withColumns({"own": _contexts(preset, 1), "ahead": _contexts(preset, 0)})), "placed-records")
    asked = placed.select("series_id", "seq", "state", F.explode(F.concat(
        F.transform("own", lambda c: F.struct(F.lit(True).alias("own"), c.alias("context"))),
        F.transform("ahead", lambda c: F.struct(F.lit(False).alias("own"), c.alias("context"))))).alias("x")) \
        .select("series_id", "seq", "state", "x.*")
    found = asked.join(broadcast_if_small(learnt), PLACE)
    size = F.size("context").alias("size")
    own = F.struct(size, (1 - F.coalesce(F.try_element_at("nexts", "state"), F.lit(0)) / F.col("total")).alias("score"))
    sure = F.struct(size, F.array(*[1 - F.try_element_at("sure", F.lit(k)) for k in range(1, preset.steps + 1)]).alias("steps"))
    best = found.groupBy("series_id", "seq").agg(F.max(F.when(F.col("own"), own)).alias("o"),
                                                 F.max(F.when(~F.col("own"), sure)).alias("a"))
    first = F.when(F.size("own") > 0, F.coalesce("o.score", F.lit(1.0)))
    none = F.array(*[F.lit(None).cast("double")] * preset.steps)
    ahead = F.coalesce("a.steps", none) if not preset.memory else F.array().cast("array<double>")
    return placed.join(best, ["series_id", "seq"], "left") \
        .join(broadcast_if_small(hosts.select("series_id", F.lit(True).alias("known"))), "series_id", "left") \
        .withColumn("scores", F.when(F.col("known"), F.concat(F.array(first), ahead))) \
        .select(*records.columns, "scores")
