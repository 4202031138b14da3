"""Forecasts that follow a host as it changes: what came after its last visits to the same place.

The place of a record is its cpu level and the one before.  A forecast is the median of what the cpu was
after the latest ``VISITS`` visits, so old habits are outvoted once a new one was seen half as often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slocast.operators.sequence import DEFAULT_CHUNK_ROWS, chunk_window, home_rows, number_rows, with_halo
from slocast.operators.transitions import STEPS, cpu_level
from slocast.sources.sinks import stored

VISITS = 15


def forecast_recent(records: DataFrame, steps: int = STEPS, visits: int = VISITS,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``series_id, seq, actual, forecasts, later`` for every numbered record; cpu is clipped to 0..100.

    ``forecasts`` has the cpu expected 1 to ``steps`` records later, from the host's records so far, the
    record's own cpu where it was never in this place.  ``later`` is what came, null past the last record.
    """
    cpu = F.least(F.greatest(F.col("cpu"), F.lit(0.0)), F.lit(100.0))
    h = with_halo(records.select("series_id", "seq", cpu.alias("actual")), behind=1, ahead=steps, chunk_rows=chunk_rows)
    w = chunk_window()
    before = F.coalesce(cpu_level(F.lag("actual").over(w)), F.lit(-1))
    later = F.array(*[F.lead("actual", k).over(w) for k in range(1, steps + 1)])
    placed = home_rows(h.withColumns({"place": F.struct("series_id", before.alias("before"), cpu_level(F.col("actual")).alias("level")),
                                      "later": later}))
    # Visits to a place are numbered, so that one where a host spends most of its time is split as well.
    block = F.floor(F.col("seq") / chunk_rows)
    visited = number_rows(stored(placed, "placed"), "place", ["seq"], block, "visit")
    h = with_halo(visited, seq="visit", behind=visits, chunk_rows=chunk_rows)
    frame = chunk_window("place", "visit").rowsBetween(-visits, -1)
    h = home_rows(h.withColumn("past", F.collect_list(F.struct("seq", "later")).over(frame)))

    def median(k: int) -> Column:
        known = F.filter("past", lambda x: x["seq"] + k <= F.col("seq"))
        ordered = F.array_sort(F.transform(known, lambda x: x["later"][k - 1]))
        return F.coalesce(F.try_element_at(ordered, (F.size(ordered) / 2).cast("int") + 1), F.col("actual"))

    return h.select("series_id", "seq", "actual", F.array(*[median(k) for k in range(1, steps + 1)]).alias("forecasts"), "later")


def forecast_skill(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error per host and steps ahead, next to that of expecting no change.

    ``late_mae`` is over forecasts for the second half of a host's records.
    """
    sizes = forecasts.groupBy("series_id").agg(F.max("seq").alias("n"))
    pairs = forecasts.select("series_id", "seq", "actual", F.posexplode(F.arrays_zip("forecasts", "later")).alias("at", "x")) \
        .where("x.later is not null").join(sizes, "series_id")
    error, late = F.abs(F.col("x.forecasts") - F.col("x.later")), F.col("seq") + F.col("at") + 1 > F.col("n") / 2
    return pairs.groupBy("series_id", (F.col("at") + 1).alias("steps_ahead")).agg(
        F.count("*").alias("pairs"), F.avg(error).alias("mae"), F.avg(F.when(late, error)).alias("late_mae"),
        F.avg(F.abs(F.col("actual") - F.col("x.later"))).alias("unchanged_mae"))
