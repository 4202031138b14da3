"""Model-input encoding, encoding-based anomaly score and forecast bookkeeping.

* ``encode_metrics``        -- scalar to a run of ``w`` set bits out of ``n`` per field
* ``encoding_change_score`` -- share of active bits that the previous step did not predict
* ``best_forecast``         -- most probable next value per current value (ties: lowest)
* ``align_forecasts``       -- pair each actual with the forecasts made for it 1..k steps earlier
* ``forecast_error``        -- running mean absolute error per horizon over compared pairs
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slocast.operators.sequence import (
    DEFAULT_CHUNK_ROWS, chunk_window, home_rows, running_sum, with_halo,
)

# Encoder parameters of the model input: values in [0, 100], 500 bits, 21 active.
ENC_LO = 0.0
ENC_HI = 100.0
ENC_N = 500
ENC_W = 21


def first_bit(x: Column, lo: float = ENC_LO, hi: float = ENC_HI, n: int = ENC_N,
              w: int = ENC_W) -> Column:
    """Index of the first set bit: ``floor((clip(x) - lo) * (n - w) / (hi - lo) + 0.5)``."""
    clipped = F.least(F.greatest(x.cast("double"), F.lit(lo)), F.lit(hi))
    return F.floor((clipped - F.lit(lo)) * F.lit(float(n - w)) / F.lit(hi - lo) + F.lit(0.5)).cast("int")


def bit_run(first: Column, offset: int = 0, w: int = ENC_W) -> Column:
    return F.sequence(first + offset, first + offset + (w - 1))


def encode_metrics(records: DataFrame, n: int = ENC_N, w: int = ENC_W) -> DataFrame:
    """``cpu_bit``, ``mem_bit`` and the concatenated sorted active ``bits`` (mem offset by ``n``)."""
    df = records.select("series_id", "seq", first_bit(F.col("cpu"), n=n, w=w).alias("cpu_bit"),
                        first_bit(F.col("mem"), n=n, w=w).alias("mem_bit"))
    return df.withColumn("bits", F.concat(bit_run(F.col("cpu_bit"), 0, w),
                                          bit_run(F.col("mem_bit"), n, w)))


def encoding_change_score(records: DataFrame, w: int = ENC_W,
                          chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Score = share of the record's cpu bits absent from the previous record's (1.0 first)."""
    df = records.select("series_id", "seq", first_bit(F.col("cpu"), w=w).alias("cpu_bit"))
    h = with_halo(df, behind=1, ahead=0, chunk_rows=chunk_rows)
    prev = F.lag("cpu_bit", 1).over(chunk_window())
    score = F.when(prev.isNull(), F.lit(1.0)).otherwise(
        F.least(F.abs(F.col("cpu_bit") - prev), F.lit(w)).cast("double") / F.lit(float(w)))
    return home_rows(h.withColumn("score", score)).select("series_id", "seq", "cpu_bit", "score")


def best_forecast(records: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Most frequent next-record cpu per (series, cpu), ties to the lowest value."""
    h = with_halo(records.select("series_id", "seq", "cpu"), behind=0, ahead=1, chunk_rows=chunk_rows)
    nxt = F.lead("cpu", 1).over(chunk_window())
    pairs = home_rows(h.withColumn("next", nxt)).where(F.col("next").isNotNull())
    counts = pairs.groupBy("series_id", "cpu", "next").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("series_id", "cpu").agg(
        F.max(F.struct(F.col("n"), (-F.col("next")).alias("neg"))).alias("b"),
        F.sum("n").alias("transitions"))
    return best.select("series_id", F.col("cpu").cast("double").alias("cpu"),
                       (-F.col("b.neg")).cast("double").alias("forecast"),
                       (F.col("b.n") / F.col("transitions")).cast("double").alias("confidence"),
                       "transitions")


def persistence_forecasts(records: DataFrame, steps: int = 7) -> DataFrame:
    """Stand-in forecaster: every forecast made at a record is its own cpu."""
    return records.select("series_id", "seq", F.col("cpu").cast("double").alias("actual"),
                          F.array_repeat(F.col("cpu").cast("double"), steps).alias("forecasts"))


def align_forecasts(forecasts: DataFrame, steps: int = 7,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``aligned[k]`` = the forecast made ``k`` records earlier for this record."""
    h = with_halo(forecasts, behind=steps, ahead=0, chunk_rows=chunk_rows)
    w = chunk_window()
    aligned = F.array(*[F.lag(F.col("forecasts")[k - 1], k).over(w) for k in range(1, steps + 1)])
    return home_rows(h.withColumn("aligned", aligned)).select(
        "series_id", "seq", "actual", "forecasts", "aligned")


def forecast_error(aligned: DataFrame, steps: int = 7,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Running pairs, absolute-error sums and MAE per horizon (nulls are not pairs)."""
    values = {}
    for k in range(steps):
        a = F.col("aligned")[k]
        values[f"p{k}"] = F.when(a.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
        values[f"e{k}"] = F.coalesce(F.abs(F.col("actual") - a), F.lit(0.0))
    block = F.floor((F.col("seq") - 1) / chunk_rows)
    cum = running_sum(aligned, "series_id", ["seq"], block, values)
    pairs = F.array(*[F.col(f"p{k}") for k in range(steps)])
    sums = F.array(*[F.col(f"e{k}").cast("double") for k in range(steps)])
    mae = F.array(*[F.when(F.col(f"p{k}") > 0, F.col(f"e{k}") / F.col(f"p{k}")).cast("double")
                    for k in range(steps)])
    return cum.select("series_id", "seq", pairs.alias("pairs"), sums.alias("abs_error_sum"),
                      mae.alias("mae"))
