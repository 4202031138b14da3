"""How far a host's load has moved from one day to another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slocast.operators.sequence import running_sum


def load_drift(learnt: DataFrame, records: DataFrame) -> DataFrame:
    """Per host the records of both days and, for cpu and mem, the greatest distance of their distributions.

    The distance is the greatest difference between the shares of records with at most some value.  It is
    null for a host that is missing on one of the days.
    """
    days = learnt.select("series_id", "cpu", "mem", F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        records.select("series_id", "cpu", "mem", F.lit(0).alias("a"), F.lit(1).alias("b")))
    sizes = days.groupBy("series_id").agg(F.sum("a").alias("training_records"), F.sum("b").alias("records"))
    out = sizes
    for metric in ("cpu", "mem"):
        values = days.groupBy("series_id", metric).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        # Values are added up in blocks of one percent, as they may have any number of digits.
        block = F.floor(F.least(F.greatest(F.col(metric), F.lit(-1.0)), F.lit(101.0)))
        upto = running_sum(values.select("series_id", metric, "a", "b"), "series_id", [metric], block,
                           {"upto_a": F.col("a"), "upto_b": F.col("b")}).join(sizes, "series_id")
        apart: Column = F.abs(F.try_divide("upto_a", "training_records") - F.try_divide("upto_b", "records"))
        out = out.join(upto.groupBy("series_id").agg(F.max(apart).alias(f"{metric}_shift")), "series_id")
    return out
