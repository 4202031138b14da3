"""Mixing sources to target weights by repeating documents.

Each source has a repetition rate: what it should contribute over what it has.  A
document's number of copies is drawn from a Poisson distribution with that mean, by
inverting it at a hash of the document, so a rerun gives the same mix and sources are
treated independently.  Copies are then shuffled over the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slocast.functions.joins import broadcast_if_small
from slocast.llm.batches import packed_rows, quoted
from slocast.sources.sinks import stored


def poisson_distribution(rate: Column) -> Column:
    """Chances of at most 0, 1, 2, ... events, as far as they matter."""
    state = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("upto"))

    def add(done: Column, k: Column) -> Column:
        log = done["log"] + F.log(rate) - F.log(k)
        return F.struct(log.alias("log"),
                        F.concat(done["upto"], F.array(F.element_at(done["upto"], -1) + F.exp(log))).alias("upto"))

    most = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), state, add)["upto"]) \
        .otherwise(F.array(F.lit(1.0)))


def uniform(seed: int, *columns: str) -> Column:
    """A number in [0, 1) that depends on the values of the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(2.0**53)


def repetition_rates(docs: DataFrame, source_col: str = "source", weights: dict[str, float] | None = None,
                     temperature: float = 2.0, target_rows: int | None = None) -> DataFrame:
    """``source, rate``: how often a document of each source should occur on average.

    ``weights`` gives the share each source should have of ``target_rows`` (the number of
    rows of ``docs`` if not given); sources not named get none.  Without it a source of
    n documents weighs ``n ** (1 / temperature)``, which draws large and small sources
    together.  Documents without a source are one source.
    """
    sizes = docs.groupBy(F.col(quoted(source_col)).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("n", F.lit(1 / temperature)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        weighed = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    weighed = stored(weighed, "source-weights")
    total = weighed.agg(F.sum("weight"), F.sum("n")).first()
    rows = total[1] if target_rows is None else target_rows
    return weighed.select("source", (F.col("weight") * F.lit((rows or 0) / (total[0] or 1)) / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, source_col: str = "source", id_col: str = "doc_id",
                text_col: str = "text", seed: int = 0) -> DataFrame:
    """Each document as often as its source's rate has it on average, in random order, with ``copy`` from 1.

    A document may be left out, the more likely the lower its rate.  Repeated rows get
    equal numbers of copies.  Sources missing from ``rates`` contribute nothing.  Null and
    empty texts are mixed like others.  A column called ``copy`` is replaced.
    """
    docs = docs.drop("copy")
    rates = stored(rates.select("source", poisson_distribution(F.col("rate")).alias("upto")), "repetition-rates")
    key = [quoted(id_col), quoted(text_col)]
    drawn = docs.select(packed_rows(docs), F.col(quoted(source_col)).alias("of"), uniform(seed, *key).alias("at"),
                        F.xxhash64(F.lit(seed + 1), *key).alias("key"))
    copies = F.size(F.filter("upto", lambda x: x <= F.col("at")))
    drawn = drawn.join(broadcast_if_small(rates), F.col("of").eqNullSafe(F.col("source"))).withColumn("copies", copies) \
        .where("copies > 0").select("row", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    # Where a copy goes depends on its number too, so that copies spread over the result.
    return drawn.withColumn("place", F.xxhash64("key", "copy")).repartition("place").sortWithinPartitions("place") \
        .select("row.*", "copy")
