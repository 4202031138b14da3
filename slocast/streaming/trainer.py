"""Learning the load model from a stream, in versions that scoring can use meanwhile.

A host completes a version with every ``VERSION_RECORDS`` records.  Counts carry the version in which
they were learnt, so a version of a model is the sum of its own counts and all earlier ones, and nothing
published is ever written again.  Each micro-batch writes its counts first and the list of versions it
completes last: a version counts from then on.  Now and then a micro-batch also adds up all before it,
so that readers don't have to open ever more files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slocast.operators.transitions import CONTEXT, STEPS, transitions_into
from slocast.sources.versioned import path_exists
from slocast.streaming.archive_stream import read_archive_stream
from slocast.streaming.tails import RECORD_SCHEMA, go_on, write_batch

VERSION_RECORDS = 2185
ADD_UP_EVERY = 50      # micro-batches
COUNT_KEYS = ["version", "date", *CONTEXT, "step", "next"]
COUNT_SCHEMA = "version bigint, date date, series_id string, before int, level int, step int, next int, n bigint"
VERSION_SCHEMA = "series_id string, version bigint, records bigint, last_ts timestamp"


def _version(records: str) -> Column:
    return F.ceil(F.col(records) / VERSION_RECORDS).cast("bigint")


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the micro-batches that wrote all they had to below ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName()) for f in found or [])


def read_counts(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """What was learnt up to a micro-batch, or up to the last finished one."""
    batches = finished_batches(spark, f"{out_dir}/versions")
    batches = [b for b in batches if upto is None or b <= upto] + ([] if upto is None or upto in batches else [upto])
    sums = [b for b in finished_batches(spark, f"{out_dir}/sums") if b in batches]
    paths = [f"{out_dir}/sums/{sums[-1]}"] if sums else []
    paths += [f"{out_dir}/counts/{b}" for b in batches if not sums or b > sums[-1]]
    counts = spark.read.schema(COUNT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], COUNT_SCHEMA)
    return counts.groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n"))


def learn_next(out_dir: str):
    """What learns from each micro-batch of archive lines, to be called with it and its number."""
    def run(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        if path_exists(spark, f"{out_dir}/versions/{batch_id}/_SUCCESS"):
            return     # run again after it had finished
        rows = go_on(lines, batch_id, out_dir, keep=STEPS + 1)
        fresh = F.col("seq") > F.col("done")
        counts = transitions_into(rows, fresh).withColumn("version", _version("seq")).groupBy(*COUNT_KEYS)
        write_batch(counts.agg(F.count("*").alias("n")), f"{out_dir}/counts", batch_id)
        if batch_id % ADD_UP_EVERY == ADD_UP_EVERY - 1:
            write_batch(read_counts(spark, out_dir, batch_id), f"{out_dir}/sums", batch_id)
        complete = rows.where(fresh & (F.col("seq") % VERSION_RECORDS == 0))
        write_batch(_versions(complete), f"{out_dir}/versions", batch_id)
    return run


def _versions(last: DataFrame) -> DataFrame:
    return last.select("series_id", _version("seq").alias("version"), F.col("seq").alias("records"), F.col("ts").alias("last_ts"))


def start_trainer(spark: SparkSession, archive_path: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None):
    """Learn from archive lines that arrive below ``archive_path``; returns the StreamingQuery."""
    lines = read_archive_stream(spark, archive_path, max_files_per_trigger)
    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(learn_next(out_dir)) \
        .trigger(availableNow=True).start()


def end_training(spark: SparkSession, out_dir: str) -> None:
    """Publish what each host learnt after its last version.  The stream must not go on afterwards."""
    batches = finished_batches(spark, f"{out_dir}/versions")
    if batches and not path_exists(spark, f"{out_dir}/ended/_SUCCESS"):
        last = spark.read.schema(RECORD_SCHEMA).parquet(f"{out_dir}/last/{batches[-1]}")
        newest = last.groupBy("series_id").agg(F.max(F.struct("seq", "ts")).alias("r")).select("series_id", "r.*")
        _versions(newest.where(F.col("seq") % VERSION_RECORDS != 0)).write.mode("overwrite").parquet(f"{out_dir}/ended")


def read_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All published versions: ``series_id, version, records, last_ts``."""
    paths = [f"{out_dir}/versions/{b}" for b in finished_batches(spark, f"{out_dir}/versions")]
    paths += [f"{out_dir}/ended"] if path_exists(spark, f"{out_dir}/ended/_SUCCESS") else []
    return spark.read.schema(VERSION_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], VERSION_SCHEMA)


def load_counts(spark: SparkSession, out_dir: str, version: int | None = None) -> DataFrame:
    """Counts of each host's latest published version, or of one that is given, for ``transitions.shares``."""
    latest = read_versions(spark, out_dir)
    latest = latest if version is None else latest.where(F.col("version") == version)
    latest = latest.groupBy("series_id").agg(F.max("version").alias("latest"))
    counts = read_counts(spark, out_dir).join(latest, "series_id").where(F.col("version") <= F.col("latest"))
    return counts.groupBy("date", *CONTEXT, "step", "next").agg(F.sum("n").alias("n"))


def compare_versions(versions: DataFrame, counts: DataFrame, levels: DataFrame) -> DataFrame:
    """Published versions with ``test_score``: the mean score that each gives a host's later records.

    ``levels`` has ``series_id, before, level, next`` for each of those records.  A version's share of a
    transition only changes where its context was learnt again, so changes are added up from version to
    version, and no version has to score the records.
    """
    asked = levels.groupBy(*CONTEXT, "next").agg(F.count("*").alias("times"))
    totals = asked.groupBy("series_id").agg(F.sum("times").alias("all"))
    learnt = counts.where("step = 1").groupBy(*CONTEXT, "next", "version").agg(F.sum("n").alias("n"))
    changes = learnt.groupBy(*CONTEXT, "version").agg(F.sum("n").alias("of"))
    upto = Window.partitionBy(*CONTEXT, "next").orderBy("version")
    share = asked.join(changes, CONTEXT).join(learnt, [*CONTEXT, "next", "version"], "left") \
        .withColumn("share", F.coalesce(F.sum("n").over(upto), F.lit(0)) / F.sum("of").over(upto))
    gain = F.col("times") * (F.col("share") - F.coalesce(F.lag("share").over(upto), F.lit(0.0)))
    gains = share.withColumn("gain", gain).groupBy("series_id", "version").agg(F.sum("gain").alias("gain"))
    by_version = Window.partitionBy("series_id").orderBy("version")
    known = F.coalesce(F.sum("gain").over(by_version), F.lit(0.0)) / F.col("all")
    return versions.join(gains, ["series_id", "version"], "left").join(totals, "series_id", "left") \
        .withColumn("test_score", F.least(F.greatest(1 - known, F.lit(0.0)), F.lit(1.0))) \
        .withColumn("test_score", F.when(F.col("all").isNotNull(), F.col("test_score"))).drop("gain", "all")
