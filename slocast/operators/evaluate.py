"""Alarms, labels and confusion reports for early-warning SLO prediction.

Records are numbered per series (``seq``) and carry ``violation``.  A score
(model output, or the stand-in ``|cpu - previous cpu| / 100``) raises an alarm
when it is strictly above the threshold, never on a series' first record.

Labelling, with horizon ``H`` counted in records:

* ``nv``  -- first violating record in ``[seq, seq + H]`` (a violating record is its own)
* TP: alarm and ``nv`` exists (``lead_records = nv - seq``, ``lead_score = H - lead_records``);
  FP: alarm without ``nv``; FN: no alarm but ``nv`` exists; TN otherwise.
* forgiveness: an FN at ``s`` becomes TN when an alarm at ``a`` in ``(s, s + H - 1]``
  has ``nv(a) - s < H`` (the warning came in time for that violation anyway);
* maturity: the last ``H`` records of a series have no known outcome and are left out.

All look-ahead is bounded (at most ``2H - 1`` rows), so series are cut into
chunks with halo rows (see ``sequence.with_halo``) and no task holds a whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slocast import DEFAULT_THRESHOLD, HORIZON
from slocast.operators.sequence import (
    DEFAULT_CHUNK_ROWS, chunk_window, home_rows, number_rows, running_sum, with_halo,
)

LABEL_COLUMNS = ["series_id", "seq", "alarm", "violation", "label", "lead_score", "lead_records"]
REPORT_COLUMNS = ["tp", "fp", "tn", "fn", "avg_lead_score", "accuracy"]


def stand_in_score(records: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``score = |cpu - cpu of the previous record| / 100`` (0 for the first record)."""
    h = with_halo(records, behind=1, ahead=0, chunk_rows=chunk_rows)
    prev = F.lag("cpu", 1).over(chunk_window())
    h = h.withColumn("score", F.coalesce(F.abs(F.col("cpu") - prev) / F.lit(100.0), F.lit(0.0)))
    return home_rows(h)


def alarm_expr(threshold: float = DEFAULT_THRESHOLD) -> Column:
    return (F.col("seq") > 1) & (F.col("score") > F.lit(float(threshold)))


def raise_alarms(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return scored.withColumn("alarm", alarm_expr(threshold))


def _nv(horizon: int) -> Column:
    frame = chunk_window().rowsBetween(0, horizon)
    return F.min(F.when(F.col("violation"), F.col("seq"))).over(frame)


def next_violation(records: DataFrame, horizon: int = HORIZON,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``nv``: the first violating ``seq`` within the next ``horizon`` records, inclusive."""
    h = with_halo(records, behind=0, ahead=horizon, chunk_rows=chunk_rows)
    return home_rows(h.withColumn("nv", _nv(horizon)))


def _doc_label(alarm: Column, nv: Column, horizon: int) -> list[Column]:
    label = (F.when(alarm & nv.isNotNull(), "TP").when(alarm, "FP")
             .when(nv.isNotNull(), "FN").otherwise("TN"))
    lead_records = F.when(alarm & nv.isNotNull(), (nv - F.col("seq")).cast("int"))
    return [label, lead_records, (F.lit(horizon) - lead_records).cast("int")]


def label_all(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, horizon: int = HORIZON,
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every label stage at once for scored records.

    Adds ``alarm, nv, doc_label, label, lead_records, lead_score, mature`` where
    ``doc_label`` is the documented label, ``label`` the label after forgiveness and
    ``mature`` whether the record's outcome is known (not among the last ``horizon``).
    """
    h = with_halo(scored, behind=0, ahead=2 * horizon - 1, chunk_rows=chunk_rows)
    w = chunk_window()
    h = h.withColumn("alarm", alarm_expr(threshold)).withColumn("nv", _nv(horizon))
    label, lead_records, lead_score = _doc_label(F.col("alarm"), F.col("nv"), horizon)
    h = h.withColumn("doc_label", label).withColumn("lead_records", lead_records) \
         .withColumn("lead_score", lead_score)
    first_alarm_nv = F.min(F.when(F.col("alarm"), F.col("nv"))).over(w.rowsBetween(1, horizon - 1))
    forgiven = (F.col("doc_label") == "FN") & (first_alarm_nv - F.col("seq") < horizon)
    h = h.withColumn("label", F.when(forgiven, F.lit("TN")).otherwise(F.col("doc_label")))
    h = h.withColumn("mature", F.lead("seq", horizon).over(w).isNotNull())
    return home_rows(h)


def labels_documented(labelled: DataFrame) -> DataFrame:
    return labelled.select("series_id", "seq", "alarm", "violation",
                           F.col("doc_label").alias("label"), "lead_score", "lead_records")


def label_records(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("mature")).select(*LABEL_COLUMNS)


def _report(tp: Column, fp: Column, tn: Column, fn: Column, lead_sum: Column) -> list[Column]:
    total = tp + fp + tn + fn
    return [
        tp.alias("tp"), fp.alias("fp"), tn.alias("tn"), fn.alias("fn"),
        F.when(tp > 0, lead_sum / tp).cast("double").alias("avg_lead_score"),
        F.when(total > 0, (tp + tn) / total).cast("double").alias("accuracy"),
    ]


def confusion(labels: DataFrame, by: list[str]) -> DataFrame:
    """Counts per label, mean ``lead_score`` over TPs and accuracy, per ``by`` group."""
    agg = labels.groupBy(*by).agg(
        F.count_if(F.col("label") == "TP").alias("_tp"),
        F.count_if(F.col("label") == "FP").alias("_fp"),
        F.count_if(F.col("label") == "TN").alias("_tn"),
        F.count_if(F.col("label") == "FN").alias("_fn"),
        F.sum(F.when(F.col("label") == "TP", F.col("lead_score"))).alias("_lead"),
    )
    return agg.select(*by, *_report(F.col("_tp"), F.col("_fp"), F.col("_tn"), F.col("_fn"),
                                    F.col("_lead")))


def evaluate_per_series(records: DataFrame, labelled: DataFrame) -> DataFrame:
    """One report row per series having at least one record (zeros when none are labelled)."""
    series = records.select("series_id").distinct()
    rep = confusion(label_records(labelled), ["series_id"])
    out = series.join(rep, "series_id", "left")
    return out.select("series_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ["tp", "fp", "tn", "fn"]],
                      "avg_lead_score", "accuracy")


def fleet_confusion(labels: DataFrame) -> DataFrame:
    """One pooled row: counts, lead, accuracy, precision and recall."""
    agg = labels.agg(
        F.count_distinct("series_id").alias("series"),
        F.count_if(F.col("label") == "TP").alias("tp"),
        F.count_if(F.col("label") == "FP").alias("fp"),
        F.count_if(F.col("label") == "TN").alias("tn"),
        F.count_if(F.col("label") == "FN").alias("fn"),
        F.sum(F.when(F.col("label") == "TP", F.col("lead_score"))).alias("_lead"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ["tp", "fp", "tn", "fn"])
    total = tp + fp + tn + fn
    return agg.select(
        "series", "tp", "fp", "tn", "fn",
        F.when(tp > 0, F.col("_lead") / tp).cast("double").alias("avg_lead_score"),
        F.when(total > 0, (tp + tn) / total).cast("double").alias("accuracy"),
        F.when(tp + fp > 0, tp / (tp + fp)).cast("double").alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).cast("double").alias("recall"),
    )


def lead_time_distribution(labels: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Number and share of true positives by distance (records) to the violation."""
    counts = (labels.where(F.col("label") == "TP")
              .groupBy("lead_records").agg(F.count(F.lit(1)).alias("tps")))
    # At most horizon + 1 rows remain, so one un-partitioned window is cheap.
    everything = Window.partitionBy()
    return counts.select(
        F.col("lead_records").cast("int").alias("lead_records"),
        (F.lit(horizon) - F.col("lead_records")).cast("int").alias("lead_score"),
        "tps",
        (F.col("tps") / F.sum("tps").over(everything)).cast("double").alias("share"),
    )


def _label_counts() -> dict[str, Column]:
    counts = {x.lower(): (F.col("label") == x).cast("long") for x in ("TP", "FP", "TN", "FN")}
    return counts | {"lead": F.when(F.col("label") == "TP", F.col("lead_score")).otherwise(0).cast("long")}


def label_totals(labels: DataFrame) -> DataFrame:
    """``series_id, tp, fp, tn, fn, lead``: labels of each kind per host, and the sum of lead scores."""
    return labels.groupBy("series_id").agg(*[F.sum(c).alias(k) for k, c in _label_counts().items()])


def running_report(labels: DataFrame, records: DataFrame, every: int = 60, horizon: int = HORIZON,
                   before: DataFrame | None = None) -> DataFrame:
    """Cumulative report at every ``every``-th record, counting records labelled by then.

    At record ``s`` the labelled records are those with ``seq <= s - horizon``.
    Each labelled record is assigned to the first report that includes it, and
    reports are cumulative sums over those assignments.  ``before`` has the totals
    (see ``label_totals``) of labels from before ``labels`` and ``records`` begin.
    """
    first_report = (F.ceil((F.col("seq") + horizon) / every) * every).cast("bigint")
    counts = _label_counts()
    hist = labels.select("series_id", first_report.alias("seq"), *[c.alias(k) for k, c in counts.items()])
    step = F.lit(every).cast("bigint")
    ends = records.groupBy("series_id").agg((F.ceil(F.min("seq") / every) * every).cast("bigint").alias("_min"),
                                            F.max("seq").alias("_max"))
    points = (ends.where(F.col("_max") >= F.col("_min"))
              .select("series_id", F.explode(F.sequence(F.col("_min"), F.col("_max"), step)).alias("seq"))
              .select("series_id", "seq", *[F.lit(0).cast("long").alias(c) for c in counts]))
    # Labels whose first report lies past the series' end fall out in the join below.
    given = hist.unionByName(points)
    if before is not None:
        given = given.unionByName(before.withColumn("seq", F.lit(0).cast("bigint")))
    per_point = given.groupBy("series_id", "seq").agg(*[F.sum(c).alias(c) for c in counts])
    block = F.floor(F.col("seq") / (every * 10_000))
    cum = running_sum(per_point, "series_id", ["seq"], block, {f"c_{c}": F.col(c) for c in counts})
    valid = points.select("series_id", "seq")
    cum = cum.join(valid, ["series_id", "seq"])
    return cum.select("series_id", "seq",
                      *_report(F.col("c_tp"), F.col("c_fp"), F.col("c_tn"), F.col("c_fn"),
                               F.col("c_lead")))


def threshold_sweep(scored: DataFrame, thresholds: int = 100, horizon: int = HORIZON,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Reports per series at thresholds ``i / thresholds`` for ``i = 0..thresholds``.

    Scores and ``nv`` are computed once.  For each record two counts decide its
    label at every threshold: ``n`` = thresholds strictly below its own score
    (it alarms at threshold ``i`` iff ``i < n``) and ``m`` = thresholds strictly
    below the best score among the later alarms that would forgive it.  Labels at
    all thresholds then follow from histograms of ``n`` and ``max(n, m)`` and
    cumulative sums over the threshold index -- forgiveness is recomputed exactly
    per threshold without replaying the records once per threshold.
    """
    k = thresholds

    def below(c: Column) -> Column:
        """Number of thresholds strictly below ``c``; those next to it are compared exactly."""
        near = F.least(F.greatest(F.floor(c * k), F.lit(1)), F.lit(k - 1))
        at_edge = [F.when(c > (near + i).cast("double") / F.lit(float(k)), 1).otherwise(0) for i in (-1, 0, 1)]
        return F.coalesce(near - 1 + at_edge[0] + at_edge[1] + at_edge[2], F.lit(0)).cast("int")

    h = with_halo(scored, behind=0, ahead=2 * horizon - 1, chunk_rows=chunk_rows)
    w = chunk_window()
    h = h.withColumn("nv", _nv(horizon)).withColumn("mature", F.lead("seq", horizon).over(w).isNotNull())
    cand = F.when((F.col("seq") > 1) & F.col("nv").isNotNull(), F.struct(F.col("nv"), F.col("score")))
    h = h.withColumn("_later", F.collect_list(cand).over(w.rowsBetween(1, horizon - 1)))
    forgive_score = F.array_max(F.transform(
        F.filter("_later", lambda x: x["nv"] - F.col("seq") < horizon), lambda x: x["score"]))
    h = h.withColumn("n", F.when(F.col("seq") > 1, below(F.col("score"))).otherwise(F.lit(0))) \
         .withColumn("m", below(forgive_score))
    lab = home_rows(h).where(F.col("mature"))
    has_nv = F.col("nv").isNotNull()
    lead = (F.lit(horizon) - (F.col("nv") - F.col("seq"))).cast("long")
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    # Each record contributes at two grid positions: its n (alarm side) and max(n, m) (miss side).
    alarm_side = lab.select(
        "series_id", F.col("n").alias("idx"),
        F.when(has_nv, one).otherwise(zero).alias("tp_at"),
        F.when(has_nv, lead).otherwise(zero).alias("lead_at"),
        F.when(~has_nv, one).otherwise(zero).alias("fp_at"),
        zero.alias("fn_at"), one.alias("all_at"))
    miss_side = lab.where(has_nv).select(
        "series_id", F.greatest("n", "m").alias("idx"), zero.alias("tp_at"), zero.alias("lead_at"),
        zero.alias("fp_at"), one.alias("fn_at"), zero.alias("all_at"))
    series = scored.select("series_id").distinct()
    pad = series.select("series_id", F.explode(F.sequence(F.lit(0), F.lit(k + 1))).alias("idx"),
                        zero.alias("tp_at"), zero.alias("lead_at"), zero.alias("fp_at"),
                        zero.alias("fn_at"), zero.alias("all_at"))
    cols = ["tp_at", "lead_at", "fp_at", "fn_at", "all_at"]
    hist = alarm_side.unionByName(miss_side).unionByName(pad).groupBy("series_id", "idx").agg(
        *[F.sum(c).alias(c) for c in cols])
    # At most thresholds + 2 rows per series: these windows stay small.
    ws = Window.partitionBy("series_id")
    above = ws.orderBy(F.col("idx").desc()).rowsBetween(Window.unboundedPreceding, -1)
    upto = ws.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    res = hist.select(
        "series_id", "idx",
        F.coalesce(F.sum("tp_at").over(above), zero).alias("tp"),
        F.coalesce(F.sum("lead_at").over(above), zero).alias("lead"),
        F.coalesce(F.sum("fp_at").over(above), zero).alias("fp"),
        F.sum("fn_at").over(upto).alias("fn"),
        F.sum("all_at").over(ws).alias("total"),
    ).where(F.col("idx") <= k)
    tn = F.col("total") - F.col("tp") - F.col("fp") - F.col("fn")
    return res.select(
        "series_id", (F.col("idx").cast("double") / F.lit(float(k))).alias("threshold"),
        *_report(F.col("tp"), F.col("fp"), tn, F.col("fn"), F.col("lead")))


def alert_events(alarms: DataFrame, model: str = "stand_in") -> DataFrame:
    """One event per raised alarm and one per violating record."""
    a = alarms.where(F.col("alarm")).select("series_id", "seq", F.lit("alarm").alias("kind"), "ts")
    v = alarms.where(F.col("violation")).select("series_id", "seq", F.lit("violation").alias("kind"), "ts")
    return a.unionByName(v).withColumn("model", F.lit(model))


def violation_episodes(records: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Maximal runs of consecutive violating records per series.

    Violating records are numbered among themselves; ``seq - rank`` is then
    constant within a run, so each run is one group of an ordinary aggregate.
    """
    viol = records.where(F.col("violation"))
    ranked = number_rows(viol, "series_id", ["seq"], F.floor((F.col("seq") - 1) / chunk_rows),
                         out="_rank")
    return (ranked.groupBy("series_id", (F.col("seq") - F.col("_rank")).alias("_run")).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.max("mean").alias("max_mean"), F.max("violations").alias("max_violations"))
        .select("series_id", "first_seq", "last_seq", "start_ts", "end_ts",
                (F.col("last_seq") - F.col("first_seq") + 1).alias("records"),
                "max_mean", "max_violations"))


def incident_warnings(alarms: DataFrame, horizon: int = HORIZON, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Incidents of broken latency objective, each with the first alarm in the ``horizon`` records before it.

    An incident begins where none of the ``horizon`` records before violates, and lasts until the last
    violating record before the next one begins.
    """
    h, before = with_halo(alarms, behind=horizon, chunk_rows=chunk_rows), chunk_window().rowsBetween(-horizon, -1)
    starts = F.col("violation") & ~F.coalesce(F.bool_or("violation").over(before), F.lit(False))
    warning = F.min(F.when(F.col("alarm"), F.struct("seq", "ts"))).over(before)
    violating = home_rows(h.withColumns({"starts": starts, "warning": F.when(starts, warning)})).where("violation")
    numbered = running_sum(violating, "series_id", ["seq"], F.floor((F.col("seq") - 1) / chunk_rows),
                           {"incident": F.col("starts").cast("int")})
    return numbered.groupBy("series_id", "incident").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"), F.count("*").alias("violating_records"), F.max("warning").alias("w")).select(
        "series_id", "first_seq", "last_seq", "start_ts", "end_ts", "violating_records", F.col("w.seq").alias("warning_seq"),
        (F.unix_seconds("start_ts") - F.unix_seconds("w.ts")).alias("lead_seconds"))


def violations_by_load(records: DataFrame) -> DataFrame:
    """Share of violating records and mean latency per cpu and memory level, in steps of ten percent."""
    def level(c: str) -> Column:
        return (F.least(F.greatest(F.floor(F.col(c) / 10), F.lit(0)), F.lit(9)) * 10).cast("int")
    return records.groupBy(level("cpu").alias("cpu_level"), level("mem").alias("mem_level")).agg(
        F.count("*").alias("records"), F.count_if("violation").alias("violating"),
        F.avg(F.col("violation").cast("double")).alias("violating_share"), F.avg("mean").alias("mean_latency_ms"))


def violation_onset_profile(records: DataFrame, horizon: int = HORIZON,
                            chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Mean load and latency 0 to ``horizon`` records before violations begin.

    A violation begins where none of the ``horizon`` records before it violates.
    """
    h, w = with_halo(records, behind=horizon, ahead=horizon, chunk_rows=chunk_rows), chunk_window()
    quiet = ~F.coalesce(F.bool_or("violation").over(w.rowsBetween(-horizon, -1)), F.lit(False))
    h = h.withColumn("onset", F.when(F.col("violation") & quiet, F.col("seq")))
    ahead = home_rows(h.withColumn("onsets", F.collect_list("onset").over(w.rowsBetween(0, horizon))))
    return ahead.select("seq", "cpu", "mem", "mean", F.explode("onsets").alias("onset")) \
        .groupBy((F.col("onset") - F.col("seq")).cast("int").alias("records_before")).agg(
            F.count("*").alias("onsets"), F.avg("cpu").alias("mean_cpu"), F.avg("mem").alias("mean_mem"),
            F.avg("mean").alias("mean_latency_ms"))
