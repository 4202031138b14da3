"""DuckDB SQL stating what the archive jobs return, used by the tests as an oracle.

Each constant is a complete query over views named after the input tables.
They are written the direct way (whole-series windows, one pass per threshold)
to check the skew-safe Spark plans against.
"""

ARCHIVE_RECORDS_CTE = r"""
lines AS (
    SELECT line_id, series_id, line,
           CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
    FROM rollup_archive
), raw AS (
    SELECT *,
           CASE WHEN is_obj THEN json_extract_string(line, '$.timestamp') END AS t_raw,
           CASE WHEN is_obj THEN json_extract_string(line, '$.cpu') END AS cpu_raw,
           CASE WHEN is_obj THEN json_extract_string(line, '$.mem') END AS mem_raw,
           CASE WHEN is_obj THEN json_extract_string(line, '$.violations') END AS v_raw,
           CASE WHEN is_obj THEN json_extract_string(line, '$.mean') END AS m_raw
    FROM lines
), typed AS (
    SELECT *,
           is_obj AND (cpu_raw IS NULL OR cpu_raw IN ('None', 'null')
                       OR mem_raw IS NULL OR mem_raw IN ('None', 'null')) AS dropped,
           CASE WHEN regexp_full_match(t_raw, '-?[0-9]+') THEN TRY_CAST(t_raw AS BIGINT) END AS epoch,
           CASE WHEN regexp_full_match(v_raw, '-?[0-9]+') THEN TRY_CAST(v_raw AS BIGINT) END AS violations,
           CASE WHEN regexp_full_match(m_raw, '-?[0-9]+') THEN TRY_CAST(m_raw AS BIGINT) END AS mean,
           CASE WHEN regexp_full_match(cpu_raw, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(cpu_raw AS DOUBLE) END AS cpu,
           CASE WHEN regexp_full_match(mem_raw, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(mem_raw AS DOUBLE) END AS mem
    FROM raw
), classified AS (
    SELECT *,
           CASE WHEN dropped THEN 'missing_metric'
                WHEN is_obj AND epoch IS NOT NULL AND violations IS NOT NULL AND mean IS NOT NULL
                     AND cpu IS NOT NULL AND mem IS NOT NULL THEN 'record'
                ELSE 'reject' END AS kind
    FROM typed
), latest AS (
    SELECT * FROM classified WHERE kind = 'record'
    QUALIFY row_number() OVER (PARTITION BY series_id, epoch ORDER BY line_id DESC) = 1
), records AS (
    SELECT series_id,
           row_number() OVER (PARTITION BY series_id ORDER BY epoch) AS seq,
           make_timestamp(epoch * 1000000) AS ts, cpu, mem, violations, mean,
           violations > 0 OR mean >= 70 AS violation
    FROM latest
)"""

REPLAY_ARCHIVE_SQL = f"WITH {ARCHIVE_RECORDS_CTE}\nSELECT * FROM records"

ARCHIVE_REJECTS_SQL = f"""WITH {ARCHIVE_RECORDS_CTE}
SELECT line_id, series_id, line FROM classified WHERE kind = 'reject'"""

ARCHIVE_QUALITY_REPORT_SQL = f"""WITH {ARCHIVE_RECORDS_CTE},
per_kind AS (
    SELECT series_id, count(*) AS lines,
           count(*) FILTER (WHERE kind = 'reject') AS rejected,
           count(*) FILTER (WHERE kind = 'missing_metric') AS missing_metric,
           count(*) FILTER (WHERE kind = 'record') AS record_lines
    FROM classified GROUP BY series_id
), kept AS (
    SELECT series_id, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts
    FROM records GROUP BY series_id
)
SELECT p.series_id, lines, rejected, missing_metric,
       record_lines - coalesce(records, 0) AS superseded, coalesce(records, 0) AS records,
       first_ts, last_ts,
       coalesce(CAST(epoch(last_ts) - epoch(first_ts) + 1 - records AS BIGINT), 0) AS missing_seconds
FROM per_kind p LEFT JOIN kept k USING (series_id)"""

# Stand-in score, alarms (threshold 0.5), next violation and both labels over ``records``.
LABELS_CTE = r"""
scored AS (
    SELECT *, coalesce(abs(cpu - lag(cpu) OVER w) / 100.0, 0.0) AS score,
           max(seq) OVER (PARTITION BY series_id) AS max_seq
    FROM records WINDOW w AS (PARTITION BY series_id ORDER BY seq)
), alarmed AS (
    SELECT *, seq > 1 AND score > 0.5 AS alarm,
           min(CASE WHEN violation THEN seq END) OVER (PARTITION BY series_id ORDER BY seq
               ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING) AS nv
    FROM scored
), documented AS (
    SELECT *,
           CASE WHEN alarm AND nv IS NOT NULL THEN 'TP' WHEN alarm THEN 'FP'
                WHEN nv IS NOT NULL THEN 'FN' ELSE 'TN' END AS doc_label,
           CASE WHEN alarm AND nv IS NOT NULL THEN CAST(nv - seq AS INTEGER) END AS lead_records,
           CASE WHEN alarm AND nv IS NOT NULL THEN CAST(50 - (nv - seq) AS INTEGER) END AS lead_score
    FROM alarmed
), forgiven AS (
    SELECT d.*,
           CASE WHEN d.doc_label = 'FN' AND EXISTS (
                    SELECT 1 FROM alarmed a WHERE a.series_id = d.series_id AND a.alarm
                      AND a.seq > d.seq AND a.seq <= d.seq + 49 AND a.nv IS NOT NULL
                      AND a.nv - d.seq < 50)
                THEN 'TN' ELSE d.doc_label END AS label
    FROM documented d
), final AS (
    SELECT * FROM forgiven WHERE seq <= max_seq - 50
)"""

# Records with the stand-in score, alarms (threshold 0.5), next violation and both labels.
LABELLED_CTE = ARCHIVE_RECORDS_CTE + "," + LABELS_CTE

PER_SERIES_REPORT = """
per AS (
    SELECT series_id,
           count(*) FILTER (WHERE label = 'TP') AS tp, count(*) FILTER (WHERE label = 'FP') AS fp,
           count(*) FILTER (WHERE label = 'TN') AS tn, count(*) FILTER (WHERE label = 'FN') AS fn,
           avg(lead_score) FILTER (WHERE label = 'TP') AS avg_lead_score
    FROM final GROUP BY series_id
)
SELECT s.series_id, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(tn, 0) AS tn,
       coalesce(fn, 0) AS fn, avg_lead_score,
       CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy
FROM (SELECT DISTINCT series_id FROM records) s LEFT JOIN per USING (series_id)"""

RAISE_ALARMS_SQL = f"""WITH {LABELLED_CTE}
SELECT series_id, seq, ts, score, alarm FROM alarmed"""

NEXT_VIOLATION_SQL = f"""WITH {LABELLED_CTE}
SELECT series_id, seq, violation, nv FROM alarmed"""

LABELS_DOCUMENTED_SQL = f"""WITH {LABELLED_CTE}
SELECT series_id, seq, alarm, violation, doc_label AS label, lead_score, lead_records FROM documented"""

LABEL_RECORDS_SQL = f"""WITH {LABELLED_CTE}
SELECT series_id, seq, alarm, violation, label, lead_score, lead_records FROM final"""

EVALUATE_ALARMS_SQL = f"WITH {LABELLED_CTE},{PER_SERIES_REPORT}"

FLEET_CONFUSION_SQL = f"""WITH {LABELLED_CTE},
c AS (
    SELECT count(DISTINCT series_id) AS series,
           count(*) FILTER (WHERE label = 'TP') AS tp, count(*) FILTER (WHERE label = 'FP') AS fp,
           count(*) FILTER (WHERE label = 'TN') AS tn, count(*) FILTER (WHERE label = 'FN') AS fn,
           avg(lead_score) FILTER (WHERE label = 'TP') AS avg_lead_score
    FROM final
)
SELECT series, tp, fp, tn, fn, avg_lead_score,
       CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c"""

LEAD_TIME_DISTRIBUTION_SQL = f"""WITH {LABELLED_CTE}
SELECT lead_records, CAST(50 - lead_records AS INTEGER) AS lead_score, count(*) AS tps,
       count(*) / sum(count(*)) OVER () AS share
FROM final WHERE label = 'TP' GROUP BY lead_records"""

RUNNING_REPORT_SQL = f"""WITH {LABELLED_CTE},
points AS (
    SELECT series_id, unnest(generate_series(60, max(seq), 60)) AS s
    FROM records GROUP BY series_id HAVING max(seq) >= 60
)
SELECT p.series_id, p.s AS seq,
       count(*) FILTER (WHERE f.label = 'TP') AS tp, count(*) FILTER (WHERE f.label = 'FP') AS fp,
       count(*) FILTER (WHERE f.label = 'TN') AS tn, count(*) FILTER (WHERE f.label = 'FN') AS fn,
       avg(f.lead_score) FILTER (WHERE f.label = 'TP') AS avg_lead_score,
       CASE WHEN count(f.seq) > 0 THEN count(*) FILTER (WHERE f.label IN ('TP', 'TN')) / count(f.seq) END
           AS accuracy
FROM points p LEFT JOIN final f ON f.series_id = p.series_id AND f.seq <= p.s - 50
GROUP BY p.series_id, p.s"""

THRESHOLD_SWEEP_SQL = ARCHIVE_RECORDS_CTE.join(["WITH ", r""",
scored AS (
    SELECT *, coalesce(abs(cpu - lag(cpu) OVER w) / 100.0, 0.0) AS score,
           max(seq) OVER (PARTITION BY series_id) AS max_seq,
           min(CASE WHEN violation THEN seq END) OVER (PARTITION BY series_id ORDER BY seq
               ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING) AS nv
    FROM records WINDOW w AS (PARTITION BY series_id ORDER BY seq)
), th AS (
    SELECT i, CAST(i AS DOUBLE) / 100.0 AS threshold FROM range(0, 101) t(i)
), per_t AS (
    SELECT s.*, th.threshold, s.seq > 1 AND s.score > th.threshold AS alarm
    FROM scored s, th
), labelled AS (
    SELECT d.*,
           CASE WHEN alarm AND nv IS NOT NULL THEN 'TP' WHEN alarm THEN 'FP'
                WHEN nv IS NOT NULL AND NOT EXISTS (
                    SELECT 1 FROM per_t a WHERE a.series_id = d.series_id AND a.threshold = d.threshold
                      AND a.alarm AND a.seq > d.seq AND a.seq <= d.seq + 49 AND a.nv IS NOT NULL
                      AND a.nv - d.seq < 50) THEN 'FN'
                ELSE 'TN' END AS label,
           CASE WHEN alarm AND nv IS NOT NULL THEN 50 - (nv - seq) END AS lead_score
    FROM per_t d WHERE d.seq <= d.max_seq - 50
), grid AS (
    SELECT s.series_id, th.threshold FROM (SELECT DISTINCT series_id FROM records) s, th
)
SELECT g.series_id, g.threshold,
       count(l.seq) FILTER (WHERE label = 'TP') AS tp, count(l.seq) FILTER (WHERE label = 'FP') AS fp,
       count(l.seq) FILTER (WHERE label = 'TN') AS tn, count(l.seq) FILTER (WHERE label = 'FN') AS fn,
       avg(lead_score) FILTER (WHERE label = 'TP') AS avg_lead_score,
       CASE WHEN count(l.seq) > 0 THEN count(l.seq) FILTER (WHERE label IN ('TP', 'TN')) / count(l.seq) END
           AS accuracy
FROM grid g LEFT JOIN labelled l ON l.series_id = g.series_id AND l.threshold = g.threshold
GROUP BY g.series_id, g.threshold"""])

ALERT_EVENTS_SQL = f"""WITH {LABELLED_CTE}
SELECT series_id, seq, 'alarm' AS kind, ts, 'stand_in' AS model FROM alarmed WHERE alarm
UNION ALL
SELECT series_id, seq, 'violation' AS kind, ts, 'stand_in' AS model FROM alarmed WHERE violation"""

VIOLATION_EPISODES_SQL = f"""WITH {ARCHIVE_RECORDS_CTE},
v AS (
    SELECT *, seq - row_number() OVER (PARTITION BY series_id ORDER BY seq) AS run
    FROM records WHERE violation
)
SELECT series_id, min(seq) AS first_seq, max(seq) AS last_seq, min(ts) AS start_ts, max(ts) AS end_ts,
       max(seq) - min(seq) + 1 AS records, max(mean) AS max_mean, max(violations) AS max_violations
FROM v GROUP BY series_id, run"""

ENCODE_METRICS_SQL = f"""WITH {ARCHIVE_RECORDS_CTE},
b AS (
    SELECT series_id, seq,
           CAST(floor(least(greatest(cpu, 0.0), 100.0) * 479.0 / 100.0 + 0.5) AS INTEGER) AS cpu_bit,
           CAST(floor(least(greatest(mem, 0.0), 100.0) * 479.0 / 100.0 + 0.5) AS INTEGER) AS mem_bit
    FROM records
)
SELECT series_id, seq, cpu_bit, mem_bit,
       list_concat(CAST(generate_series(cpu_bit, cpu_bit + 20) AS INTEGER[]),
                   CAST(generate_series(mem_bit + 500, mem_bit + 520) AS INTEGER[])) AS bits
FROM b"""

ENCODING_CHANGE_SCORE_SQL = f"""WITH {ARCHIVE_RECORDS_CTE},
b AS (
    SELECT series_id, seq,
           CAST(floor(least(greatest(cpu, 0.0), 100.0) * 479.0 / 100.0 + 0.5) AS INTEGER) AS cpu_bit
    FROM records
)
SELECT series_id, seq, cpu_bit,
       coalesce(least(abs(cpu_bit - lag(cpu_bit) OVER (PARTITION BY series_id ORDER BY seq)), 21) / 21.0,
                1.0) AS score
FROM b"""

BEST_FORECAST_SQL = f"""WITH {ARCHIVE_RECORDS_CTE},
pairs AS (
    SELECT series_id, cpu, lead(cpu) OVER (PARTITION BY series_id ORDER BY seq) AS nxt FROM records
), counts AS (
    SELECT series_id, cpu, nxt, count(*) AS n FROM pairs WHERE nxt IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY series_id, cpu) AS transitions,
           row_number() OVER (PARTITION BY series_id, cpu ORDER BY n DESC, nxt ASC) AS r
    FROM counts
)
SELECT series_id, cpu, nxt AS forecast, n / transitions AS confidence, CAST(transitions AS BIGINT) AS transitions
FROM ranked WHERE r = 1"""

ALIGN_FORECASTS_SQL = f"""WITH {ARCHIVE_RECORDS_CTE}
SELECT series_id, seq, cpu AS actual, list_transform(range(7), lambda k: cpu) AS forecasts,
       [lag(cpu, 1) OVER w, lag(cpu, 2) OVER w, lag(cpu, 3) OVER w, lag(cpu, 4) OVER w,
        lag(cpu, 5) OVER w, lag(cpu, 6) OVER w, lag(cpu, 7) OVER w] AS aligned
FROM records WINDOW w AS (PARTITION BY series_id ORDER BY seq)"""

FORECAST_ERROR_SQL = f"""WITH {ARCHIVE_RECORDS_CTE},
a AS (
    SELECT series_id, seq, cpu AS actual, unnest(range(1, 8)) AS k FROM records
), al AS (
    SELECT a.series_id, a.seq, a.k, a.actual, p.cpu AS aligned
    FROM a LEFT JOIN records p ON p.series_id = a.series_id AND p.seq = a.seq - a.k
), cum AS (
    SELECT series_id, seq, k,
           count(aligned) OVER w AS pairs,
           coalesce(sum(abs(actual - aligned)) OVER w, 0.0) AS abs_error_sum
    FROM al WINDOW w AS (PARTITION BY series_id, k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT series_id, seq, list(pairs ORDER BY k) AS pairs, list(abs_error_sum ORDER BY k) AS abs_error_sum,
       list(CASE WHEN pairs > 0 THEN abs_error_sum / pairs END ORDER BY k) AS mae
FROM cum GROUP BY series_id, seq"""

VIOLATIONS_BY_LOAD_SQL = f"""WITH {ARCHIVE_RECORDS_CTE}
SELECT CAST(least(greatest(floor(cpu / 10), 0), 9) * 10 AS INTEGER) AS cpu_level,
       CAST(least(greatest(floor(mem / 10), 0), 9) * 10 AS INTEGER) AS mem_level,
       count(*) AS records, count(*) FILTER (WHERE violation) AS violating,
       count(*) FILTER (WHERE violation) / count(*) AS violating_share, avg(mean) AS mean_latency_ms
FROM records GROUP BY 1, 2"""

VIOLATION_ONSET_PROFILE_SQL = f"""WITH {ARCHIVE_RECORDS_CTE}, marked AS (
    SELECT *, violation AND NOT coalesce(bool_or(violation) OVER (
        PARTITION BY series_id ORDER BY seq ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING), false) AS onset
    FROM records)
SELECT CAST(o.seq - r.seq AS INTEGER) AS records_before, count(*) AS onsets, avg(r.cpu) AS mean_cpu,
       avg(r.mem) AS mean_mem, avg(r.mean) AS mean_latency_ms
FROM marked o JOIN records r ON r.series_id = o.series_id AND r.seq BETWEEN o.seq - 50 AND o.seq
WHERE o.onset GROUP BY 1"""

REPUBLISH_SAMPLES_SQL = f"""WITH {ARCHIVE_RECORDS_CTE}
SELECT series_id, ts, encode(series_id) AS key,
       concat(CAST(epoch(ts) AS BIGINT), ',', CAST(trunc(cpu) AS BIGINT), ',', CAST(trunc(mem) AS BIGINT)) AS value
FROM records"""

_TRAINING_SQL = REPLAY_ARCHIVE_SQL.replace("rollup_archive", "training_archive")


def _shift(metric: str) -> str:
    return f"""(
    SELECT series_id, max(abs(a / training_records - b / records)) AS {metric}_shift FROM (
        SELECT series_id, sum(CAST(NOT now AS DOUBLE)) OVER upto AS a, sum(CAST(now AS DOUBLE)) OVER upto AS b
        FROM days WINDOW upto AS (PARTITION BY series_id ORDER BY {metric} RANGE UNBOUNDED PRECEDING))
    JOIN sizes USING (series_id) WHERE training_records > 0 AND records > 0 GROUP BY series_id)"""


LOAD_DRIFT_SQL = f"""
WITH days AS (
    SELECT series_id, cpu, mem, false AS now FROM ({_TRAINING_SQL})
    UNION ALL SELECT series_id, cpu, mem, true FROM ({REPLAY_ARCHIVE_SQL})),
sizes AS (SELECT series_id, count(*) FILTER (NOT now) AS training_records, count(*) FILTER (now) AS records FROM days GROUP BY series_id)
SELECT series_id, training_records, records, cpu_shift, mem_shift
FROM sizes LEFT JOIN {_shift("cpu")} c USING (series_id) LEFT JOIN {_shift("mem")} m USING (series_id)
"""
