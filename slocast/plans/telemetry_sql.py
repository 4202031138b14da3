"""DuckDB SQL stating what the message and rollup jobs return (test oracles)."""

from slocast.plans.archive_sql import LABELS_CTE, PER_SERIES_REPORT
from slocast.plans.requests_sql import REQUEST_LATENCIES_SQL

# Valid messages of both topics, each once, with their broker time.
PARSED_CTE = r"""
stat_msgs AS (
    SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" AS broker_ts FROM stat_messages
), stat_fields AS (
    SELECT topic, "partition", "offset", broker_ts, decode(key) AS series_id,
           list_transform(string_split(regexp_replace(decode(value), '^\s+|\s+$', '', 'g'), ','),
                          lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
    FROM stat_msgs
), stat_typed AS (
    SELECT topic, series_id, "partition", "offset", broker_ts,
           CASE WHEN len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS epoch,
           CASE WHEN len(f) = 3 AND regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS cpu,
           CASE WHEN len(f) = 3 AND regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS mem
    FROM stat_fields
), s AS (
    SELECT topic, series_id, make_timestamp(epoch * 1000000) AS ts, cpu, mem, "partition", "offset", broker_ts
    FROM stat_typed
    WHERE series_id IS NOT NULL AND epoch IS NOT NULL AND cpu IS NOT NULL AND mem IS NOT NULL
), resp_msgs AS (
    SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" AS broker_ts FROM response_messages
), resp_fields AS (
    SELECT topic, "partition", "offset", broker_ts, decode(key) AS series_id,
           list_transform(string_split(regexp_replace(decode(value), '^\s+|\s+$', '', 'g'), ','),
                          lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
    FROM resp_msgs
), resp_typed AS (
    SELECT topic, series_id, "partition", "offset", broker_ts,
           CASE WHEN len(f) = 2 AND regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS millis,
           CASE WHEN len(f) = 2 AND regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS epoch
    FROM resp_fields
), r AS (
    SELECT topic, series_id, make_timestamp(epoch * 1000000) AS ts, millis AS response_ms, "partition",
           "offset", broker_ts
    FROM resp_typed
    WHERE series_id IS NOT NULL AND epoch IS NOT NULL AND millis IS NOT NULL AND millis >= 0
)"""

PARSE_STATS_SQL = f"""WITH {PARSED_CTE}
SELECT series_id, ts, cpu, mem, "partition", "offset" FROM s"""

PARSE_RESPONSES_SQL = f"""WITH {PARSED_CTE}
SELECT series_id, ts, response_ms, "partition", "offset" FROM r"""

# The parsed topics plus the per-second rollup and its two sides.
ROLLUP_CTE = PARSED_CTE + r""",
last AS (
    SELECT series_id, ts, arg_max(cpu, ("offset", "partition")) AS cpu,
           arg_max(mem, ("offset", "partition")) AS mem, count(*) AS samples
    FROM s GROUP BY series_id, ts
), lat AS (
    SELECT series_id, ts, CAST(sum(response_ms) AS BIGINT) AS summation, count(*) AS count,
           max(response_ms) AS max, count(*) FILTER (WHERE response_ms >= 70) AS violations,
           CAST(floor(sum(response_ms) / count(*)) AS BIGINT) AS mean
    FROM r WHERE response_ms > 0 GROUP BY series_id, ts
), rollup AS (
    SELECT last.series_id, last.ts, cpu, mem, summation, count, max, violations, mean,
           violations > 0 OR mean >= 70 AS violation
    FROM last JOIN lat USING (series_id, ts)
    WHERE cpu <> 0
)"""

BATCH_ROLLUP_SQL = f"WITH {ROLLUP_CTE}\nSELECT * FROM rollup"

LATEST_STATS_SQL = f"WITH {ROLLUP_CTE}\nSELECT series_id, ts, cpu, mem, samples FROM last"

RESPONSE_ROLLUP_SQL = f"WITH {ROLLUP_CTE}\nSELECT * FROM lat"

ROLLUP_KEEP_ZEROS_SQL = f"""WITH {ROLLUP_CTE},
lat0 AS (
    SELECT series_id, ts, CAST(sum(response_ms) AS BIGINT) AS summation, count(*) AS count,
           max(response_ms) AS max, count(*) FILTER (WHERE response_ms >= 70) AS violations,
           CAST(floor(sum(response_ms) / count(*)) AS BIGINT) AS mean
    FROM r GROUP BY series_id, ts
)
SELECT last.series_id, last.ts, cpu, mem, summation, count, max, violations, mean,
       violations > 0 OR mean >= 70 AS violation
FROM last JOIN lat0 USING (series_id, ts)"""

INGEST_MESSAGES_SQL = f"""WITH {PARSED_CTE}
SELECT topic, "partition", "offset", 'sample' AS kind, series_id, ts, cpu, mem,
       CAST(NULL AS BIGINT) AS response_ms, broker_ts FROM s
UNION ALL
SELECT topic, "partition", "offset", 'response' AS kind, series_id, ts,
       CAST(NULL AS INTEGER) AS cpu, CAST(NULL AS INTEGER) AS mem, response_ms, broker_ts FROM r"""

LATE_MESSAGE_REPORT_SQL = f"""WITH {PARSED_CTE},
both_topics AS (
    SELECT topic, series_id, ts, broker_ts FROM s UNION ALL SELECT topic, series_id, ts, broker_ts FROM r
)
SELECT topic, series_id, count(*) AS messages,
       count(*) FILTER (WHERE (epoch_us(broker_ts) - epoch_us(ts) - 1000000) / 1e6 > 6) AS late,
       max((epoch_us(broker_ts) - epoch_us(ts) - 1000000) / 1e6) AS max_lateness_s
FROM both_topics GROUP BY ALL"""

MESSAGE_REJECTS_SQL = r"""
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", key, value, 3 AS n_fields FROM stat_messages
    UNION ALL
    SELECT DISTINCT topic, "partition", "offset", key, value, 2 AS n_fields FROM response_messages
), f AS (
    SELECT *, decode(key) AS key_text, decode(value) AS value_text,
           list_transform(string_split(regexp_replace(decode(value), '^\s+|\s+$', '', 'g'), ','),
                          lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
    FROM m
), ok AS (
    SELECT *,
           len(f) = n_fields AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '-?[0-9]+')))
           AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
           AND (n_fields = 2 OR (TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
           AS well_formed
    FROM f
)
SELECT topic, "partition", "offset", key_text, value_text,
       CASE WHEN key_text IS NULL THEN 'no_key'
            WHEN NOT well_formed THEN 'malformed'
            WHEN n_fields = 2 AND TRY_CAST(f[1] AS BIGINT) < 0 THEN 'negative' END AS reason
FROM ok
WHERE key_text IS NULL OR NOT well_formed OR (n_fields = 2 AND TRY_CAST(f[1] AS BIGINT) < 0)"""

HOURLY_HOST_SLO_SQL = f"""WITH {ROLLUP_CTE}
SELECT series_id, date_trunc('hour', ts) AS hour, count(*) AS seconds,
       count(*) FILTER (WHERE violation) AS violating_seconds, CAST(sum(count) AS BIGINT) AS requests,
       CAST(sum(violations) AS BIGINT) AS slow_requests, max(max) AS max_ms,
       sum(summation) / sum(count) AS mean_ms, avg(cpu) AS avg_cpu
FROM rollup GROUP BY ALL"""

WORST_HOSTS_SQL = f"""WITH {ROLLUP_CTE},
per AS (
    SELECT series_id, count(*) FILTER (WHERE violation) AS violating_seconds, count(*) AS seconds,
           CAST(sum(violations) AS BIGINT) AS slow_requests
    FROM rollup GROUP BY series_id
)
SELECT CAST(row_number() OVER (ORDER BY violating_seconds DESC, slow_requests DESC, series_id) AS INTEGER)
       AS rank, series_id, violating_seconds, seconds, slow_requests
FROM per ORDER BY rank LIMIT 10"""

ROLE_SLO_SUMMARY_SQL = f"""WITH {ROLLUP_CTE}
SELECT coalesce(h.role, 'unknown') AS role, date_trunc('hour', ts) AS hour,
       count(DISTINCT r.series_id) AS hosts, count(*) AS seconds,
       count(*) FILTER (WHERE violation) AS violating_seconds,
       count(*) FILTER (WHERE violation) / count(*) AS share
FROM rollup r LEFT JOIN hosts h USING (series_id) GROUP BY ALL"""

HOST_COVERAGE_SQL = f"""WITH {ROLLUP_CTE},
ids AS (
    SELECT series_id FROM hosts UNION SELECT series_id FROM s UNION SELECT series_id FROM r
)
SELECT ids.series_id, ids.series_id IN (SELECT series_id FROM hosts) AS in_inventory,
       (SELECT count(*) FROM s WHERE s.series_id = ids.series_id) AS samples,
       (SELECT count(*) FROM r WHERE r.series_id = ids.series_id) AS responses,
       (SELECT count(*) FROM rollup WHERE rollup.series_id = ids.series_id) AS rollup_seconds
FROM ids"""

SAMPLE_GAPS_SQL = f"""WITH {ROLLUP_CTE},
n AS (
    SELECT series_id, ts, lead(ts) OVER (PARTITION BY series_id ORDER BY ts) AS nxt FROM last
)
SELECT series_id, ts + INTERVAL 1 SECOND AS gap_start, nxt - INTERVAL 1 SECOND AS gap_end,
       CAST(epoch(nxt) - epoch(ts) - 1 AS BIGINT) AS seconds
FROM n WHERE nxt IS NOT NULL AND epoch(nxt) - epoch(ts) > 1"""

MESSAGE_DEDUP_AUDIT_SQL = f"""WITH rej AS ({MESSAGE_REJECTS_SQL}),
allm AS (SELECT * FROM stat_messages UNION ALL SELECT * FROM response_messages),
msgs AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM allm)
SELECT t.topic,
       (SELECT count(*) FROM allm WHERE allm.topic = t.topic) AS rows,
       (SELECT count(*) FROM msgs WHERE msgs.topic = t.topic) AS messages,
       (SELECT count(*) FROM allm WHERE allm.topic = t.topic) - (SELECT count(*) FROM msgs WHERE msgs.topic = t.topic)
           AS repeated_rows,
       (SELECT count(*) FROM msgs WHERE msgs.topic = t.topic)
           - (SELECT count(*) FROM rej WHERE rej.topic = t.topic) AS valid,
       (SELECT count(*) FROM rej WHERE rej.topic = t.topic) AS rejected,
       (SELECT count(*) FROM msgs WHERE msgs.topic = t.topic)
           - (SELECT count(*) FROM (SELECT DISTINCT key, value FROM msgs WHERE msgs.topic = t.topic)) AS same_value
FROM (SELECT DISTINCT topic FROM allm) t"""

EVALUATE_ROLLUPS_END_TO_END_SQL = f"""WITH {ROLLUP_CTE},
records AS (
    SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS seq, ts,
           CAST(cpu AS DOUBLE) AS cpu, violation
    FROM rollup
),{LABELS_CTE},{PER_SERIES_REPORT}"""

PUBLISH_ROLLUPS_SQL = f"""WITH {ROLLUP_CTE}
SELECT series_id, ts, encode(series_id) AS key,
       to_json({{'timestamp': CAST(epoch(ts) AS BIGINT), 'cpu': cpu, 'mem': mem, 'summation': summation,
                'count': count, 'max': max, 'violations': violations, 'mean': mean}}) AS value
FROM rollup"""

VIOLATING_REQUESTS_SQL = f"""SELECT series_id, ts, response_ms, partition, "offset"
FROM ({PARSE_RESPONSES_SQL}) WHERE response_ms >= 70"""

LOAD_TEST_REPORT_SQL = f"""
WITH clients AS (
    SELECT date_trunc('minute', started_at) AS minute, count(*) AS requests, count(DISTINCT session_id) AS sessions,
           count(*) FILTER (is_error) AS errors, avg(latency_ms) FILTER (NOT is_error) AS mean_latency_ms
    FROM ({REQUEST_LATENCIES_SQL}) GROUP BY 1),
hosts AS (
    SELECT date_trunc('minute', ts) AS minute, count(*) AS host_seconds, count(*) FILTER (violation) AS violating_seconds,
           avg(cpu) AS mean_cpu
    FROM ({BATCH_ROLLUP_SQL}) GROUP BY 1)
SELECT minute, coalesce(requests, 0) AS requests, coalesce(sessions, 0) AS sessions, coalesce(errors, 0) AS errors,
       mean_latency_ms, coalesce(host_seconds, 0) AS host_seconds, coalesce(violating_seconds, 0) AS violating_seconds, mean_cpu
FROM clients FULL JOIN hosts USING (minute)
"""
