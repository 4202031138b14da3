"""DuckDB SQL stating what the request-log and page jobs return (test oracles)."""

REQUEST_FACTS_CTE = r"""
facts AS (
    SELECT request_id, client_id, session_id, request_type, started_at, ended_at, session_end,
           CASE WHEN ended_at IS NOT NULL AND ended_at >= started_at
                THEN (epoch_us(ended_at) // 1000) - (epoch_us(started_at) // 1000) END AS latency_ms,
           reply IS NULL OR contains(reply, 'ERROR') AS is_error,
           NOT (reply IS NULL OR contains(reply, 'ERROR')) AND contains(reply, 'Sorry') AS is_empty
    FROM page_requests
    QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)"""

REQUEST_LATENCIES_SQL = f"""WITH {REQUEST_FACTS_CTE}
SELECT request_id, client_id, session_id, request_type, started_at, latency_ms, is_error, is_empty,
       session_end FROM facts"""

REQUEST_TYPE_STATS_SQL = f"""WITH {REQUEST_FACTS_CTE}
SELECT request_type, count(*) AS requests, count(*) FILTER (WHERE is_error) AS errors,
       count(*) FILTER (WHERE is_empty) AS empty_results, count(latency_ms) AS timed,
       min(latency_ms) AS min_ms, max(latency_ms) AS max_ms, avg(latency_ms) AS mean_ms
FROM facts GROUP BY request_type"""

SESSION_STATS_SQL = f"""WITH {REQUEST_FACTS_CTE}
SELECT session_id, min(client_id) AS client_id, count(*) AS requests,
       count(*) FILTER (WHERE is_error) AS errors, min(started_at) AS started_at,
       max(ended_at) AS ended_at, (epoch_us(max(ended_at)) // 1000) - (epoch_us(min(started_at)) // 1000) AS duration_ms
FROM facts GROUP BY session_id HAVING bool_or(session_end)"""

RUNNING_LATENCY_SQL = f"""WITH {REQUEST_FACTS_CTE},
c AS (
    SELECT client_id, request_id,
           count(*) OVER w AS n, sum(latency_ms) OVER w AS total_ms
    FROM facts WHERE latency_ms IS NOT NULL
    WINDOW w AS (PARTITION BY client_id ORDER BY started_at, request_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT client_id, request_id, n, CAST(total_ms AS BIGINT) AS total_ms,
       CAST(floor(total_ms / n) AS BIGINT) AS running_mean_ms FROM c"""

WORKLOAD_MIX_SQL = f"""WITH {REQUEST_FACTS_CTE},
a AS (
    SELECT date_trunc('hour', f.started_at) AS hour, coalesce(k.category, 'unknown') AS category,
           count(*) AS requests, count(*) FILTER (WHERE coalesce(k.writes, false)) AS writes
    FROM facts f LEFT JOIN page_kinds k USING (request_type) GROUP BY ALL
)
SELECT hour, category, requests, writes, requests / sum(requests) OVER (PARTITION BY hour) AS share FROM a"""

HOURLY_ERROR_RATE_SQL = f"""WITH {REQUEST_FACTS_CTE}
SELECT date_trunc('hour', started_at) AS hour, request_type, count(*) AS requests,
       count(*) FILTER (WHERE is_error) AS errors, count(*) FILTER (WHERE is_empty) AS empty_results,
       count(*) FILTER (WHERE is_error) / count(*) AS error_rate
FROM facts GROUP BY ALL"""

REQUESTS_TO_RESPONSES_SQL = f"""WITH {REQUEST_FACTS_CTE}
SELECT request_id, '0' AS key,
       CAST(latency_ms AS VARCHAR) || ',' || CAST(floor(epoch_us(ended_at) / 1000000) AS BIGINT) AS value
FROM facts WHERE NOT is_error AND latency_ms IS NOT NULL"""

EXTRACT_ASSETS_SQL = r"""
WITH m AS (
    SELECT capture_id, regexp_extract_all(html, '(?s)<IMG SRC="(.[^"]*)"', 1) AS a
    FROM page_captures WHERE html IS NOT NULL
)
SELECT capture_id, CAST(generate_subscripts(a, 1) AS INTEGER) AS pos, unnest(a) AS asset FROM m"""


def _param_sql(key: str, out: str, cast: str) -> str:
    """Occurrences of ``key`` with the text up to the first terminator, via string splitting."""
    return rf"""
WITH s AS (
    SELECT capture_id, string_split(html, '{key}') AS parts FROM page_captures WHERE html IS NOT NULL
), o AS (
    SELECT capture_id, parts, unnest(range(2, len(parts) + 1)) AS k FROM s
), r AS (
    SELECT capture_id, CAST(k - 1 AS INTEGER) AS pos,
           regexp_extract(array_to_string(list_slice(parts, k, len(parts)), '{key}'), '^[^"?&>]*') AS raw
    FROM o
)
SELECT capture_id, pos, raw, {cast} AS {out} FROM r"""


EXTRACT_ITEM_IDS_SQL = _param_sql(
    "itemId=", "item_id", "CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN TRY_CAST(raw AS BIGINT) END")
EXTRACT_PAGE_NUMBERS_SQL = _param_sql(
    "&page=", "page", "CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN TRY_CAST(raw AS INTEGER) END")
EXTRACT_MAX_QTY_SQL = _param_sql(
    "name=maxQty value=", "max_qty",
    "CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN TRY_CAST(raw AS INTEGER) END")
EXTRACT_MIN_BIDS_SQL = _param_sql(
    "name=minBid value=", "min_bid",
    r"CASE WHEN regexp_full_match(raw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(raw AS DOUBLE) END")

MOST_LINKED_ITEMS_SQL = f"""WITH ids AS ({EXTRACT_ITEM_IDS_SQL}),
per AS (
    SELECT item_id, count(DISTINCT capture_id) AS pages, count(*) AS links
    FROM ids WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT CAST(row_number() OVER (ORDER BY pages DESC, links DESC, item_id) AS INTEGER) AS rank,
       item_id, pages, links
FROM per ORDER BY rank LIMIT 20"""

CAPTURE_SIZE_BY_TYPE_SQL = r"""
WITH t AS (
    SELECT request_id, any_value(request_type) AS request_type FROM page_requests GROUP BY request_id
)
SELECT t.request_type, count(*) AS captures, count(*) FILTER (WHERE c.html IS NULL) AS lost,
       avg(length(c.html)) AS avg_chars, max(length(c.html)) AS max_chars,
       coalesce(sum(len(regexp_extract_all(c.html, '(?s)<IMG SRC="(.[^"]*)"', 1))), 0) AS assets
FROM page_captures c LEFT JOIN t USING (request_id) GROUP BY t.request_type"""

DISTINCT_SESSIONS_PER_HOUR_SQL = r"""
SELECT date_trunc('hour', started_at) AS hour, count(DISTINCT session_id) AS sessions,
       count(DISTINCT client_id) AS clients, count(DISTINCT request_id) AS requests
FROM page_requests GROUP BY ALL"""

PAGE_TRANSITIONS_SQL = f"""WITH requests AS ({REQUEST_LATENCIES_SQL}), steps AS (
    SELECT *, CASE WHEN session_end THEN 'End of Session'
                   ELSE lead(request_type) OVER (PARTITION BY session_id ORDER BY started_at, request_id) END AS to_type
    FROM requests)
SELECT request_type AS from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY request_type) AS probability
FROM steps WHERE NOT is_error AND NOT is_empty AND to_type IS NOT NULL GROUP BY request_type, to_type"""
