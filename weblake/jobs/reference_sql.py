"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a self-contained query over the lake's tables registered as
views under their names (``request_logs``, ``storage_objects``, ...). They
are independent restatements used by the tests to check the Spark jobs;
rates use integer arithmetic so rounding matches exactly.
"""

from __future__ import annotations

# Processing time stamped on silver rows (the jobs' default ``at``).
AT_LITERAL = "TIMESTAMP '2025-04-01 00:00:00'"

_INT_PATTERN = "'^([+-]?[0-9]+)([.][0-9]+)?$'"
_TIME_PATTERN = (
    "'^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?)"
    "(Z|[+-][0-9]{2}:[0-9]{2})?$'"
)


def _int(col: str, sql_type: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), {_INT_PATTERN}) "
        f"THEN TRY_CAST(regexp_extract(trim({col}), {_INT_PATTERN}, 1) AS {sql_type}) END"
    )


def validated_lines_sql(source: str = "request_logs") -> str:
    """Lines of ``source`` with parsed numbers and the seven rule outcomes."""
    return f"""
SELECT *,
  coalesce(status_i BETWEEN 100 AND 599, false) AS status_ok,
  coalesce(method IN ('GET','POST','PUT','DELETE','PATCH','HEAD','OPTIONS'), false) AS method_ok,
  coalesce(response_time_i BETWEEN 1 AND 30000, false) AS latency_ok,
  coalesce(bytes_i BETWEEN 0 AND 10000000, false) AS size_ok,
  event_ts IS NOT NULL AS timestamp_ok,
  coalesce(path IS NOT NULL AND path NOT IN ('', '//'), false) AS path_ok,
  coalesce(client_ip IS NOT NULL AND client_ip <> '', false) AS client_ip_ok
FROM (
  SELECT *,
    {_int('status', 'INTEGER')} AS status_i,
    {_int('bytes_sent', 'BIGINT')} AS bytes_i,
    {_int('response_time_ms', 'INTEGER')} AS response_time_i,
    {_int('db_query_time_ms', 'INTEGER')} AS db_query_time_i
  FROM {source}
)
"""


VALIDATED_LINES_SQL = validated_lines_sql()


def _valid_sql(source: str = "request_logs") -> str:
    return f"""
SELECT * FROM ({validated_lines_sql(source)})
WHERE status_ok AND method_ok AND latency_ok AND size_ok AND timestamp_ok AND path_ok AND client_ip_ok
"""


_VALID = _valid_sql()

_HEAVY_DIGEST = (
    "md5(concat_ws(chr(31), coalesce(user_agent, chr(1)), coalesce(log_message, chr(1)), "
    "coalesce(request_headers, chr(1)), coalesce(response_headers, chr(1))))"
)

_SURVIVOR_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in (
        "event_ts", "session_id", "method", "path", "status_i", "bytes_i",
        "response_time_i", "coalesce(referrer, 'direct')", "user_id", "cache_status", "cdn_edge",
        "db_query_time_i", "request_id", "log_level", "server_name",
        "datacenter", "trace_id", _HEAVY_DIGEST,
    )
)


def silver_sql(
    source: str = "request_logs", per: str | None = "event_id", stamp: str = AT_LITERAL, extra: str = ""
) -> str:
    """Silver rows of ``source``: valid lines, one per ``per`` key (first copy by all fields), enriched.

    ``per=None`` keeps every valid line; ``extra`` adds columns after ``event_id``.
    """
    return f"""
SELECT event_id, {extra}event_ts, session_id, method, path,
  status_i AS status, bytes_i AS bytes_sent, response_time_i AS response_time_ms,
  coalesce(referrer, 'direct') AS referrer, user_agent, user_id, cache_status, cdn_edge,
  db_query_time_i AS db_query_time_ms, request_id, log_level, log_message, server_name,
  datacenter, request_headers, response_headers, trace_id,
  {stamp} AS processing_timestamp,
  CASE WHEN status_i BETWEEN 400 AND 499 THEN 1 ELSE 0 END AS is_client_error,
  CASE WHEN status_i BETWEEN 500 AND 599 THEN 1 ELSE 0 END AS is_server_error,
  CASE WHEN status_i BETWEEN 200 AND 299 THEN 1 ELSE 0 END AS is_success,
  CASE WHEN status_i BETWEEN 300 AND 399 THEN 1 ELSE 0 END AS is_redirect,
  CASE WHEN response_time_i > 1000 THEN 1 ELSE 0 END AS is_slow,
  CASE WHEN response_time_i < 100 THEN 1 ELSE 0 END AS is_fast,
  CASE WHEN bytes_i > 100000 THEN 1 ELSE 0 END AS is_large_response,
  CASE WHEN bytes_i < 1000 THEN 1 ELSE 0 END AS is_small_response,
  CAST(utc AS DATE) AS event_date,
  CAST(year(utc) AS INTEGER) AS year, CAST(month(utc) AS INTEGER) AS month,
  CAST(day(utc) AS INTEGER) AS day,
  coalesce(user_id, 'anonymous') || '_' || strftime(utc, '%Y-%m-%d-%H') AS user_session,
  CAST(utc AS DATE) AS session_date, CAST(hour(utc) AS INTEGER) AS session_hour
FROM (
  SELECT *, local_ts - to_seconds(
      CASE WHEN zone IN ('', 'Z') THEN 0
           ELSE (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                * (CAST(zone[2:3] AS INTEGER) * 3600 + CAST(zone[5:6] AS INTEGER) * 60) END) AS utc
  FROM (
    SELECT *,
      TRY_CAST(regexp_extract(event_ts, {_TIME_PATTERN}, 1) || ' ' || regexp_extract(event_ts, {_TIME_PATTERN}, 2) AS TIMESTAMP) AS local_ts,
      regexp_extract(event_ts, {_TIME_PATTERN}, 3) AS zone
    FROM ({_valid_sql(source)})
    {f"QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {_SURVIVOR_ORDER}) = 1" if per else ""}
  )
)
"""


SILVER_ROWS_SQL = silver_sql()


def _rate(num: str, den: str, scale: int = 2, factor: int = 100) -> str:
    unit = 10**scale
    return f"CAST(((2 * {factor * unit} * CAST({num} AS HUGEINT) + {den}) // (2 * {den})) AS DOUBLE) / {unit}"


def daily_metrics_sql(silver: str = SILVER_ROWS_SQL) -> str:
    """Daily gold over the silver rows of the query ``silver``."""
    return f"""
WITH silver AS ({silver}),
m AS (
  SELECT event_date, count(*) AS total_requests, count(DISTINCT user_id) AS unique_users,
    avg(response_time_ms) AS avg_response_time, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent,
    CAST(sum(is_client_error) AS BIGINT) AS client_error_count,
    CAST(sum(is_server_error) AS BIGINT) AS server_error_count,
    CAST(sum(is_success) AS BIGINT) AS success_count,
    CAST(sum(is_redirect) AS BIGINT) AS redirect_count,
    CAST(sum(is_slow) AS BIGINT) AS slow_requests, CAST(sum(is_fast) AS BIGINT) AS fast_requests,
    CAST(sum(is_large_response) AS BIGINT) AS large_responses,
    CAST(sum(is_small_response) AS BIGINT) AS small_responses,
    max(processing_timestamp) AS processing_timestamp,
    CAST(sum(response_time_ms) AS BIGINT) AS total_ms
  FROM silver GROUP BY event_date
)
SELECT event_date, total_requests, unique_users, avg_response_time, total_bytes_sent,
  client_error_count, server_error_count, success_count, redirect_count, slow_requests,
  fast_requests, large_responses, small_responses, processing_timestamp,
  {_rate('client_error_count + server_error_count', 'total_requests')} AS error_rate,
  {_rate('success_count', 'total_requests')} AS success_rate,
  {_rate('total_ms', '1000 * total_requests', 3, 1)} AS avg_response_time_seconds,
  CASE WHEN total_ms < 200 * total_requests THEN 'Excellent'
       WHEN total_ms < 500 * total_requests THEN 'Good'
       WHEN total_ms < 1000 * total_requests THEN 'Fair' ELSE 'Poor' END AS performance_grade,
  {_rate('success_count', 'total_requests')} AS availability_score,
  CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
  CAST(day(event_date) AS INTEGER) AS day
FROM m
"""


DAILY_METRICS_SQL = daily_metrics_sql()

SESSION_METRICS_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
s AS (
  SELECT user_session, count(*) AS page_views, min(event_ts) AS session_start,
    max(event_ts) AS session_end, count(DISTINCT path) AS unique_pages,
    CAST(sum(response_time_ms) AS BIGINT) AS total_response_time
  FROM silver GROUP BY user_session
),
d AS (
  SELECT *, CAST(local_ts - to_seconds(
      CASE WHEN zone IN ('', 'Z') THEN 0
           ELSE (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                * (CAST(zone[2:3] AS INTEGER) * 3600 + CAST(zone[5:6] AS INTEGER) * 60) END) AS DATE) AS session_date
  FROM (
    SELECT *,
      TRY_CAST(regexp_extract(session_start, {_TIME_PATTERN}, 1) || ' ' || regexp_extract(session_start, {_TIME_PATTERN}, 2) AS TIMESTAMP) AS local_ts,
      regexp_extract(session_start, {_TIME_PATTERN}, 3) AS zone
    FROM s
  )
)
SELECT user_session, page_views, session_start, session_end, unique_pages, total_response_time,
  session_date, CAST(year(session_date) AS INTEGER) AS year,
  CAST(month(session_date) AS INTEGER) AS month, CAST(day(session_date) AS INTEGER) AS day
FROM d
"""

HOURLY_TRAFFIC_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
SELECT session_date, session_hour, count(*) AS requests,
  CAST(sum(is_client_error + is_server_error) AS BIGINT) AS errors,
  avg(response_time_ms) AS avg_response_time, count(DISTINCT user_session) AS sessions
FROM silver WHERE session_date IS NOT NULL GROUP BY session_date, session_hour
"""

STATUS_CODE_DAILY_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
SELECT event_date, status, count(*) AS requests, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent
FROM silver GROUP BY event_date, status
"""

EDGE_CACHE_DAILY_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
e AS (
  SELECT event_date, cdn_edge, count(*) AS requests,
    count(*) FILTER (WHERE cache_status = 'HIT') AS hits,
    avg(response_time_ms) AS avg_response_time, avg(db_query_time_ms) AS avg_db_query_time
  FROM silver GROUP BY event_date, cdn_edge
)
SELECT event_date, cdn_edge, requests, hits, {_rate('hits', 'requests')} AS hit_rate,
  avg_response_time, avg_db_query_time
FROM e
"""

TOP_PAGES_DAILY_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
c AS (SELECT event_date, path, count(*) AS requests FROM silver
      WHERE event_date IS NOT NULL GROUP BY event_date, path)
SELECT event_date, CAST(rank AS INTEGER) AS rank, path, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY requests DESC, path ASC) AS rank FROM c
) WHERE rank <= 10
"""

USER_DAILY_ACTIVITY_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
SELECT user_id, event_date, count(*) AS requests, count(DISTINCT user_session) AS sessions,
  count(DISTINCT path) AS unique_pages, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent,
  CAST(sum(is_client_error + is_server_error) AS BIGINT) AS errors
FROM silver WHERE user_id IS NOT NULL AND event_date IS NOT NULL GROUP BY user_id, event_date
"""

BRONZE_TO_SILVER_SQL = SILVER_ROWS_SQL

# ---------------------------------------------------------------- bronze lines

COERCE_TYPES_SQL = f"""
SELECT event_id, source_file, status_i AS status, bytes_i AS bytes_sent,
  response_time_i AS response_time_ms, db_query_time_i AS db_query_time_ms
FROM ({VALIDATED_LINES_SQL})
"""

VALIDATE_REQUESTS_SQL = f"""
SELECT event_id, source_file, status_ok, method_ok, latency_ok, size_ok, timestamp_ok, path_ok,
  client_ip_ok,
  status_ok AND method_ok AND latency_ok AND size_ok AND timestamp_ok AND path_ok AND client_ip_ok AS is_valid
FROM ({VALIDATED_LINES_SQL})
"""

REJECT_REASONS_SQL = f"""
WITH v AS ({VALIDATED_LINES_SQL}),
f AS (
  SELECT source_file,
    count(*) FILTER (WHERE NOT status_ok) AS status, count(*) FILTER (WHERE NOT method_ok) AS method,
    count(*) FILTER (WHERE NOT latency_ok) AS latency, count(*) FILTER (WHERE NOT size_ok) AS size,
    count(*) FILTER (WHERE NOT timestamp_ok) AS "timestamp", count(*) FILTER (WHERE NOT path_ok) AS path,
    count(*) FILTER (WHERE NOT client_ip_ok) AS client_ip
  FROM v GROUP BY source_file
)
SELECT source_file, rule, failed_lines FROM (
  UNPIVOT f ON status, method, latency, size, "timestamp", path, client_ip INTO NAME rule VALUE failed_lines
) WHERE failed_lines > 0
"""

VALIDATION_SUMMARY_SQL = f"""
WITH v AS (
  SELECT *, status_ok AND method_ok AND latency_ok AND size_ok AND timestamp_ok AND path_ok AND client_ip_ok AS ok
  FROM ({VALIDATED_LINES_SQL})
)
SELECT source_file, count(*) AS input_lines, count(*) FILTER (WHERE ok) AS valid_lines,
  count(DISTINCT CASE WHEN ok THEN coalesce(event_id, '') || CASE WHEN event_id IS NULL THEN '#null' ELSE '' END END) AS kept_rows,
  count(*) - count(DISTINCT CASE WHEN ok THEN coalesce(event_id, '') || CASE WHEN event_id IS NULL THEN '#null' ELSE '' END END) AS rejected_rows
FROM v GROUP BY source_file
"""

DUPLICATE_EVENTS_SQL = f"""
WITH v AS (
  SELECT *, status_ok AND method_ok AND latency_ok AND size_ok AND timestamp_ok AND path_ok AND client_ip_ok AS ok
  FROM ({VALIDATED_LINES_SQL}) WHERE _corrupt_record IS NULL
)
SELECT event_id, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid_lines,
  count(DISTINCT source_file) AS files,
  count(DISTINCT CASE WHEN ok THEN row(event_ts, session_id, client_ip, method, path, status, bytes_sent,
    response_time_ms, referrer, user_agent, user_id, cache_status, cdn_edge, db_query_time_ms, request_id,
    log_level, log_message, server_name, datacenter, request_headers, response_headers, trace_id) END) > 1 AS conflicting
FROM v GROUP BY event_id HAVING count(*) >= 2
"""

_UTC_DATE_OF_EVENT = f"""CAST(local_ts - to_seconds(
      CASE WHEN zone IN ('', 'Z') THEN 0
           ELSE (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                * (CAST(zone[2:3] AS INTEGER) * 3600 + CAST(zone[5:6] AS INTEGER) * 60) END) AS DATE)"""

LATE_ARRIVALS_SQL = f"""
WITH v AS (
  SELECT event_id, source_file,
    TRY_CAST(regexp_extract(event_ts, {_TIME_PATTERN}, 1) || ' ' || regexp_extract(event_ts, {_TIME_PATTERN}, 2) AS TIMESTAMP) AS local_ts,
    regexp_extract(event_ts, {_TIME_PATTERN}, 3) AS zone
  FROM ({_VALID})
),
d AS (
  SELECT v.event_id, v.source_file, {_UTC_DATE_OF_EVENT} AS event_date,
    CAST(timezone('UTC', o.last_modified) AS DATE) AS batch_date
  FROM v JOIN storage_objects o ON o.key = v.source_file
)
SELECT event_id, source_file, event_date, batch_date, CAST(batch_date - event_date AS INTEGER) AS days_late
FROM d WHERE event_date IS NOT NULL AND event_date < batch_date
"""

BATCH_FILE_INVENTORY_SQL = f"""
WITH v AS (
  SELECT source_file, _corrupt_record,
    status_ok AND method_ok AND latency_ok AND size_ok AND timestamp_ok AND path_ok AND client_ip_ok AS ok
  FROM ({VALIDATED_LINES_SQL})
),
f AS (
  SELECT source_file, count(*) AS lines, count(_corrupt_record) AS malformed_lines,
    count(*) FILTER (WHERE ok) AS valid_lines
  FROM v GROUP BY source_file
)
SELECT o.key, o.size, o.last_modified, coalesce(f.lines, 0) AS lines,
  coalesce(f.malformed_lines, 0) AS malformed_lines, coalesce(f.valid_lines, 0) AS valid_lines,
  o.size = 0 AS empty
FROM storage_objects o LEFT JOIN f ON f.source_file = o.key
WHERE starts_with(o.key, 'bronze/') AND ends_with(o.key, '.json')
"""

# ---------------------------------------------------------------- operations

_PERIOD_5MIN = "to_timestamp(floor(epoch(ts) / 300) * 300)"

METRIC_ROLLUP_5MIN_SQL = f"""
SELECT entity, metric, {_PERIOD_5MIN} AS period_start, count(*) AS points, sum(value) AS sum_value,
  avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM metric_points GROUP BY ALL
"""


def _alarm_sql(scope: str, statistic: str, breach: str, min_run: int, fixed_one: bool) -> str:
    breaches = "1" if fixed_one else "row_number() OVER (PARTITION BY entity, isl ORDER BY idx)"
    return f"""
WITH p AS (
  SELECT entity, {_PERIOD_5MIN} AS period_start, {statistic}(value) AS value
  FROM metric_points WHERE {scope} GROUP BY ALL
),
b AS (SELECT *, CAST(epoch(period_start) / 300 AS BIGINT) AS idx FROM p WHERE {breach}),
r AS (SELECT *, idx - row_number() OVER (PARTITION BY entity ORDER BY idx) AS isl FROM b),
n AS (SELECT entity, period_start, value, CAST({breaches} AS INTEGER) AS breaches,
        row_number() OVER (PARTITION BY entity, isl ORDER BY idx) AS run FROM r)
SELECT entity, period_start, value, breaches FROM n WHERE run >= {min_run}
"""


LOW_VOLUME_ALARM_SQL = _alarm_sql(
    "metric = 'records_read' AND entity IN ('weblog-to-silver', 'weblog-to-gold')",
    "sum",
    "value < CASE entity WHEN 'weblog-to-silver' THEN 100 ELSE 50 END",
    2,
    False,
)
DURATION_ALARM_SQL = _alarm_sql(
    "entity = 'weblog-workflow' AND metric = 'execution_time_ms'", "avg", "value > 1800000", 1, True
)
FAILURE_ALARM_SQL = _alarm_sql(
    "entity = 'weblog-workflow' AND metric = 'executions_failed'", "sum", "value > 0", 1, True
)
SUCCESS_RATE_ALARM_SQL = _alarm_sql(
    "entity = 'weblog-workflow' AND metric = 'success_rate'", "avg", "value < 80", 1, True
)

EVALUATE_ALARM_RULES_SQL = """
WITH p AS (
  SELECT r.alarm_name, r.statistic, r.comparison, r.threshold, r.period_seconds, r.periods,
    to_timestamp(floor(epoch(m.ts) / r.period_seconds) * r.period_seconds) AS period_start,
    sum(m.value) AS s, avg(m.value) AS a
  FROM metric_points m JOIN alarm_rules r ON r.entity = m.entity AND r.metric = m.metric
  GROUP BY 1, 2, 3, 4, 5, 6, 7
),
p2 AS (SELECT *, CASE WHEN statistic = 'Sum' THEN s ELSE a END AS value FROM p),
b AS (
  SELECT *, CAST(epoch(period_start) / period_seconds AS BIGINT) AS idx FROM p2
  WHERE (comparison = 'LessThan' AND value < threshold) OR (comparison = 'GreaterThan' AND value > threshold)
),
r AS (SELECT *, idx - row_number() OVER (PARTITION BY alarm_name ORDER BY idx) AS isl FROM b),
n AS (SELECT *, row_number() OVER (PARTITION BY alarm_name, isl ORDER BY idx) AS run FROM r)
SELECT alarm_name, period_start, value, CAST(run AS INTEGER) AS breaches FROM n WHERE run >= periods
"""

LOG_LEVEL_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM log_lines),
c AS (
  SELECT log_group, date_trunc('hour', timezone('UTC', ts)) AS hour,
    CASE WHEN regexp_extract(message, '^(\\S+)', 1) IN ('INFO', 'WARN', 'ERROR', 'DEBUG')
         THEN regexp_extract(message, '^(\\S+)', 1)
         WHEN contains(message, 'ERROR') OR contains(message, 'Exception') THEN 'ERROR'
         ELSE 'OTHER' END AS level
  FROM l
)
SELECT log_group, hour, level, count(*) AS lines FROM c GROUP BY ALL
"""

_LAYER = "CASE WHEN strpos(key, '/') > 0 THEN substr(key, 1, strpos(key, '/') - 1) ELSE key END"

STORAGE_SUMMARY_SQL = f"""
WITH f AS (SELECT *, {_LAYER} AS layer FROM storage_objects WHERE NOT ends_with(key, '/')),
a AS (
  SELECT layer, count(*) AS files, CAST(sum(size) AS BIGINT) AS total_bytes,
    arg_max(key, (last_modified, key)) AS newest_key, max(last_modified) AS newest_modified
  FROM f GROUP BY layer
),
u AS (
  SELECT *, CASE WHEN total_bytes >= 1099511627776 THEN 4 WHEN total_bytes >= 1073741824 THEN 3
    WHEN total_bytes >= 1048576 THEN 2 WHEN total_bytes >= 1024 THEN 1 ELSE 0 END AS unit
  FROM a
),
q AS (
  SELECT *, CAST(total_bytes AS HUGEINT) * 10 // CAST(pow(1024, unit) AS HUGEINT) AS q,
    CAST(total_bytes AS HUGEINT) * 10 % CAST(pow(1024, unit) AS HUGEINT) AS r,
    CAST(pow(1024, unit) AS HUGEINT) AS d
  FROM u
),
t AS (SELECT *, q + CASE WHEN 2 * r > d OR (2 * r = d AND q % 2 = 1) THEN 1 ELSE 0 END AS t FROM q)
SELECT layer, files, total_bytes,
  CASE WHEN total_bytes = 0 THEN '0 B'
       ELSE CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) || ' ' || ['B', 'KB', 'MB', 'GB', 'TB'][unit + 1] END AS size_label,
  newest_key, newest_modified
FROM t
"""

RECENT_UPLOADS_SQL = f"""
SELECT layer, CAST(rank AS INTEGER) AS rank, key, size, last_modified FROM (
  SELECT {_LAYER} AS layer, key, size, last_modified,
    row_number() OVER (PARTITION BY {_LAYER} ORDER BY last_modified DESC, key ASC) AS rank
  FROM storage_objects WHERE NOT ends_with(key, '/')
) WHERE rank <= 5
"""

LATEST_JOB_STATUS_SQL = """
SELECT job_name, state, run_id, started_on, completed_on, execution_time, error_message, total_runs FROM (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, run_id DESC) AS rn,
    count(*) OVER (PARTITION BY job_name) AS total_runs
  FROM job_runs
) WHERE rn = 1
"""

JOB_RUN_DAILY_SQL = """
SELECT job_name, CAST(timezone('UTC', started_on) AS DATE) AS run_date, count(*) AS runs,
  count(*) FILTER (WHERE state IN ('FAILED', 'TIMEOUT')) AS failed,
  count(*) FILTER (WHERE attempt > 0) AS retries, count(*) FILTER (WHERE state = 'RUNNING') AS running,
  avg(execution_time) AS avg_execution_time, max(execution_time) AS max_execution_time,
  CAST(sum(records_read) AS BIGINT) AS records_read
FROM job_runs GROUP BY ALL
"""

FAILED_RUN_ERRORS_SQL = """
SELECT job_name, error_head, count(*) AS failures, max(started_on) AS last_started_on FROM (
  SELECT job_name, started_on,
    CASE WHEN error_message IS NULL OR error_message = '' THEN NULL
         ELSE regexp_replace(regexp_extract(error_message, '^([^\\r\\n]*)', 1), '^\\s+|\\s+$', '', 'g') END AS error_head
  FROM job_runs WHERE state IN ('FAILED', 'TIMEOUT')
) GROUP BY ALL
"""

RUN_LOG_RECONCILIATION_SQL = """
WITH c AS (
  SELECT log_stream AS run_id, ts, log_event_id,
    TRY_CAST(regexp_extract(message, 'rows read=([0-9]+) kept=([0-9]+) rejected=([0-9]+)', 1) AS BIGINT) AS rd,
    TRY_CAST(regexp_extract(message, 'rows read=([0-9]+) kept=([0-9]+) rejected=([0-9]+)', 2) AS BIGINT) AS kp,
    TRY_CAST(regexp_extract(message, 'rows read=([0-9]+) kept=([0-9]+) rejected=([0-9]+)', 3) AS BIGINT) AS rj
  FROM log_lines WHERE regexp_matches(message, 'rows read=([0-9]+) kept=([0-9]+) rejected=([0-9]+)')
),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, log_event_id DESC) = 1)
SELECT j.run_id, j.job_name, j.records_read, l.rd AS logged_read, l.kp AS logged_kept, l.rj AS logged_rejected,
  CASE WHEN j.records_read IS NULL OR l.rd IS NULL THEN NULL
       ELSE coalesce(j.records_read = l.rd AND l.kp + l.rj = l.rd, false) END AS consistent
FROM job_runs j LEFT JOIN l ON l.run_id = j.run_id
WHERE j.records_read IS NOT NULL OR l.run_id IS NOT NULL
"""

BATCH_FILE_NAMES_SQL = """
SELECT key,
  TRY_CAST(substr(key, 13, 4) || '-' || substr(key, 17, 2) || '-' || substr(key, 19, 2) || ' ' ||
           substr(key, 22, 2) || ':' || substr(key, 24, 2) || ':' || substr(key, 26, 2) AS TIMESTAMP) AS batch_time,
  size, last_modified
FROM storage_objects WHERE regexp_full_match(key, 'bronze/logs_[0-9]{8}_[0-9]{6}[.]json')
"""

NEWEST_BATCH_FILE_SQL = f"""
WITH b AS ({BATCH_FILE_NAMES_SQL})
SELECT key, batch_time, (SELECT bool_or(batch_time IS NULL) FROM b) AS any_invalid
FROM b WHERE batch_time IS NOT NULL ORDER BY batch_time DESC, key DESC LIMIT 1
"""

LAKE_STATUS_REPORT_SQL = """
WITH layers AS (SELECT * FROM (VALUES ('bronze', NULL), ('silver', 'weblog-to-silver'), ('gold', 'weblog-to-gold')) t(layer, job_name)),
f AS (
  SELECT substr(key, 1, strpos(key, '/') - 1) AS layer, count(*) AS files, CAST(sum(size) AS BIGINT) AS total_bytes,
    arg_max(key, (last_modified, key)) AS newest_key, max(last_modified) AS newest_modified
  FROM storage_objects WHERE NOT ends_with(key, '/') AND strpos(key, '/') > 0 GROUP BY 1
),
j AS (
  SELECT job_name, state AS last_state, started_on AS last_started_on FROM job_runs
  QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, run_id DESC) = 1
)
SELECT l.layer, coalesce(f.files, 0) AS files, coalesce(f.total_bytes, 0) AS total_bytes, f.newest_key,
  f.newest_modified, l.job_name, j.last_state, j.last_started_on
FROM layers l LEFT JOIN f ON f.layer = l.layer LEFT JOIN j ON j.job_name = l.job_name
"""

RETENTION_REPORT_SQL = """
WITH o AS (
  SELECT key, size, substr(key, 1, CASE WHEN strpos(key, '/') > 0 THEN strpos(key, '/') - 1 ELSE length(key) END) AS layer,
    CAST(DATE '2025-04-01' - CAST(timezone('UTC', last_modified) AS DATE) AS INTEGER) AS age
  FROM storage_objects WHERE NOT ends_with(key, '/')
),
a AS (
  SELECT o.key, o.size, o.layer,
    bool_or(r.action = 'expire' AND o.age >= r.days) AS expire,
    max({'d': r.days, 'n': coalesce(r.storage_class, ''), 'c': r.storage_class})
      FILTER (WHERE r.action <> 'expire' AND o.age >= least(r.days, 365)) AS best
  FROM o LEFT JOIN retention_rules r ON starts_with(o.key, r.prefix)
  GROUP BY o.key, o.size, o.layer
)
SELECT layer, CASE WHEN expire THEN 'EXPIRE' WHEN best IS NULL THEN 'STANDARD' ELSE best.c END AS due_tier,
  count(*) AS objects, CAST(sum(size) AS BIGINT) AS total_bytes
FROM a GROUP BY ALL
"""

_NOTIFICATION_RECORDS = """
SELECT message_id, received_at, CAST(pos - 1 AS INTEGER) AS position,
  json_extract_string(rec, '$.s3.bucket.name') AS bucket, json_extract_string(rec, '$.s3.object.key') AS key,
  coalesce(TRY_CAST(json_extract(rec, '$.s3.object.size') AS BIGINT), 0) AS size_bytes,
  json_extract_string(rec, '$.eventName') AS event_name
FROM (
  SELECT message_id, received_at, unnest(recs) AS rec, generate_subscripts(recs, 1) AS pos FROM (
    SELECT message_id, received_at, CAST(json_extract(payload, '$.Records') AS JSON[]) AS recs
    FROM file_events WHERE json_valid(payload) AND json_type(json_extract(payload, '$.Records')) = 'ARRAY'
  )
)
"""

PARSE_NOTIFICATIONS_SQL = f"""
SELECT message_id, received_at, position, true AS is_valid, bucket, key, size_bytes,
  size_bytes / 1048576.0 AS size_mib, event_name,
  CASE WHEN starts_with(key, 'bronze/') THEN 'bronze' WHEN starts_with(key, 'silver/') THEN 'silver'
       WHEN starts_with(key, 'gold/') THEN 'gold' ELSE 'unknown' END AS layer
FROM ({_NOTIFICATION_RECORDS})
UNION ALL
SELECT message_id, received_at, NULL, false, NULL, NULL, NULL, NULL, NULL, NULL
FROM file_events
WHERE NOT (json_valid(payload) AND coalesce(json_type(json_extract(payload, '$.Records')) = 'ARRAY', false))
"""

FILE_ARRIVAL_TRIGGER_SQL = f"""
WITH r AS (
  SELECT *, url_decode(replace(key, '+', ' ')) AS dkey FROM ({_NOTIFICATION_RECORDS})
  WHERE event_name IN ('ObjectCreated:Put', 'ObjectCreated:CompleteMultipartUpload')
)
SELECT dkey AS key, arg_min(bucket, (received_at, message_id, position)) AS bucket,
  arg_min(size_bytes, (received_at, message_id, position)) AS size_bytes,
  min(received_at) AS first_received_at, count(*) AS deliveries
FROM r WHERE starts_with(dkey, 'bronze/') AND ends_with(dkey, '.json') GROUP BY dkey
"""

UNNOTIFIED_OBJECTS_SQL = f"""
WITH n AS (
  SELECT DISTINCT url_decode(replace(key, '+', ' ')) AS key FROM ({_NOTIFICATION_RECORDS})
),
n2 AS (SELECT key FROM n WHERE starts_with(key, 'bronze/') AND ends_with(key, '.json')),
l AS (SELECT key, last_modified FROM storage_objects WHERE starts_with(key, 'bronze/') AND ends_with(key, '.json'))
SELECT coalesce(l.key, n2.key) AS key,
  CASE WHEN n2.key IS NULL THEN 'not_notified' ELSE 'not_listed' END AS issue, l.last_modified
FROM l FULL OUTER JOIN n2 ON l.key = n2.key
WHERE l.key IS NULL OR n2.key IS NULL
"""

# ---------------------------------------------------------------- writing jobs

BRONZE_TO_GOLD_RUN_SQL = DAILY_METRICS_SQL
REBUILD_GOLD_SQL = DAILY_METRICS_SQL
REGISTER_SILVER_TABLE_SQL = SILVER_ROWS_SQL

# Lines with the arrival time of their batch file.
_STAMPED_LINES = """(SELECT l.*, timezone('UTC', o.last_modified) AS stamp
  FROM request_logs l LEFT JOIN storage_objects o ON o.key = l.source_file)"""

# Silver written batch by batch, each batch stamped with its arrival time.
BATCHED_SILVER_SQL = silver_sql(_STAMPED_LINES, "source_file, event_id", "stamp")

SILVER_TO_GOLD_APPEND_SQL = daily_metrics_sql(BATCHED_SILVER_SQL)

HIGH_WATER_MARK_SQL = f"""
SELECT max(processing_timestamp) AS mark FROM ({BATCHED_SILVER_SQL})
"""

_LATEST_LINES = """(
  WITH c AS (
    SELECT DISTINCT source_file,
      TRY_CAST(substr(source_file, 13, 4) || '-' || substr(source_file, 17, 2) || '-' || substr(source_file, 19, 2)
        || ' ' || substr(source_file, 22, 2) || ':' || substr(source_file, 24, 2) || ':'
        || substr(source_file, 26, 2) AS TIMESTAMP) AS t
    FROM request_logs WHERE regexp_full_match(source_file, 'bronze/logs_[0-9]{8}_[0-9]{6}[.]json')
  )
  SELECT * FROM request_logs
  WHERE (SELECT bool_or(t IS NULL) FROM c)
     OR source_file = (SELECT source_file FROM c WHERE t IS NOT NULL ORDER BY t DESC, source_file DESC LIMIT 1)
)"""

LATEST_BATCH_TO_SILVER_SQL = silver_sql(_LATEST_LINES)

LAYER_COUNTS_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
SELECT 'silver' AS layer, count(*) AS total_rows FROM silver
UNION ALL SELECT 'gold_daily', count(DISTINCT coalesce(CAST(event_date AS VARCHAR), '#')) FROM silver
UNION ALL SELECT 'gold_session', count(DISTINCT coalesce(user_session, '#')) FROM silver
"""

GOLD_CONSISTENCY_CHECK_SQL = f"""
SELECT count(*) AS silver_rows, count(*) AS daily_requests, count(*) AS session_page_views, true AS consistent
FROM ({SILVER_ROWS_SQL})
"""

# ---------------------------------------------------------------- more line-level and silver checks

CONFORM_SCHEMA_SQL = "SELECT * FROM request_logs"

ENRICH_REQUESTS_SQL = f"""
SELECT event_id, source_file, is_success, is_redirect, is_client_error, is_server_error, is_slow, is_fast,
  is_large_response, is_small_response, event_date, year, month, day, session_date, session_hour,
  user_session, referrer
FROM ({silver_sql(per=None, extra="source_file, ")})
"""

QUARANTINE_REJECTS_SQL = f"""
SELECT source_file, event_id, event_ts, method, path, status, response_time_ms, bytes_sent,
  list_filter([CASE WHEN NOT status_ok THEN 'status' END, CASE WHEN NOT method_ok THEN 'method' END,
               CASE WHEN NOT latency_ok THEN 'latency' END, CASE WHEN NOT size_ok THEN 'size' END,
               CASE WHEN NOT timestamp_ok THEN 'timestamp' END, CASE WHEN NOT path_ok THEN 'path' END,
               CASE WHEN NOT client_ip_ok THEN 'client_ip' END], lambda x: x IS NOT NULL) AS failed_rules,
  _corrupt_record IS NOT NULL AS is_malformed
FROM ({VALIDATED_LINES_SQL})
WHERE NOT (status_ok AND method_ok AND latency_ok AND size_ok AND timestamp_ok AND path_ok AND client_ip_ok)
"""

INPUT_HAS_ROWS_SQL = """
SELECT coalesce(bool_or(starts_with(source_file, 'bronze/')), false) AS has_rows FROM request_logs
"""

# Spark type name of every silver column.
SILVER_TYPES = {
    **{c: "string" for c in (
        "event_id", "event_ts", "session_id", "method", "path", "referrer", "user_agent", "user_id",
        "cache_status", "cdn_edge", "request_id", "log_level", "log_message", "server_name", "datacenter",
        "request_headers", "response_headers", "trace_id", "user_session")},
    "status": "int", "bytes_sent": "bigint", "response_time_ms": "int", "db_query_time_ms": "int",
    "processing_timestamp": "timestamp", "event_date": "date", "session_date": "date",
    **{c: "int" for c in (
        "is_client_error", "is_server_error", "is_success", "is_redirect", "is_slow", "is_fast",
        "is_large_response", "is_small_response", "year", "month", "day", "session_hour")},
}

NULL_PROFILE_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) - count({c}) AS null_count, count(*) AS row_count FROM silver"
    for c, t in SILVER_TYPES.items()
)

RECENT_INVOCATIONS_SQL = """
SELECT count(*) AS invocations, max(ts) AS last_invocation FROM log_lines
WHERE log_group = '/fn/weblog-trigger' AND contains(message, 'START')
  AND ts BETWEEN TIMESTAMPTZ '2025-03-31 23:55:00+00' AND TIMESTAMPTZ '2025-04-01 00:00:00+00'
"""

_SILVER_TEXT = [c for c, t in SILVER_TYPES.items() if t == "string"]

PII_SCAN_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
addrs AS (
  SELECT DISTINCT client_ip FROM request_logs
  WHERE client_ip IS NOT NULL AND client_ip <> '' AND client_ip NOT IN ('0.0.0.0', '127.0.0.1')
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, a.client_ip, count(DISTINCT coalesce(s.event_id, chr(0))) AS rows "
    f"FROM silver s JOIN addrs a ON contains(s.{c}, a.client_ip) GROUP BY a.client_ip"
    for c in _SILVER_TEXT
)

# ---------------------------------------------------------------- traffic sources

BOT_TRAFFIC_DAILY_SQL = f"""
WITH s AS (
  SELECT event_date, is_client_error + is_server_error AS err,
    coalesce(regexp_matches(user_agent, '(bot|crawl|spider|slurp|probe|uptime|monitor)', 'i'), false) AS bot
  FROM ({SILVER_ROWS_SQL}) WHERE event_date IS NOT NULL
),
a AS (
  SELECT event_date, count(*) AS requests, count(*) FILTER (WHERE bot) AS bot_requests,
    CAST(coalesce(sum(err) FILTER (WHERE bot), 0) AS BIGINT) AS bot_errors
  FROM s GROUP BY event_date
)
SELECT event_date, requests, bot_requests, {_rate('bot_requests', 'requests')} AS bot_share,
  CASE WHEN bot_requests > 0 THEN {_rate('bot_errors', 'bot_requests')} END AS bot_error_rate
FROM a
"""

REFERRER_SOURCES_DAILY_SQL = f"""
SELECT event_date,
  CASE WHEN regexp_matches(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/]*@)?([^/:?#]+)')
       THEN lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/]*@)?([^/:?#]+)', 1))
       ELSE referrer END AS source,
  count(*) AS requests, count(DISTINCT user_id) AS unique_users
FROM ({SILVER_ROWS_SQL}) WHERE event_date IS NOT NULL GROUP BY ALL
"""

SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH s AS ({SESSION_METRICS_SQL}),
b AS (
  SELECT session_date,
    CASE WHEN page_views >= 21 THEN '21+' WHEN page_views >= 6 THEN '6-20'
         WHEN page_views >= 2 THEN '2-5' ELSE '1' END AS length_bucket
  FROM s WHERE session_date IS NOT NULL
),
c AS (SELECT session_date, length_bucket, count(*) AS sessions FROM b GROUP BY ALL)
SELECT session_date, length_bucket, sessions,
  {_rate('sessions', 'sum(sessions) OVER (PARTITION BY session_date)')} AS share
FROM c
"""

SERVER_HEALTH_DAILY_SQL = f"""
WITH a AS (
  SELECT event_date, datacenter, server_name, count(*) AS requests,
    CAST(sum(is_server_error) AS BIGINT) AS server_errors,
    avg(response_time_ms) AS avg_response_time, max(response_time_ms) AS max_response_time,
    avg(db_query_time_ms) AS avg_db_query_time, CAST(sum(is_slow) AS BIGINT) AS slow_requests
  FROM ({SILVER_ROWS_SQL}) WHERE event_date IS NOT NULL GROUP BY ALL
)
SELECT event_date, datacenter, server_name, requests, server_errors,
  {_rate('server_errors', 'requests')} AS server_error_rate,
  avg_response_time, max_response_time, avg_db_query_time, slow_requests
FROM a
"""

_WEEK = "CAST(date_trunc('week', event_date) AS DATE)"

USER_RETENTION_WEEKLY_SQL = f"""
WITH active AS (
  SELECT DISTINCT user_id, {_WEEK} AS week FROM ({SILVER_ROWS_SQL}) WHERE user_id IS NOT NULL AND event_date IS NOT NULL
), cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, count(*) AS users,
  any_value(cohort_users) AS cohort_users, {_rate('count(*)', 'any_value(cohort_users)')} AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_after
"""

_IP = "'^([0-9]{1,3})[.]([0-9]{1,3})[.]([0-9]{1,3})[.]([0-9]{1,3})$'"
_OCTETS = [f"CAST(nullif(regexp_extract(client_ip, {_IP}, {i}), '') AS BIGINT)" for i in (1, 2, 3, 4)]

COUNTRY_TRAFFIC_DAILY_SQL = f"""
WITH silver AS (
  SELECT *, CASE WHEN greatest({', '.join(_OCTETS)}) <= 255
    THEN {_OCTETS[0]} * 16777216 + {_OCTETS[1]} * 65536 + {_OCTETS[2]} * 256 + {_OCTETS[3]} END AS address
  FROM ({silver_sql(extra='client_ip, ')})
), places AS (
  SELECT address, country, region FROM (SELECT DISTINCT address FROM silver) a
  JOIN address_ranges r ON a.address BETWEEN r.first_address AND r.last_address
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY last_address - first_address, range_id) = 1
)
SELECT event_date, country, region, count(*) AS requests, count(DISTINCT user_id) AS unique_users,
  {_rate('sum(is_client_error + is_server_error)', 'count(*)')} AS error_rate, avg(response_time_ms) AS avg_response_time
FROM silver LEFT JOIN places USING (address) GROUP BY event_date, country, region
"""

BRONZE_TO_GOLD_TIME_SQL = """
WITH runs AS (SELECT * FROM job_runs WHERE state = 'SUCCEEDED' AND completed_on IS NOT NULL),
files AS (
  SELECT key, last_modified AS arrived_at, CASE WHEN CAST(last_modified AS DATE) >= (SELECT CAST(min(started_on) AS DATE) FROM job_runs)
    THEN last_modified END AS since
  FROM storage_objects WHERE key LIKE 'bronze/%.json'
), silver AS (
  SELECT *, (SELECT min(completed_on) FROM runs WHERE job_name = 'weblog-to-silver' AND started_on >= since) AS silver_at FROM files
), gold AS (
  SELECT *, (SELECT min(completed_on) FROM runs WHERE job_name = 'weblog-to-gold' AND started_on >= silver_at) AS gold_at FROM silver
)
SELECT key, arrived_at, silver_at, gold_at, (epoch_us(silver_at) - epoch_us(arrived_at)) / 1e6 AS seconds_to_silver,
  (epoch_us(gold_at) - epoch_us(arrived_at)) / 1e6 AS seconds_to_gold
FROM gold
"""

_RUN_ROWS = silver_sql(_STAMPED_LINES, "source_file, event_id", "stamp", "source_file, ")

BATCH_RUN_REPORT_SQL = f"""
WITH written AS (
  SELECT source_file, count(*) AS silver_rows,
    count(DISTINCT event_date) + max(CASE WHEN event_date IS NULL THEN 1 ELSE 0 END) AS daily_rows,
    count(DISTINCT user_session) + max(CASE WHEN user_session IS NULL THEN 1 ELSE 0 END) AS session_rows
  FROM ({_RUN_ROWS}) GROUP BY source_file
), counts AS (
  SELECT l.source_file, any_value(o.last_modified) AS stamp, count(*) AS input_lines,
    count(*) FILTER (status_ok AND method_ok AND latency_ok AND size_ok AND timestamp_ok AND path_ok AND client_ip_ok) AS valid_lines
  FROM ({VALIDATED_LINES_SQL}) l LEFT JOIN storage_objects o ON o.key = l.source_file GROUP BY l.source_file
), runs AS (
  SELECT source_file, stamp, input_lines, valid_lines, coalesce(silver_rows, 0) AS silver_rows,
    coalesce(daily_rows, 0) AS daily_rows, coalesce(session_rows, 0) AS session_rows
  FROM counts LEFT JOIN written USING (source_file)
)
SELECT source_file, CAST(row_number() OVER w AS INTEGER) AS run_order, input_lines, valid_lines, silver_rows,
  input_lines - silver_rows AS rejected_rows, daily_rows, session_rows,
  CAST(sum(silver_rows) OVER w AS BIGINT) AS silver_total, CAST(sum(daily_rows) OVER w AS BIGINT) AS daily_total,
  CAST(sum(session_rows) OVER w AS BIGINT) AS session_total
FROM runs WINDOW w AS (ORDER BY stamp ASC NULLS LAST, source_file ROWS UNBOUNDED PRECEDING)
"""

_UTC_SILVER = silver_sql(extra="utc, ")
# Every valid line, copies included.
_UTC_LINES = silver_sql(per=None, extra="utc, source_file, client_ip, ")

CHECKOUT_FUNNEL_DAILY_SQL = f"""
WITH rows AS (
  SELECT session_id, utc AS t, response_time_ms AS ms, CASE WHEN page LIKE '/product/%' THEN 1 WHEN page = '/cart' THEN 2
    WHEN page = '/checkout' THEN 3 WHEN page IN ('/payment', '/checkout/payment') THEN 4
    WHEN page IN ('/confirmation', '/checkout/confirm') THEN 5 END AS step
  FROM (SELECT *, split_part(path, '?', 1) AS page FROM ({_UTC_SILVER}))
  WHERE session_id IS NOT NULL AND utc IS NOT NULL AND is_client_error + is_server_error = 0
), s1 AS (SELECT session_id, min(t) AS t FROM rows WHERE step = 1 GROUP BY session_id),
{", ".join(
    f"s{k} AS (SELECT r.session_id, min(r.t) AS t FROM rows r JOIN s{k - 1} p ON r.session_id = p.session_id AND r.t >= p.t "
    f"WHERE step = {k} GROUP BY r.session_id)" for k in range(2, 6)
)},
reached AS ({" UNION ALL ".join(f"SELECT session_id, t, {k} AS step FROM s{k}" for k in range(1, 6))}),
timed AS (
  SELECT a.session_id, a.step, max(r.ms) AS ms FROM reached a
  JOIN rows r ON r.session_id = a.session_id AND r.step = a.step AND r.t = a.t GROUP BY a.session_id, a.step
)
SELECT CAST(s1.t AS DATE) AS event_date, CAST(a.step AS INTEGER) AS step, count(*) AS sessions, count(b.step) AS continued,
  avg(a.ms) FILTER (b.step IS NOT NULL) AS continued_ms, avg(a.ms) FILTER (b.step IS NULL) AS dropped_ms
FROM timed a JOIN s1 USING (session_id) LEFT JOIN timed b ON b.session_id = a.session_id AND b.step = a.step + 1
GROUP BY ALL
"""

BACKFILL_SKIPPED_BATCHES_SQL = f"""
WITH names AS ({BATCH_FILE_NAMES_SQL}),
runs AS (SELECT * FROM job_runs WHERE state = 'SUCCEEDED' AND job_name = 'weblog-to-silver'),
choice AS (
  SELECT run_id, any_value(started_on) AS started_on, bool_or(batch_time IS NULL) AS odd,
    arg_max(key, (batch_time, key)) FILTER (batch_time IS NOT NULL) AS key
  FROM runs JOIN names ON last_modified <= started_on GROUP BY run_id
), read AS (
  SELECT key FROM choice WHERE NOT odd
  UNION SELECT o.key FROM storage_objects o JOIN choice c ON c.odd AND o.last_modified <= c.started_on
  WHERE o.key LIKE 'bronze/%.json'
), lines AS (
  SELECT source_file, coalesce(event_id, '(none)') AS id, source_file IN (SELECT key FROM read) AS was_read,
    status_ok AND method_ok AND latency_ok AND size_ok AND timestamp_ok AND path_ok AND client_ip_ok AS valid
  FROM ({VALIDATED_LINES_SQL})
)
SELECT source_file, count(*) AS lines, count(*) FILTER (valid) AS valid_lines,
  count(DISTINCT id) FILTER (valid AND id NOT IN (SELECT id FROM lines WHERE valid AND was_read)) AS recovered_events
FROM lines WHERE NOT was_read GROUP BY source_file
"""

PEAK_LOAD_DAILY_SQL = f"""
WITH rows AS (
  SELECT datacenter, server_name, event_date, utc AS t, utc + to_milliseconds(response_time_ms) AS until FROM ({_UTC_SILVER}) WHERE utc IS NOT NULL
), begun AS (SELECT datacenter, server_name, event_date, t, count(*) AS n FROM rows GROUP BY ALL),
busy AS (
  SELECT b.*, (SELECT count(*) FROM rows r WHERE r.datacenter IS NOT DISTINCT FROM b.datacenter
    AND r.server_name IS NOT DISTINCT FROM b.server_name AND (r.t = b.t OR r.t < b.t AND r.until > b.t)) AS in_flight
  FROM begun b
)
SELECT datacenter, server_name, event_date, CAST(sum(n) AS BIGINT) AS requests, max(in_flight) AS peak_in_flight,
  arg_min(t, (-in_flight, t)) AS peak_at
FROM busy GROUP BY datacenter, server_name, event_date
"""

ACCOUNT_COUNTRY_HOPS_SQL = f"""
WITH lines AS (
  SELECT user_id, utc AS t, CASE WHEN greatest({', '.join(_OCTETS)}) <= 255
    THEN {_OCTETS[0]} * 16777216 + {_OCTETS[1]} * 65536 + {_OCTETS[2]} * 256 + {_OCTETS[3]} END AS address
  FROM ({_UTC_LINES}) WHERE user_id IS NOT NULL AND utc IS NOT NULL
), places AS (
  SELECT address, country FROM (SELECT DISTINCT address FROM lines) a
  JOIN address_ranges r ON a.address BETWEEN r.first_address AND r.last_address
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY last_address - first_address, range_id) = 1
), visits AS (SELECT DISTINCT user_id, t, country FROM lines JOIN places USING (address) WHERE country IS NOT NULL)
SELECT user_id, previous_at, previous_country, t AS at, country FROM (
  SELECT *, lag(t) OVER w AS previous_at, lag(country) OVER w AS previous_country
  FROM visits WINDOW w AS (PARTITION BY user_id ORDER BY t, country)
) WHERE previous_country <> country AND t - previous_at <= INTERVAL 60 MINUTE
"""

DAY_SOURCE_BATCHES_SQL = f"""
WITH lines AS (
  SELECT event_date, source_file, last_modified AS arrived_at, coalesce('id ' || event_id, 'none') AS id
  FROM ({_UTC_LINES}) LEFT JOIN storage_objects ON key = source_file
), credited AS (
  SELECT * FROM lines QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY arrived_at NULLS LAST, source_file, event_date NULLS LAST) = 1
), fresh AS (SELECT event_date, source_file, count(*) AS n FROM credited GROUP BY ALL)
SELECT l.event_date, l.source_file, any_value(arrived_at) AS arrived_at, count(*) AS valid_lines, count(DISTINCT id) AS events,
  coalesce(any_value(f.n), 0) AS new_events
FROM lines l LEFT JOIN fresh f ON f.source_file = l.source_file AND f.event_date IS NOT DISTINCT FROM l.event_date
GROUP BY l.event_date, l.source_file
"""

ERASE_USERS_SQL = daily_metrics_sql(silver_sql("(SELECT * FROM request_logs WHERE user_id IS DISTINCT FROM 'user_424242')"))
