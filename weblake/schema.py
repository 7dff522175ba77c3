"""Layer schemas, the bronze input contract and the default thresholds.

Bronze lines are read with every field as text; silver rows carry typed
numbers, 0/1 flags and date parts; gold holds daily and per-session metrics.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields every bronze line must provide; absent ones are added as NULL.
CONTRACT_FIELDS = (
    "event_id", "event_ts", "session_id", "method", "path", "status",
    "bytes_sent", "response_time_ms", "referrer", "user_agent", "user_id",
    "cache_status", "cdn_edge", "db_query_time_ms", "request_id",
)

# Bronze fields in the order a batch file writes them.
BRONZE_FIELDS = (
    "event_id", "event_ts", "session_id", "client_ip", "method", "path",
    "status", "bytes_sent", "response_time_ms", "referrer", "user_agent",
    "user_id", "cache_status", "cdn_edge", "db_query_time_ms", "request_id",
    "log_level", "log_message", "server_name", "datacenter",
    "request_headers", "response_headers", "trace_id",
)

CORRUPT_COLUMN = "_corrupt_record"
SOURCE_COLUMN = "source_file"

BRONZE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in BRONZE_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# Numeric text fields and the integer type each is parsed into.
NUMERIC_FIELDS = {
    "status": "int",
    "bytes_sent": "bigint",
    "response_time_ms": "int",
    "db_query_time_ms": "int",
}

# HTTP methods a valid line may carry (case-sensitive).
VALID_METHODS = ("GET", "POST", "PUT", "DELETE", "PATCH", "HEAD", "OPTIONS")

# Validity bounds (inclusive).
STATUS_RANGE = (100, 599)
LATENCY_RANGE = (1, 30_000)
SIZE_RANGE = (0, 10_000_000)
INVALID_PATHS = ("", "//")

# Enrichment thresholds (strict comparisons).
SLOW_MS = 1_000
FAST_MS = 100
LARGE_BYTES = 100_000
SMALL_BYTES = 1_000

# Performance grade limits on the mean latency in ms: (upper bound, grade).
GRADE_LIMITS = ((200, "Excellent"), (500, "Good"), (1_000, "Fair"))
GRADE_OTHERWISE = "Poor"

# Validity rules in reporting order.
RULE_NAMES = ("status", "method", "latency", "size", "timestamp", "path", "client_ip")

FLAG_COLUMNS = (
    "is_client_error", "is_server_error", "is_success", "is_redirect",
    "is_slow", "is_fast", "is_large_response", "is_small_response",
)

PARTITION_COLUMNS = ("year", "month", "day")

SILVER_COLUMNS = (
    "event_id", "event_ts", "session_id", "method", "path", "status",
    "bytes_sent", "response_time_ms", "referrer", "user_agent", "user_id",
    "cache_status", "cdn_edge", "db_query_time_ms", "request_id",
    "log_level", "log_message", "server_name", "datacenter",
    "request_headers", "response_headers", "trace_id", "processing_timestamp",
    *FLAG_COLUMNS,
    "event_date", "year", "month", "day", "user_session", "session_date", "session_hour",
)

DAILY_COLUMNS = (
    "event_date", "total_requests", "unique_users", "avg_response_time",
    "total_bytes_sent", "client_error_count", "server_error_count",
    "success_count", "redirect_count", "slow_requests", "fast_requests",
    "large_responses", "small_responses", "processing_timestamp",
    "error_rate", "success_rate", "avg_response_time_seconds",
    "performance_grade", "availability_score", "year", "month", "day",
)

SESSION_COLUMNS = (
    "user_session", "page_views", "session_start", "session_end",
    "unique_pages", "total_response_time", "session_date", "year", "month", "day",
)

# Lake layout below the lake root.
BRONZE_DIR = "bronze"
SILVER_DIR = "silver"
GOLD_DIR = "gold"
DAILY_DIR = "daily_metrics"
SESSION_DIR = "session_metrics"

# Job names that fill each layer.
LAYER_JOBS = {"bronze": None, "silver": "weblog-to-silver", "gold": "weblog-to-gold"}

# Default low-volume thresholds per job (records read in five minutes).
LOW_VOLUME_THRESHOLDS = {"weblog-to-silver": 100.0, "weblog-to-gold": 50.0}
WORKFLOW_ENTITY = "weblog-workflow"
SLOW_RUN_MS = 1_800_000.0
MIN_SUCCESS_RATE = 80.0
ALARM_PERIOD_SECONDS = 300

# Storage lifecycle cap on transition ages, in days.
RETENTION_CAP_DAYS = 365
