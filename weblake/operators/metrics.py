"""Gold metrics and traffic reports over silver rows.

Every report is one ``groupBy().agg`` so Spark plans a map-side partial
aggregate before the shuffle; hot keys (the anonymous sessions, a very
active account) are absorbed there. Distinct counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblake.functions.kpis import half_up_percent, half_up_ratio, performance_grade
from weblake.functions.parsing import event_time_utc
from weblake.schema import DAILY_COLUMNS, SESSION_COLUMNS


def daily_measures(silver: DataFrame, group: tuple[str, ...] = ("event_date",)) -> DataFrame:
    """The 13 daily measures per group, plus the exact latency total used by the KPIs."""
    return silver.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_distinct("user_id").alias("unique_users"),
        F.avg("response_time_ms").alias("avg_response_time"),
        F.sum("bytes_sent").alias("total_bytes_sent"),
        F.sum("is_client_error").cast("bigint").alias("client_error_count"),
        F.sum("is_server_error").cast("bigint").alias("server_error_count"),
        F.sum("is_success").cast("bigint").alias("success_count"),
        F.sum("is_redirect").cast("bigint").alias("redirect_count"),
        F.sum("is_slow").cast("bigint").alias("slow_requests"),
        F.sum("is_fast").cast("bigint").alias("fast_requests"),
        F.sum("is_large_response").cast("bigint").alias("large_responses"),
        F.sum("is_small_response").cast("bigint").alias("small_responses"),
        F.max("processing_timestamp").alias("processing_timestamp"),
        F.sum(F.col("response_time_ms").cast("bigint")).alias("_total_response_ms"),
    )


def business_kpis(measures: DataFrame) -> DataFrame:
    """Error and success rates, mean latency in seconds, grade and availability."""
    n = F.col("total_requests")
    errors = F.col("client_error_count") + F.col("server_error_count")
    success = half_up_percent("success_count", n)
    return measures.withColumns({
        "error_rate": half_up_percent(errors, n),
        "success_rate": success,
        "avg_response_time_seconds": half_up_ratio("_total_response_ms", n * 1000, 3),
        "performance_grade": performance_grade("_total_response_ms", n),
        "availability_score": success,
    })


def partition_columns(df: DataFrame, date_col: str) -> DataFrame:
    """Integer ``year``, ``month``, ``day`` from a date column."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def daily_metrics(silver: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Gold daily table: one row per ``event_date`` (NULL dates form one row), and per value of the columns ``by``."""
    return (
        daily_measures(silver, (*by, "event_date"))
        .transform(business_kpis)
        .transform(lambda d: partition_columns(d, "event_date"))
        .select(*by, *DAILY_COLUMNS)
    )


def session_metrics(silver: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Gold session table: one row per ``user_session`` (user and UTC hour), and per value of the columns ``by``.

    ``session_start`` and ``session_end`` are the smallest and largest event
    time text; ``session_date`` is the UTC date of ``session_start``.
    """
    agg = silver.groupBy(*by, "user_session").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count_distinct("path").alias("unique_pages"),
        F.sum(F.col("response_time_ms").cast("bigint")).alias("total_response_time"),
    )
    return (
        agg.withColumn("session_date", F.to_date(event_time_utc("session_start")))
        .transform(lambda d: partition_columns(d, "session_date"))
        .select(*by, *SESSION_COLUMNS)
    )


def hourly_traffic(silver: DataFrame) -> DataFrame:
    """Requests, errors, mean latency and distinct sessions per UTC date and hour."""
    return (
        silver.filter(F.col("session_date").isNotNull())
        .groupBy("session_date", "session_hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.col("is_client_error") + F.col("is_server_error")).cast("bigint").alias("errors"),
            F.avg("response_time_ms").alias("avg_response_time"),
            F.count_distinct("user_session").alias("sessions"),
        )
    )


def status_code_daily(silver: DataFrame) -> DataFrame:
    """Requests and bytes per event date and HTTP status."""
    return silver.groupBy("event_date", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes_sent").alias("total_bytes_sent"),
    )


def edge_cache_daily(silver: DataFrame) -> DataFrame:
    """Per date and delivery edge: requests, cache hits, hit rate and mean latencies."""
    agg = silver.groupBy("event_date", "cdn_edge").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("cache_status") == "HIT").alias("hits"),
        F.avg("response_time_ms").alias("avg_response_time"),
        F.avg("db_query_time_ms").alias("avg_db_query_time"),
    )
    return agg.select(
        "event_date", "cdn_edge", "requests", "hits",
        half_up_percent("hits", "requests").alias("hit_rate"),
        "avg_response_time", "avg_db_query_time",
    )


def top_pages_daily(silver: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` most requested paths, ties broken by path (binary order).

    Counting first shrinks the data to one row per day and path; the ranking
    window then sorts only those counts, and Spark's window group limit keeps
    just the top ``k`` per day before the final sort.
    """
    counts = (
        silver.filter(F.col("event_date").isNotNull())
        .groupBy("event_date", "path")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("requests").desc(), F.col("path").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("event_date", "rank", "path", "requests")
    )


def user_daily_activity(silver: DataFrame) -> DataFrame:
    """Per signed-in user and day: requests, hourly sessions, pages, bytes and errors.

    A very active account stays cheap: partial aggregation merges its rows
    per input partition. Within one user and day the hourly sessions are the
    distinct UTC hours, so they are counted exactly as the set bits of an
    OR-ed 24-bit mask; only the distinct path count needs the two-level
    distinct aggregation.
    """
    hour_bit = F.pow(F.lit(2), F.col("session_hour")).cast("bigint")
    return (
        silver.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("user_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.bit_count(F.bit_or(hour_bit)).cast("bigint").alias("sessions"),
            F.count_distinct("path").alias("unique_pages"),
            F.sum("bytes_sent").alias("total_bytes_sent"),
            F.sum(F.col("is_client_error") + F.col("is_server_error")).cast("bigint").alias("errors"),
        )
    )


# User agents of automated clients: crawlers, bots, spiders and uptime probes
# (matched case-insensitively anywhere in the text).
AUTOMATED_AGENT_PATTERN = r"(?i)(bot|crawl|spider|slurp|probe|uptime|monitor)"

# Scheme and optional user info before the host of an absolute URL.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/]*@)?([^/:?#]+)"


def bot_traffic_daily(silver: DataFrame) -> DataFrame:
    """Per dated day: requests, requests from automated agents, their share and their error rate."""
    bot = F.coalesce(F.col("user_agent").rlike(AUTOMATED_AGENT_PATTERN), F.lit(False))
    errors = F.col("is_client_error") + F.col("is_server_error")
    agg = (
        silver.filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(bot).alias("bot_requests"),
            F.sum(F.when(bot, errors).otherwise(0)).cast("bigint").alias("bot_errors"),
        )
    )
    return agg.select(
        "event_date", "requests", "bot_requests",
        half_up_percent("bot_requests", "requests").alias("bot_share"),
        half_up_percent("bot_errors", "bot_requests").alias("bot_error_rate"),
    )


def server_health_daily(silver: DataFrame) -> DataFrame:
    """Per dated day, datacenter and server: load, server errors, latency and database time.

    Servers and datacenters missing from a line group as NULL. The means are
    unrounded; ``avg_db_query_time`` averages the lines that report a
    database time. A server taking most of the traffic still combines
    map-side before the one shuffle on the three keys.
    """
    return (
        silver.filter(F.col("event_date").isNotNull())
        .groupBy("event_date", "datacenter", "server_name")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("is_server_error").cast("bigint").alias("server_errors"),
            F.avg("response_time_ms").alias("avg_response_time"),
            F.max("response_time_ms").alias("max_response_time"),
            F.avg("db_query_time_ms").alias("avg_db_query_time"),
            F.sum("is_slow").cast("bigint").alias("slow_requests"),
        )
        .select(
            "event_date", "datacenter", "server_name", "requests", "server_errors",
            half_up_percent("server_errors", "requests").alias("server_error_rate"),
            "avg_response_time", "max_response_time", "avg_db_query_time", "slow_requests",
        )
    )


def referrer_source(referrer: str = "referrer"):
    """Host of an absolute referrer URL (lower case); other referrer text as it is."""
    r = F.col(referrer)
    host = F.lower(F.regexp_extract(r, URL_HOST_PATTERN, 1))
    return F.when(r.rlike(URL_HOST_PATTERN), host).otherwise(r)


def referrer_sources_daily(silver: DataFrame) -> DataFrame:
    """Per dated day and referrer source: requests and distinct signed-in users."""
    return (
        silver.filter(F.col("event_date").isNotNull())
        .withColumn("source", referrer_source())
        .groupBy("event_date", "source")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("unique_users"))
    )


# Path segments that identify a single item (numbers, hex ids, UUID-like tokens).
ID_SEGMENT_PATTERN = r"/([0-9]+|[0-9a-fA-F-]{8,})(?=/|$)"


def path_family(path: str = "path"):
    """A path without its query string and with id-like segments replaced by ':id'."""
    bare = F.regexp_replace(F.col(path), r"[?#].*$", "")
    return F.regexp_replace(bare, ID_SEGMENT_PATTERN, "/:id")


def slow_paths_daily(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per dated day and path family: requests, mean and approximate 95th percentile latency."""
    return (
        silver.filter(F.col("event_date").isNotNull())
        .withColumn("path_family", path_family())
        .groupBy("event_date", "path_family")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg("response_time_ms").alias("avg_response_time"),
            F.percentile_approx("response_time_ms", 0.95, accuracy).cast("int").alias("p95_ms"),
        )
    )


# Page-view buckets of a session: (lower bound, label), ascending.
SESSION_LENGTH_BUCKETS = ((1, "1"), (2, "2-5"), (6, "6-20"), (21, "21+"))


def session_length_distribution(sessions: DataFrame) -> DataFrame:
    """Per session date: how many sessions fall in each page-view bucket, and their share."""
    bucket = None
    for low, label in reversed(SESSION_LENGTH_BUCKETS):
        cond = F.col("page_views") >= low
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    counted = (
        sessions.filter(F.col("session_date").isNotNull())
        .withColumn("length_bucket", bucket)
        .groupBy("session_date", "length_bucket")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    per_day = Window.partitionBy("session_date")
    return counted.withColumn(
        "share", half_up_percent(F.col("sessions"), F.sum("sessions").over(per_day))
    )


def user_retention_weekly(silver: DataFrame) -> DataFrame:
    """How many of the users who first came in one week are active in each later one.

    Weeks start on Monday. Rows without a user or date are left out.
    """
    active = silver.filter("user_id is not null and event_date is not null").select(
        "user_id", F.date_sub(F.next_day("event_date", "Mon"), 7).alias("week")
    ).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    weeks_after = (F.datediff("week", "cohort_week") / 7).cast("int")
    users = active.join(first, "user_id").groupBy("cohort_week", weeks_after.alias("weeks_after")).agg(F.count(F.lit(1)).alias("users"))
    # Everyone is active in the first week, so its count is the cohort's size.
    size = users.filter("weeks_after = 0").select("cohort_week", F.col("users").alias("cohort_users"))
    return users.join(size, "cohort_week").select(
        "cohort_week", "weeks_after", "users", "cohort_users", half_up_percent("users", "cohort_users").alias("retention")
    )
