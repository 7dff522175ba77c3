"""Reports computed from silver rows without writing anything.

Each job derives silver from the raw request lines of the lake
(``bronze_to_silver`` over all lines, stamped ``at``) and aggregates it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from weblake.jobs.common import DEFAULT_AT, fresh_folder, load
from weblake.functions.parsing import event_time_utc
from weblake.functions.time import wall_micros
from weblake.operators import analytics, approx, funnel, geography, metrics, pii
from weblake.operators.clean import all_rules
from weblake.operators.load import peak_load_daily as peaks
from weblake.plans.silver import bronze_to_silver


def silver_rows(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT, long_text: bool = True) -> DataFrame:
    """Silver rows for every request line of the lake.

    Reports that read none of the long text fields (user agent, log message,
    headers) pass ``long_text=False``: their result is the same, and the
    scan skips those columns, usually most of a line's bytes.
    """
    return bronze_to_silver(load(spark, root, "request_logs"), at, tie_break_on_text=long_text)


def light_rows(spark: SparkSession, root: str, at: dt.datetime) -> DataFrame:
    """Silver rows for reports that read no long text field."""
    return silver_rows(spark, root, at, long_text=False)


def daily_metrics(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Gold daily traffic, error and latency measures with KPIs."""
    return metrics.daily_metrics(light_rows(spark, root, at))


def session_metrics(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Gold per user-hour session measures."""
    return metrics.session_metrics(light_rows(spark, root, at))


def hourly_traffic(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Traffic per UTC hour."""
    return metrics.hourly_traffic(light_rows(spark, root, at))


def status_code_daily(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Requests per day and HTTP status."""
    return metrics.status_code_daily(light_rows(spark, root, at))


def edge_cache_daily(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Cache hit share and latency per day and delivery edge."""
    return metrics.edge_cache_daily(light_rows(spark, root, at))


def top_pages_daily(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT, k: int = 10) -> DataFrame:
    """Each day's ten most requested paths."""
    return metrics.top_pages_daily(light_rows(spark, root, at), k)


def user_daily_activity(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Per signed-in user and day activity."""
    return metrics.user_daily_activity(light_rows(spark, root, at))


def approx_daily_unique_users(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Estimated distinct signed-in users per day."""
    return approx.approx_daily_unique_users(light_rows(spark, root, at))


def latency_percentiles_daily(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Approximate latency percentiles per day."""
    return approx.latency_percentiles_daily(light_rows(spark, root, at))


def approx_top_paths(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Each day's heavy-hitter paths."""
    return approx.approx_top_paths(light_rows(spark, root, at))


def sample_requests(
    spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible uniform sample of silver rows."""
    return approx.sample_requests(silver_rows(spark, root, at), fraction, seed)


def pii_scan(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Client addresses still present in silver text values."""
    lines = load(spark, root, "request_logs")
    return pii.pii_scan(bronze_to_silver(lines, at), pii.client_addresses(lines))


def traffic_anomalies(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Hours departing from the same hour of the previous days."""
    return analytics.traffic_anomalies(light_rows(spark, root, at))


def request_volume_forecast(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT, horizon_days: int = 7) -> DataFrame:
    """Hourly request forecast for the coming days."""
    return analytics.request_volume_forecast(light_rows(spark, root, at), horizon_days)


def bot_traffic_daily(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Automated-agent traffic per day."""
    return metrics.bot_traffic_daily(silver_rows(spark, root, at))


def referrer_sources_daily(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Traffic per day and referrer source."""
    return metrics.referrer_sources_daily(light_rows(spark, root, at))


def slow_paths_daily(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Latency per day and path family."""
    return metrics.slow_paths_daily(light_rows(spark, root, at))


def session_length_distribution(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Sessions per day by page-view bucket."""
    return metrics.session_length_distribution(metrics.session_metrics(light_rows(spark, root, at)))


def server_health_daily(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Load, server errors and latency per day, datacenter and server."""
    return metrics.server_health_daily(light_rows(spark, root, at))


def country_traffic_daily(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Traffic per day, country and region of the visitors; no client address leaves the job."""
    lines = load(spark, root, "request_logs").withColumn("address", geography.address_number("client_ip"))
    silver = bronze_to_silver(lines, at, keep_extras=True, tie_break_on_text=False)
    return geography.country_traffic_daily(silver, "address", load(spark, root, "address_ranges"))


def user_retention_weekly(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Returning users per starting week and weeks since."""
    return metrics.user_retention_weekly(light_rows(spark, root, at))


def checkout_funnel_daily(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Visits from product to confirmed order per day and step."""
    requests = funnel.funnel_requests(light_rows(spark, root, at))
    folder = fresh_folder(spark, "funnel")  # few rows, read once for each step
    requests.write.parquet(folder)
    return funnel.checkout_funnel_daily(spark.read.schema(requests.schema).parquet(folder))


def peak_load_daily(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Each server's daily peak of simultaneous requests."""
    return peaks(light_rows(spark, root, at))


def account_country_hops(spark: SparkSession, root: str, max_minutes: int = 60) -> DataFrame:
    """Accounts used from different countries within ``max_minutes``; no client address leaves the job."""
    requests = load(spark, root, "request_logs").filter(all_rules()).select(
        "user_id", wall_micros(event_time_utc("event_ts")).alias("at"), geography.address_number("client_ip").alias("address")
    )
    return geography.account_country_hops(requests, load(spark, root, "address_ranges"), max_minutes)
