"""Approximate and sampled views of silver for cheap exploration at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-user sketch: 1%, so the
# stated 5% bound is five standard errors.
USER_SKETCH_RSD = 0.01
# Rank accuracy of the latency quantiles: positions within n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_users(silver: DataFrame, rsd: float = USER_SKETCH_RSD) -> DataFrame:
    """Estimated distinct signed-in users per event date (HyperLogLog++ sketch).

    Sketches merge map-side, so the shuffle carries one small sketch per
    date and partition; estimates of different days are not additive.
    """
    return silver.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_unique_users")
    )


def latency_percentiles_daily(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per dated day, with exact counts."""
    q = F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy)
    agg = (
        silver.filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    )
    return agg.select(
        "event_date", "requests",
        F.col("_q")[0].cast("int").alias("p50_ms"),
        F.col("_q")[1].cast("int").alias("p95_ms"),
        F.col("_q")[2].cast("int").alias("p99_ms"),
    )


def approx_top_paths(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Each day's heavy-hitter paths: every path with at least ``share`` of the day's requests.

    Counts are exact, which satisfies any error bound; partial aggregation
    collapses each path's rows per input partition before the shuffle, and
    the day totals are a second, tiny aggregate joined back by date.
    """
    dated = silver.filter(F.col("event_date").isNotNull())
    per_path = dated.groupBy("event_date", "path").agg(F.count(F.lit(1)).alias("approx_requests"))
    per_day = dated.groupBy("event_date").agg(F.count(F.lit(1)).alias("_day"))
    return (
        per_path.join(per_day, "event_date")
        .filter(F.col("approx_requests") >= F.col("_day") * share)
        .select("event_date", "path", "approx_requests")
    )


def sample_requests(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``, reproducibly.

    The decision is a seeded hash of the event id mapped to [0, 1), so it
    does not depend on partitioning or task order: the same seed and input
    give the same rows on any cluster, also after a task is retried.
    """
    unit = F.pmod(F.xxhash64(F.col("event_id"), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return silver.filter(unit < fraction)
