"""The way from product to confirmed order, visit by visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblake.functions.parsing import event_time_utc

STEPS = 5


def step_of(path: str) -> Column:
    """Funnel step of a path without its query string; NULL for other pages."""
    page = F.substring_index(path, "?", 1)
    return (
        F.when(page.startswith("/product/"), 1).when(page == "/cart", 2).when(page == "/checkout", 3)
        .when(page.isin("/payment", "/checkout/payment"), 4).when(page.isin("/confirmation", "/checkout/confirm"), 5)
    )


def funnel_requests(silver: DataFrame) -> DataFrame:
    """Successful requests of visits at a funnel step: session, step, UTC time and latency."""
    rows = silver.filter("session_id is not null and is_client_error = 0 and is_server_error = 0").select(
        "session_id", step_of("path").alias("step"), event_time_utc("event_ts").alias("time"), "response_time_ms"
    )
    return rows.filter("step is not null and time is not null")


def checkout_funnel_daily(requests: DataFrame) -> DataFrame:
    """Per day and step: visits that reached it, those that went on, and the mean latency of both.

    A visit reaches a step with its first request there that isn't earlier than
    the step before; of several at that moment, the slowest counts. The day is
    that of the first step. ``requests`` are read once for each step; each is
    met by its visit's one time for the step before, so a visit of any length
    spreads over tasks.
    """
    first = F.min(F.struct("time", (-F.col("response_time_ms")).alias("ms"))).alias("at")
    visits = requests.filter("step = 1").groupBy("session_id").agg(first).select(
        "session_id", F.to_date("at.time").alias("event_date"), F.col("at.time").alias("since"), F.array(-F.col("at.ms")).alias("reached")
    )
    for step in range(2, STEPS + 1):
        came_this_far = visits.filter(F.size("reached") == step - 1).select("session_id", "since")
        later = requests.filter(F.col("step") == step).join(came_this_far, "session_id").filter("time >= since")
        visits = visits.join(later.groupBy("session_id").agg(first), "session_id", "left").select(
            "session_id", "event_date", F.coalesce("at.time", "since").alias("since"),
            F.when(F.col("at").isNull(), F.col("reached")).otherwise(F.array_append("reached", -F.col("at.ms"))).alias("reached"),
        )
    steps = visits.select("event_date", F.size("reached").alias("last"), F.posexplode("reached").alias("position", "ms"))
    steps = steps.withColumn("went_on", F.col("position") + 1 < F.col("last"))
    return steps.groupBy("event_date", (F.col("position") + 1).alias("step")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("went_on").alias("continued"),
        F.avg(F.when(F.col("went_on"), F.col("ms"))).alias("continued_ms"), F.avg(F.when(~F.col("went_on"), F.col("ms"))).alias("dropped_ms"),
    )
