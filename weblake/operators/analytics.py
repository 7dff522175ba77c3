"""Traffic anomaly detection and hourly request-volume forecasting over silver.

Both start from one small aggregate - requests, errors and latency per UTC
hour - so everything after the first ``groupBy`` works on a series of at
most 24 rows per day, whatever the data volume. Hours without traffic are
filled in as zero, because a silent hour is exactly what an outage looks
like.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblake.functions.parsing import event_time_instant
from weblake.functions.time import floor_to_period

HOUR = 3600


def hourly_series(silver: DataFrame) -> DataFrame:
    """Requests, errors and latency total per UTC hour, with empty hours filled as zero."""
    hourly = (
        silver.withColumn("hour", floor_to_period(event_time_instant("event_ts"), HOUR))
        .filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.col("is_client_error") + F.col("is_server_error")).cast("bigint").alias("errors"),
            F.sum(F.col("response_time_ms").cast("bigint")).alias("total_response_ms"),
        )
    )
    # Each hour also stands for the silent ones up to the next, so the rows are aggregated once.
    step = F.expr("INTERVAL 1 HOUR")
    until = F.coalesce(F.lead("hour").over(Window.orderBy("hour")) - step, F.col("hour"))
    filled = hourly.withColumn("_until", until).select("*", F.posexplode(F.sequence("hour", "_until", step)).alias("_silent", "_hour"))

    def seen(name: str, otherwise: int | None) -> Column:
        return F.when(F.col("_silent") == 0, F.col(name)).otherwise(F.lit(otherwise)).cast("bigint").alias(name)

    return filled.select(
        F.col("_hour").alias("hour"), seen("requests", 0), F.coalesce(seen("errors", 0), F.lit(0)).cast("bigint").alias("errors"),
        seen("total_response_ms", None),
    )


def traffic_anomalies(
    silver: DataFrame,
    history_days: int = 7,
    min_history: int = 3,
    threshold: float = 3.0,
) -> DataFrame:
    """Hours whose requests, error rate or mean latency depart from recent history.

    The baseline of an hour is the same UTC hour of the previous
    ``history_days`` days (the daily cycle), using only hours before it.
    A metric is anomalous when it lies more than ``threshold`` standard
    deviations from that baseline and at least ``min_history`` earlier days
    exist. Every hour is returned with its scores and flags.
    """
    series = hourly_series(silver).withColumns({
        "hour_of_day": F.floor(F.pmod(F.unix_seconds("hour"), 86400) / HOUR).cast("int"),
        "error_rate": F.when(F.col("requests") > 0, F.col("errors") * 100.0 / F.col("requests")),
        "avg_response_time": F.when(F.col("requests") > 0, F.col("total_response_ms") / F.col("requests")),
    })
    history = Window.partitionBy("hour_of_day").orderBy("hour").rowsBetween(-history_days, -1)
    out = series
    flags = []
    for metric in ("requests", "error_rate", "avg_response_time"):
        mean = F.avg(metric).over(history)
        std = F.stddev_samp(metric).over(history)
        n = F.count(metric).over(history)
        out = out.withColumns({f"{metric}_baseline": mean, f"_{metric}_std": std, f"_{metric}_n": n})
        score = F.when(
            (F.col(f"_{metric}_n") >= min_history) & (F.col(f"_{metric}_std") > 0),
            (F.col(metric) - F.col(f"{metric}_baseline")) / F.col(f"_{metric}_std"),
        )
        out = out.withColumn(f"{metric}_score", score)
        flag = F.coalesce(F.abs(F.col(f"{metric}_score")) > threshold, F.lit(False))
        out = out.withColumn(f"{metric}_anomaly", flag)
        flags.append(F.col(f"{metric}_anomaly"))
    is_anomaly = flags[0] | flags[1] | flags[2]
    return out.withColumn("is_anomaly", is_anomaly).select(
        "hour", "requests", "error_rate", "avg_response_time",
        "requests_baseline", "requests_score", "requests_anomaly",
        "error_rate_baseline", "error_rate_score", "error_rate_anomaly",
        "avg_response_time_baseline", "avg_response_time_score", "avg_response_time_anomaly",
        "is_anomaly",
    )


def request_volume_forecast(silver: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Hourly request forecast for the ``horizon_days`` after the last observed day.

    Model: a linear trend of daily totals over all complete
    days (least squares from five sums), spread over the hours by
    the mean share each UTC hour takes of its day. The band is the forecast
    plus or minus twice the standard deviation of that hour's past values
    around the fitted values. The last observed day (usually partial) is
    left out of the fit. The hourly series is kept while the model is fitted, so
    silver is read once; fetched are only the last day, five sums and the share
    and deviation of each of the 24 hours.
    """
    series = hourly_series(silver).select("hour", "requests").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _forecast(series, horizon_days)
    finally:
        series.unpersist()


def _forecast(hourly: DataFrame, horizon_days: int) -> DataFrame:
    series = hourly.withColumns({
        "day": F.floor(F.unix_seconds("hour") / 86400).cast("bigint"),
        "hour_of_day": F.floor(F.pmod(F.unix_seconds("hour"), 86400) / HOUR).cast("int"),
    })
    last_day = series.agg(F.max("day")).first()[0]
    if last_day is None:
        return _empty_forecast(hourly)
    recent = series.filter(F.col("day") < last_day)
    daily = recent.groupBy("day").agg(F.sum("requests").alias("total"))
    sums = daily.agg(
        F.count(F.lit(1)).alias("n"), F.sum("day").alias("sx"), F.sum("total").alias("sy"),
        F.sum(F.col("day") * F.col("total")).alias("sxy"), F.sum(F.col("day") * F.col("day")).alias("sxx"),
    ).first()
    n = sums["n"] or 0
    denom = n * (sums["sxx"] or 0) - (sums["sx"] or 0) ** 2
    slope = (n * sums["sxy"] - sums["sx"] * sums["sy"]) / denom if n and denom else 0.0
    intercept = (sums["sy"] - slope * sums["sx"]) / n if n else 0.0
    shares = (
        recent.join(daily, "day")
        .withColumn("share", F.when(F.col("total") > 0, F.col("requests") / F.col("total")).otherwise(F.lit(0.0)))
        .withColumn("fitted", (F.lit(intercept) + F.lit(slope) * F.col("day")) * F.col("share"))
        .groupBy("hour_of_day")
        .agg(
            F.avg("share").alias("share"),
            F.stddev_samp(F.col("requests") - F.col("fitted")).alias("resid_std"),
        )
    )
    shares = hourly.sparkSession.createDataFrame(shares.collect(), shares.schema)  # 24 rows at most
    future = shares.withColumn(
        "day", F.explode(F.sequence(F.lit(last_day + 1), F.lit(last_day + horizon_days)))
    )
    level = F.greatest(F.lit(intercept) + F.lit(slope) * F.col("day"), F.lit(0.0))
    forecast = level * F.col("share")
    spread = 2 * F.coalesce(F.col("resid_std"), F.lit(0.0))
    return future.select(
        F.timestamp_seconds(F.col("day") * 86400 + F.col("hour_of_day") * HOUR).alias("forecast_hour"),
        "hour_of_day",
        forecast.alias("forecast_requests"),
        F.greatest(forecast - spread, F.lit(0.0)).alias("lower_requests"),
        (forecast + spread).alias("upper_requests"),
    )


def _empty_forecast(hourly: DataFrame) -> DataFrame:
    return hourly.sparkSession.createDataFrame(
        [],
        "forecast_hour timestamp, hour_of_day int, forecast_requests double, "
        "lower_requests double, upper_requests double",
    )
