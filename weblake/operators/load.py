"""How many requests servers handle at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblake.functions.parsing import event_time_utc
from weblake.functions.time import wall_micros

SERVER = ("datacenter", "server_name")
_SLICE = 3_600_000_000  # an hour, in microseconds


def peak_load_daily(silver: DataFrame) -> DataFrame:
    """Per server and day: requests, the most in flight at once, and the first moment of that peak.

    A request is in flight from its time until its response time has passed.
    Peaks are taken at moments when a request begins; all that begin together
    count, even those that take no time. Requests without a time are left out.

    Starts and ends are summed per moment, then run through hour by hour. What is
    still in flight when an hour begins comes from the sums of the hours before,
    so a server with much of the traffic is spread over as many tasks as it has hours.
    """
    rows = silver.select(
        *SERVER, "event_date", wall_micros(event_time_utc("event_ts")).alias("start"), F.col("response_time_ms").cast("bigint").alias("ms")
    ).filter("start is not null")
    lasting = F.when(F.col("ms") > 0, 1).otherwise(0)
    begin = F.struct(F.col("start").alias("at"), "event_date", lasting.alias("change"), (1 - lasting).alias("brief"), F.lit(1).alias("began"))
    end = F.struct(
        (F.col("start") + F.col("ms") * 1000).alias("at"), F.lit(None).cast("date").alias("event_date"),
        (-lasting).alias("change"), F.lit(0).alias("brief"), F.lit(0).alias("began"),
    )
    sums = [F.sum(c).alias(c) for c in ("change", "brief", "began")]
    moments = rows.select(*SERVER, F.inline(F.array(begin, end))).groupBy(*SERVER, "at").agg(F.max("event_date").alias("event_date"), *sums)
    moments = moments.withColumn("slice", F.floor(F.col("at") / _SLICE))

    earlier = Window.partitionBy(*SERVER).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy(*SERVER, "slice").agg(F.sum("change").alias("change"))
    carried = hours.select(
        *[F.col(c).alias(f"_{c}") for c in (*SERVER, "slice")], F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")
    )
    same = F.col("slice") == F.col("_slice")
    for name in SERVER:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    so_far = Window.partitionBy(*SERVER, "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("running", F.sum("change").over(so_far)).join(carried, same).filter("began > 0").select(
        *SERVER, "event_date", "began", "at", (F.col("carried") + F.col("running") + F.col("brief")).alias("in_flight")
    )
    peak = F.min(F.struct((-F.col("in_flight")).alias("less"), "at")).alias("peak")
    return running.groupBy(*SERVER, "event_date").agg(F.sum("began").alias("requests"), peak).select(
        *SERVER, "event_date", "requests", (-F.col("peak.less")).alias("peak_in_flight"), F.timestamp_micros("peak.at").alias("peak_at")
    )
