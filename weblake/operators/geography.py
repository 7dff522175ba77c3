"""Where requests come from, by ranges of IPv4 addresses; addresses themselves are never kept.

Ranges may lie in each other or overlap. Each is cut into aligned blocks (like
network prefixes), at most two for each block size, so an address finds its
ranges by equality on (block size, block): no range join, whatever their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblake.functions.kpis import half_up_percent

ADDRESS_BITS = 32
_DOTTED = r"^([0-9]{1,3})[.]([0-9]{1,3})[.]([0-9]{1,3})[.]([0-9]{1,3})\z"


def address_number(text: str | Column) -> Column:
    """a.b.c.d as a number; NULL for any other text and for parts above 255."""
    c = F.col(text) if isinstance(text, str) else text
    parts = [F.nullif(F.regexp_extract(c, _DOTTED, i), F.lit("")).cast("bigint") for i in (1, 2, 3, 4)]
    number = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(F.greatest(*parts) <= 255, number)


def range_blocks(ranges: DataFrame) -> DataFrame:
    """Each range as aligned blocks of 2^``bits`` addresses that cover it exactly, without overlap."""
    end = F.col("last_address") + 1
    levels = ranges.filter("first_address <= last_address").withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(ADDRESS_BITS))))
    size = F.expr("shiftleft(1L, bits)")
    # Blocks of this size that lie wholly in the range: low <= block < high. What
    # the next size can't hold is an odd block at either end.
    levels = levels.withColumns({"low": F.ceil(F.col("first_address") / size), "high": F.floor(end / size)}).filter("low < high")
    odd = F.array(F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 1, F.col("high") - 1))
    blocks = levels.withColumn("block", F.explode(F.array_distinct(F.array_compact(odd))))
    return blocks.select("bits", "block", "range_id", "country", "region", (end - F.col("first_address")).alias("addresses"))


def locate(rows: DataFrame, address: str, ranges: DataFrame) -> DataFrame:
    """Replace the column ``address`` (a number) by ``country`` and ``region`` of the narrowest range around it.

    Of equally narrow ranges the one with the smallest id counts. Addresses in
    no range, and NULL, have neither. Each address is looked up once, however
    many rows it has.
    """
    blocks = range_blocks(ranges)
    known = rows.select(F.col(address).alias("_address")).filter("_address is not null").distinct()
    wider = known.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(ADDRESS_BITS))))
    wider = wider.withColumn("block", F.expr("shiftright(_address, bits)"))
    narrowest = F.min_by(F.struct("country", "region"), F.struct("addresses", "range_id"))
    found = wider.join(blocks, ["bits", "block"]).groupBy("_address").agg(narrowest.alias("_place"))
    joined = rows.join(found, F.col(address) == F.col("_address"), "left")
    return joined.withColumns({"country": F.col("_place.country"), "region": F.col("_place.region")}).drop(address, "_address", "_place")


def country_traffic_daily(silver: DataFrame, address: str, ranges: DataFrame) -> DataFrame:
    """Requests, users, error rate and mean latency per day, country and region.

    ``address`` is a number that silver rows carry for this report only.
    """
    light = silver.select("event_date", "user_id", "is_client_error", "is_server_error", "response_time_ms", address)
    measures = locate(light, address, ranges).groupBy("event_date", "country", "region").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum(F.col("is_client_error") + F.col("is_server_error")).alias("errors"),
        F.avg("response_time_ms").alias("avg_response_time"),
    )
    return measures.select(
        "event_date", "country", "region", "requests", "unique_users",
        half_up_percent("errors", "requests").alias("error_rate"), "avg_response_time",
    )


def account_country_hops(requests: DataFrame, ranges: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Moments at which an account was used from another country than just before, at most ``max_minutes`` earlier.

    ``requests`` have ``user_id``, ``at`` (microseconds since 1970) and
    ``address`` (a number); rows without one of them, or in no known country,
    are left out. Two countries at the same moment count. An account's requests
    are compared in slices of ``max_minutes``, each with the slice before it, so
    one that much of the traffic uses is spread over tasks.
    """
    known = requests.select("user_id", "at", "address").dropna().distinct()
    places = locate(known, "address", ranges).filter("country is not null").select("user_id", "at", "country").distinct()
    width = max(max_minutes, 1) * 60_000_000
    slice_ = F.floor(F.col("at") / width)
    twice = places.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("slice", slice_ + F.col("later"))
    before = Window.partitionBy("user_id", "slice").orderBy("at", "country")
    pairs = twice.withColumns({"previous_at": F.lag("at").over(before), "previous_country": F.lag("country").over(before)})
    hops = pairs.filter((F.col("later") == 0) & (F.col("country") != F.col("previous_country")))
    return hops.filter(F.col("at") - F.col("previous_at") <= max_minutes * 60_000_000).select(
        "user_id", F.timestamp_micros("previous_at").alias("previous_at"), "previous_country", F.timestamp_micros("at").alias("at"), "country"
    )
