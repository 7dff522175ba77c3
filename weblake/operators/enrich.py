"""Silver enrichment: status, latency and size flags, event dates and the session key.

Flags are 0/1 integers so that gold can sum them. Event times are parsed once
into UTC; the date, hour and session key all derive from that one value, so a
session never spans two date partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblake.functions.parsing import event_time_utc
from weblake.schema import FAST_MS, LARGE_BYTES, SLOW_MS, SMALL_BYTES

_EVENT_UTC = "_event_utc"


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def status_flags(df: DataFrame) -> DataFrame:
    """``is_success`` 2xx, ``is_redirect`` 3xx, ``is_client_error`` 4xx, ``is_server_error`` 5xx."""
    s = F.col("status")
    return df.withColumns({
        "is_client_error": _flag(s.between(400, 499)),
        "is_server_error": _flag(s.between(500, 599)),
        "is_success": _flag(s.between(200, 299)),
        "is_redirect": _flag(s.between(300, 399)),
    })


def latency_flags(df: DataFrame) -> DataFrame:
    """``is_slow`` above 1,000 ms and ``is_fast`` below 100 ms."""
    r = F.col("response_time_ms")
    return df.withColumns({"is_slow": _flag(r > SLOW_MS), "is_fast": _flag(r < FAST_MS)})


def size_flags(df: DataFrame) -> DataFrame:
    """``is_large_response`` above 100,000 bytes and ``is_small_response`` below 1,000."""
    b = F.col("bytes_sent")
    return df.withColumns({
        "is_large_response": _flag(b > LARGE_BYTES),
        "is_small_response": _flag(b < SMALL_BYTES),
    })


def default_referrer(df: DataFrame) -> DataFrame:
    """A missing referrer becomes 'direct'; '-' and '' stay as they are."""
    return df.withColumn("referrer", F.coalesce(F.col("referrer"), F.lit("direct")))


def date_parts(df: DataFrame, time_col: str = "event_ts") -> DataFrame:
    """``event_date`` (UTC) and integer ``year``, ``month``, ``day``; NULL for unreadable times."""
    utc = event_time_utc(time_col)
    return df.withColumn(_EVENT_UTC, utc).withColumns({
        "event_date": F.to_date(F.col(_EVENT_UTC)),
        "year": F.year(F.col(_EVENT_UTC)),
        "month": F.month(F.col(_EVENT_UTC)),
        "day": F.dayofmonth(F.col(_EVENT_UTC)),
    })


def session_time(df: DataFrame, time_col: str = "event_ts") -> DataFrame:
    """``user_session`` = user id (or 'anonymous'), '_', UTC hour as yyyy-MM-dd-HH.

    Also ``session_date`` and ``session_hour``. An empty user id is kept, so
    its sessions start with '_'. Unreadable times give NULL.
    """
    has_utc = _EVENT_UTC in df.columns
    utc = F.col(_EVENT_UTC) if has_utc else event_time_utc(time_col)
    out = df.withColumns({
        "user_session": F.concat(
            F.coalesce(F.col("user_id"), F.lit("anonymous")),
            F.lit("_"),
            F.date_format(utc, "yyyy-MM-dd-HH"),
        ),
        "session_date": F.to_date(utc),
        "session_hour": F.hour(utc),
    })
    return out.drop(_EVENT_UTC)


def stamp_batch(df: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """Add ``processing_timestamp``; a naive datetime is taken as UTC."""
    if isinstance(at, dt.datetime):
        if at.tzinfo is None:
            at = at.replace(tzinfo=dt.timezone.utc)
        at = F.lit(at)
    return df.withColumn("processing_timestamp", at.cast("timestamp"))


def enrich(df: DataFrame) -> DataFrame:
    """Referrer default, all eight flags, date parts and the session key."""
    return (
        df.transform(default_referrer)
        .transform(status_flags)
        .transform(latency_flags)
        .transform(size_flags)
        .transform(date_parts)
        .transform(session_time)
    )
