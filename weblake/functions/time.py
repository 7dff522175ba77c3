"""Time bucketing that is independent of the session time zone.

Timestamps are instants; these helpers bucket them by UTC epoch arithmetic
so that results never change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / _MICROS_PER_DAY).cast("int"))


def floor_to_period(c: str | Column, seconds: int | Column) -> Column:
    """Start of the period of ``seconds`` (aligned to UTC epoch multiples) holding a timestamp."""
    period = F.lit(seconds) if isinstance(seconds, int) else seconds
    micros = period.cast("bigint") * 1_000_000
    ts = F.unix_micros(_col(c))
    return F.timestamp_micros(ts - F.pmod(ts, micros))


def utc_hour_start(c: str | Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    return floor_to_period(c, 3600)


def wall_micros(c: str | Column) -> Column:
    """Microseconds since 1970 of a UTC wall-clock time (``timestamp_ntz``), whatever the session time zone."""
    t = _col(c)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)
    return F.unix_date(t.cast("date")).cast("bigint") * _MICROS_PER_DAY + (seconds * 1_000_000).cast("bigint")
