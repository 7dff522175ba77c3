"""Parsing of bronze text fields into typed values.

Every parser returns NULL for text it cannot read instead of raising, so
dirty lines can be judged by the validity rules rather than failing a job
under ANSI mode.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, then an optional dot with digits; group 1 is the
# integer part that is kept (truncation, not rounding).
INT_TEXT_PATTERN = r"^([+-]?[0-9]+)([.][0-9]+)?\z"
DIGITS = "0123456789"
# Event time text in whole UTC seconds, with digits written as 'd'.
PLAIN_TIME_SHAPES = (
    "dddd-dd-ddTdd:dd:dd", "dddd-dd-dd dd:dd:dd", "dddd-dd-ddTdd:dd:ddZ", "dddd-dd-dd dd:dd:ddZ",
)

# ISO-8601 date and time: 'T' or one space, optional fraction, optional 'Z'
# or +hh:mm / -hh:mm offset.
EVENT_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?)"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Keep the expressions that ``build`` makes from column names and other plain values.

    Building a long one takes longer than evaluating it on a small batch.
    """
    @functools.lru_cache(maxsize=256)
    def kept(_: SparkContext, names: tuple, named: tuple) -> Column:
        return build(*names, **dict(named))

    @functools.wraps(build)
    def get(*args, **kwargs) -> Column:
        plain = all(isinstance(a, (str, int, tuple)) for a in (*args, *kwargs.values()))
        return kept(SparkContext.getOrCreate(), args, tuple(kwargs.items())) if plain else build(*args, **kwargs)

    return get


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@built_once
def parse_int_text(c: str | Column, type_name: str = "int") -> Column:
    """Integer part of numeric text, or NULL.

    Spaces around the value are ignored; ``'+200'`` and ``'200.0'`` give 200,
    ``'12.7'`` gives 12. Exponents, words, empty text and values outside the
    target type's range give NULL. Text that starts with a sign or digit and
    ends with a digit is first cast directly (plain integers, the usual
    case, skip the regular expression); whatever that cast cannot read goes
    through one regular-expression pass, where text that does not match
    yields an empty integer part, which becomes NULL.
    """
    text = F.trim(_col(c))
    plain = F.substring(text, 1, 1).isin("+", "-", *DIGITS) & F.substring(text, -1, 1).isin(*DIGITS)
    integer_part = F.regexp_extract(text, INT_TEXT_PATTERN, 1)
    return F.coalesce(
        F.when(plain, text.try_cast(type_name)),
        F.nullif(integer_part, F.lit("")).try_cast(type_name),
    )


@built_once
def event_time_utc(c: str | Column) -> Column:
    """Event time text converted to a UTC wall-clock ``timestamp_ntz``.

    The result does not depend on the session time zone: times without a
    zone are taken as UTC and offsets are subtracted explicitly. Text that is
    not an ISO-8601 date and time, or names an impossible one, gives NULL.
    """
    text = _col(c)
    local = F.concat(
        F.regexp_extract(text, EVENT_TIME_PATTERN, 1),
        F.lit(" "),
        F.regexp_extract(text, EVENT_TIME_PATTERN, 2),
    ).try_cast("timestamp_ntz")
    zone = F.regexp_extract(text, EVENT_TIME_PATTERN, 3)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(
        sign * (F.substring(zone, 2, 2).cast("int") * 3600 + F.substring(zone, 5, 2).cast("int") * 60)
    )
    # The usual shape, whole seconds in UTC, is cast without the regular
    # expression: its digits mapped to 'd' must spell one of these exactly.
    plain = F.translate(text, DIGITS, "d" * len(DIGITS)).isin(*PLAIN_TIME_SHAPES)
    return F.coalesce(
        F.when(plain, F.substring(text, 1, 19).try_cast("timestamp_ntz")),
        F.timestamp_add("SECOND", -offset_seconds, local),
    )


def event_time_instant(c: str | Column) -> Column:
    """Event time text as a UTC instant (``timestamp``), NULL when unreadable."""
    utc = event_time_utc(c)
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z")).try_cast("timestamp")


def url_decode_key(c: str | Column) -> Column:
    """Object key from a notification: '+' is a space, %XX escapes are UTF-8.

    Keys with a broken escape give NULL rather than failing the job.
    """
    return F.try_url_decode(_col(c))
