"""Column expressions shared by the operators: parsing, time and KPI rules."""

from weblake.functions.kpis import (
    half_up_percent,
    half_up_ratio,
    performance_grade,
    size_label,
)
from weblake.functions.parsing import (
    event_time_instant,
    event_time_utc,
    parse_int_text,
    url_decode_key,
)
from weblake.functions.time import floor_to_period, utc_date, utc_hour_start

__all__ = [
    "event_time_instant",
    "event_time_utc",
    "floor_to_period",
    "half_up_percent",
    "half_up_ratio",
    "parse_int_text",
    "performance_grade",
    "size_label",
    "url_decode_key",
    "utc_date",
    "utc_hour_start",
]
