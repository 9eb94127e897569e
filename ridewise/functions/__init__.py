"""Column expressions shared by the operators."""

from ridewise.functions.time import (
    date_key,
    duration_minutes,
    duration_seconds,
    epoch_seconds,
    hour_of_day,
    hour_start,
    parse_time,
)
from ridewise.functions.text import is_blank, station_normal_form

__all__ = [
    "date_key",
    "duration_minutes",
    "duration_seconds",
    "epoch_seconds",
    "hour_of_day",
    "hour_start",
    "is_blank",
    "parse_time",
    "station_normal_form",
]
