"""Time expressions. All of them work in UTC, whatever the session's time zone, and none fails on bad input."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A timestamp is a signed 64-bit count of microseconds.
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def parse_iso_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with an optional fraction; null for any other text and impossible times."""
    return _parse_strict_timestamp(
        text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]+)?"
    )


def parse_plain_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``; null for any other text and impossible times."""
    return _parse_strict_timestamp(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def from_epoch_millis(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; null beyond what a timestamp can hold."""
    return F.timestamp_millis(
        F.when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    )


def floor_divide(number: Column, divisor: int) -> Column:
    """Exact integer division towards minus infinity."""
    truncated = F.call_function("div", number, F.lit(divisor))
    return truncated - (number % divisor < 0).cast("long")


def period_index(time: Column, length: timedelta) -> Column:
    """Which of the back-to-back periods since the epoch holds ``time``."""
    return floor_divide(F.unix_micros(time), to_micros(length))


def utc_hour(time: Column) -> Column:
    """The start of the hour that holds ``time``."""
    return from_epoch_millis(period_index(time, HOUR) * (to_micros(HOUR) // 1000))


def utc_day(time: Column) -> Column:
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def format_month(day: Column) -> Column:
    """A date's month as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def time_parts(time: Column, prefix: str = "") -> dict[str, Column]:
    """Year, month, day and hour (0-23) as named columns for ``withColumns``."""
    day = utc_day(time)
    return {
        f"{prefix}year": F.year(day),
        f"{prefix}month": F.month(day),
        f"{prefix}day": F.dayofmonth(day),
        f"{prefix}hour": F.pmod(period_index(time, HOUR), 24).cast("int"),
    }


def _parse_strict_timestamp(text: Column, pattern: str) -> Column:
    return F.when(
        text.rlike(rf"\A{pattern}\z"), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )
