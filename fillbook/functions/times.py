"""UTC calendar arithmetic and spreadsheet time formats, independent of the session's zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The two ways a sheet spells a time: '1/2/2024 3:04:05' and '2024-01-02T03:04:05Z'.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_MINUTES_SECONDS_PATTERN = r":[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_MONTH_FIRST_PATTERN = (
    rf"\A(\d\d?)/(\d\d?)/({_YEAR_PATTERN}) (\d\d?{_MINUTES_SECONDS_PATTERN})\z"
)
_YEAR_FIRST_PATTERN = (
    rf"\A({_YEAR_PATTERN}-\d\d-\d\d)[ T](\d\d{_MINUTES_SECONDS_PATTERN})Z?\z"
)


def to_micros(span: timedelta) -> int:
    """A duration in whole microseconds."""
    return span // timedelta(microseconds=1)


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal. A datetime without a zone is taken as UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(to_micros(aware - _EPOCH)))


def shift_micros(time: Column | str, amount: int) -> Column:
    """The time moved by some microseconds, the smallest step a timestamp can take."""
    return F.timestamp_micros(F.unix_micros(time) + amount)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end``, with fractions."""
    return micros_between(start, end) / 1e6


def count_whole_intervals(elapsed_micros: Column, step: timedelta) -> Column:
    """How many whole steps fit into a duration, in exact integer arithmetic."""
    return F.call_function("div", elapsed_micros, F.lit(to_micros(step)))


def utc_date(time: Column | str) -> Column:
    """The UTC day of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(time: Column | str) -> Column:
    """The first day of a timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")


def utc_week(time: Column | str) -> Column:
    """The Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(time), "week")


def utc_hour(time: Column | str) -> Column:
    """The start of a timestamp's UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(time) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(day: Column | str) -> Column:
    """The moment at which a UTC day begins."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def parse_time(text: Column) -> Column:
    """Read a sheet's UTC time in either spelling. Other text and impossible dates give null."""
    month_first = F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2 $4Z")
    year_first = F.regexp_replace(text, _YEAR_FIRST_PATTERN, "$1 $2Z")
    return (
        F.when(text.rlike(_MONTH_FIRST_PATTERN), month_first)
        .when(text.rlike(_YEAR_FIRST_PATTERN), year_first)
        .try_cast("timestamp")
    )


def format_time(time: Column | str) -> Column:
    """Spell a timestamp for a sheet, in UTC: '01/02/2024 15:04:05.123000'. Null stays null."""
    second_of_day = F.pmod(F.unix_seconds(time), F.lit(SECONDS_PER_DAY))

    def padded(number: Column, width: int = 2) -> Column:
        return F.lpad(F.floor(number).cast("string"), width, "0")

    return F.concat(
        F.date_format(utc_date(time), "MM/dd/yyyy "),
        padded(second_of_day / SECONDS_PER_HOUR),
        F.lit(":"),
        padded(second_of_day % SECONDS_PER_HOUR / 60),
        F.lit(":"),
        padded(second_of_day % 60),
        F.lit("."),
        padded(F.pmod(F.unix_micros(time), F.lit(1_000_000)), 6),
    )
