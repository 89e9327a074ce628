"""Strict parsing and formatting of UTC dates and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    raise_error,
    rpad,
    substring_index,
    unix_micros,
    when,
)

from driftscope.functions.numbers import floor_div

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Return null for other formats and invalid calendar dates."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``, as UTC. Null if invalid."""
    utc_text = concat(rpad(text, len("yyyy-MM-dd HH:mm:ss"), " 00:00:00"), lit("Z"))
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}([ T]{_TIME_PATTERN})?\z"),
        utc_text.try_cast("timestamp"),
    )


def parse_time_literal(text: str) -> Column:
    """Parse a timestamp parameter with :func:`parse_time`, failing the job if it is invalid."""
    return coalesce(parse_time(lit(text)), raise_error(f"not a UTC time: {text!r}"))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def format_date(timestamp: Column | str) -> Column:
    """Format the UTC date as ``yyyy-MM-dd``."""
    return utc_date(timestamp).cast("string")


def format_month(timestamp: Column | str) -> Column:
    """Format the UTC month as ``yyyy-MM``."""
    return substring_index(format_date(timestamp), "-", 2)


def pair_label(start: Column | str, next_start: Column | str) -> Column:
    """Format the start dates of two windows as a report label."""
    return concat_ws(" → ", format_date(start), format_date(next_start))
