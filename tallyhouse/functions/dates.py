"""Order date parsing and UTC timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import floor_div

_YEAR = r"(?:19[5-9]|20\d)\d"
_MONTH_DAY_YEAR = rf"\A\d\d?/\d\d?/{_YEAR}\z"
_YEAR_MONTH_DAY = rf"\A{_YEAR}-\d\d-\d\d\z"

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def parse_date(column: str) -> Column:
    """Parse a string column as a date, returning null for invalid values.

    A value is valid if it exactly matches ``M/d/yyyy`` or ``yyyy-MM-dd`` and is a calendar date
    from 1950 to 2099. The range excludes placeholders such as 1/1/1900 and 12/31/9999.
    """
    text = F.col(column)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    reordered = F.concat(F.substring_index(text, "/", -1), F.lit("-"), month_and_day)
    normalized = F.when(text.rlike(_MONTH_DAY_YEAR), reordered).when(
        text.rlike(_YEAR_MONTH_DAY), text
    )
    return normalized.try_cast("date")


def with_order_day(orders: DataFrame) -> DataFrame:
    """Parse ``order_date`` into an ``order_day`` column, dropping orders without a valid date."""
    # Use explode to block predicate pushdown: a filter pushed below a plain projection would parse each date twice.
    return orders.withColumn(
        "order_day", F.explode(F.array(parse_date("order_date")))
    ).dropna(subset="order_day")


def days_to_ship() -> Column:
    """Return the days from ``order_date`` to ``ship_date``, or null if either is invalid or the result is negative."""
    days = F.datediff(parse_date("ship_date"), parse_date("order_date"))
    return F.when(days >= 0, days)


def month_number(day: Column) -> Column:
    """Return the number of months since the start of year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def time_bucket_start(timestamp: Column, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of length ``seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * _MICROS_PER_SECOND))
    )


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add ``seconds`` of elapsed time to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * _MICROS_PER_SECOND)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    midnight_seconds = F.unix_seconds(time_bucket_start(timestamp, _SECONDS_PER_DAY))
    return F.date_from_unix_date((midnight_seconds / _SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd-HHmmss`` in UTC."""
    day = utc_day(timestamp)
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(_SECONDS_PER_DAY))
    time_parts = (
        floor_div(second_of_day, 3600),
        floor_div(second_of_day, 60) % 60,
        second_of_day % 60,
    )
    return F.format_string(
        "%04d%02d%02d-%02d%02d%02d", F.year(day), F.month(day), F.day(day), *time_parts
    )
