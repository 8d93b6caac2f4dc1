"""Helpers for UTC times as epoch milliseconds, ``timestamp_ntz`` values and ISO 8601 strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    inline,
    length,
    lit,
    month,
    overlay,
    pmod,
    quarter,
    rpad,
    struct,
    substring,
    trunc,
    try_multiply,
    weekofyear,
    when,
    year,
)

from tickmart.functions.columns import ColumnOrName, as_column
from tickmart.functions.numbers import integer_divide

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
END_OF_YEAR_9999_MS = 253_402_300_799_999

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"


def is_epoch_ms(value: ColumnOrName) -> Column:
    """Whether the number, read as epoch milliseconds, lies in the years 1970 to 9999."""
    return as_column(value).between(0, END_OF_YEAR_9999_MS)


def from_epoch_ms(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``."""
    return expr(_EPOCH) + try_multiply(expr("INTERVAL '0.001' SECOND"), millis)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference between two ``timestamp_ntz`` values in seconds, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def to_epoch_ms(time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch milliseconds, rounding down."""
    return floor(seconds_between(expr(_EPOCH), time) * SECOND_MS).cast("bigint")


def floor_ms(millis: ColumnOrName, width_ms: Column | int) -> Column:
    """Round a time down to the start of its epoch-aligned window of ``width_ms``."""
    millis = as_column(millis)
    return millis - pmod(millis, lit(width_ms))


def epoch_date(millis: ColumnOrName) -> Column:
    """Extract the UTC date from non-negative epoch milliseconds."""
    return date_from_unix_date(integer_divide(millis, DAY_MS).try_cast("int"))


def epoch_hour(millis: ColumnOrName) -> Column:
    """Extract the UTC hour (0 to 23) from non-negative epoch milliseconds."""
    return (integer_divide(millis, HOUR_MS) % 24).cast("int")


def to_iso(time: ColumnOrName) -> Column:
    """Format a UTC ``timestamp_ntz`` as ISO 8601 with six fractional digits, omitted if zero."""
    text = overlay(as_column(time).cast("string"), lit("T"), 11)
    padded = when(length(text) > 19, rpad(text, 26, "0")).otherwise(text)
    return concat(padded, lit("+00:00"))


def epoch_to_iso(millis: ColumnOrName) -> Column:
    """Format epoch milliseconds as an ISO 8601 string in UTC."""
    return to_iso(from_epoch_ms(millis))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format. Return null for anything else."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse the date prefix of an ISO 8601 string, or return null if invalid."""
    return parse_date(substring(text, 1, 10))


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp to whole seconds, ignoring any offset. Return null if invalid."""
    prefix = substring(text, 1, 19)
    return when(
        prefix.rlike(_DATE_PATTERN + r"T\d\d:\d\d:\d\d"),
        prefix.try_cast("timestamp_ntz"),
    )


def day_of_week(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_weekend(weekday: ColumnOrName) -> Column:
    """Check whether a ``day_of_week`` value is Saturday or Sunday."""
    return as_column(weekday).isin(0, 6)


def calendar_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Return year, quarter, month, ISO week, day of week and weekend flag, keyed by column name."""
    return {
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "week": weekofyear(day),
        "day_of_week": day_of_week(day),
        "is_weekend": is_weekend(day_of_week(day)),
    }


def explode_periods(day: ColumnOrName, *periods: str) -> Column:
    """Explode a date into one ``(period, period_start)`` row per requested granularity."""
    starts = [
        as_column(day) if period == "day" else trunc(day, period) for period in periods
    ]
    return inline(
        array(
            *(
                struct(lit(period).alias("period"), start.alias("period_start"))
                for period, start in zip(periods, starts)
            )
        )
    )
