"""Inclusive date ranges for job parameters and the warehouse calendar."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

CALENDAR_START = date(2024, 1, 1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range, empty if ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def single(cls, day: date) -> DateRange:
        """Return a range containing only ``day``."""
        return cls(day, day)

    @classmethod
    def spanning(cls, df: DataFrame, column: str) -> DateRange:
        """Return the range from a column's min to max date, or an empty range if it has none."""
        first, last = df.agg(F.min(column), F.max(column)).first()
        return (
            cls(first, last)
            if first
            else cls(CALENDAR_START, CALENDAR_START - timedelta(1))
        )

    def contains(self, column: str) -> Column:
        """Return a predicate that checks whether a date column is within the range."""
        return col(column).between(self.first, self.last)

    def spine(self, spark: SparkSession, name: str) -> DataFrame:
        """Build a date spine with one row per day, in a column called ``name``."""
        offsets = spark.range(
            0, max((self.last - self.first).days + 1, 0), numPartitions=1
        )
        return offsets.select(
            date_add(lit(self.first), col("id").cast("int")).alias(name)
        )


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def calendar_through(today: date | None = None) -> DateRange:
    """Return the warehouse calendar range, from ``CALENDAR_START`` through ``today``."""
    return DateRange(CALENDAR_START, today or utc_today())
