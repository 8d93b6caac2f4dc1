"""Row selection operators that filter within each partition before shuffling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, broadcast, col, desc, inline_outer, struct

from tickmart.functions.columns import ColumnOrName

MAX_BROADCAST_ROWS = 200_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key.

    Ties are broken by the remaining columns in descending order, left to right, with nulls last
    throughout. The result is therefore independent of input order and duplicates.
    """
    return _first_per_key(df, keys, order, desc)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order`` per key. Other columns break ties, ascending."""
    return _first_per_key(df, keys, order, asc)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    For limits of up to 1,000, Spark also applies the limit before the shuffle (a partial
    ``WindowGroupLimit``), so a hot key's task receives at most ``limit`` rows from each map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark only learns a derived DataFrame's size after shuffling both sides of the join. Counting
    first avoids shuffling the large side. Above the threshold, the join shuffles as usual.
    """
    return broadcast(df) if df.count() <= max_rows else df


def collect_distinct_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect the distinct rows, or return None if there are more than ``max_rows``."""
    rows = df.distinct().take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys_df``, using all of its columns as join keys."""
    matched_df = df.join(
        broadcast_if_small(keys_df.distinct()), keys_df.columns, "semi"
    )
    return matched_df.select(*df.columns)


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their computed values.

    Spark pushes filters below a plain projection and re-evaluates the whole expression for every
    reference to the column. A generator blocks this predicate pushdown.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(values)))


def _first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    direction: Callable[[str], Column],
) -> DataFrame:
    tiebreakers = [
        name for name in df.columns if name not in keys and name not in order
    ]
    sort_cols = [direction(name) for name in (*order, *tiebreakers)]
    return top_per_key(df, keys, sort_cols, 1, "_position").drop("_position")
