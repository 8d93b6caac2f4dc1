"""Cumulative sums and lookback windows over histories too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. These operators range-partition by
key and sort order instead, so a hot key spans many tasks, and carry over only the state each
partition needs from the preceding rows. ``order`` must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lag,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tickmart.functions.columns import ColumnOrName
from tickmart.functions.numbers import integer_divide
from tickmart.session import checkpoint

ROWS_PER_BLOCK = 10_000

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def with_exclusive_cumsum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **amounts: ColumnOrName,
) -> DataFrame:
    """Add a column per named amount with its sum over preceding rows of the same non-null key."""
    indexed_df = _range_partition_and_index(df, [*keys, *order])
    offset_window = _preceding_rows(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (F.sum(name).over(offset_window).alias(name) for name in amounts)
    # Only a partition's first key can have rows in earlier partitions, so this has at most one
    # row per shuffle partition.
    offsets_df = (
        indexed_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(
            {"_carried": struct(*offsets), "_earlier": count("*").over(offset_window)}
        )
        .where(col("_earlier") > 0)
        .select(*keys, "_slice", "_carried")
    )
    local_window = _preceding_rows(Window.partitionBy(*keys, "_slice").orderBy("_row"))
    totals = {
        name: zeroifnull(f"_carried.{name}")
        + zeroifnull(F.sum(amount).over(local_window))
        for name, amount in amounts.items()
    }
    # Hash partitioning a few large groups would assign several of them to the same task.
    partitioned_df = indexed_df.repartitionById(
        max(indexed_df.rdd.getNumPartitions(), 1), "_slice"
    )
    joined_df = partitioned_df.join(broadcast(offsets_df), [*keys, "_slice"], "left")
    return joined_df.withColumns(totals).select(*df.columns, *totals)


def with_global_row_index(
    df: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add column ``name`` with each row's zero-based index in the global sort order."""
    indexed_df = _range_partition_and_index(df, order)
    # This collects only one row per shuffle partition, regardless of input size.
    row_counts = dict(indexed_df.groupBy("_slice").count().collect())
    offsets = [0]
    for partition_id in range(max(row_counts, default=0)):
        offsets.append(offsets[-1] + row_counts.get(partition_id, 0))
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return indexed_df.select(*df.columns, (offset + col("_row")).alias(name))


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add window columns from ``build_columns`` that look back at most ``lookback`` rows per key.

    Rows are indexed and split into equal-sized blocks. Each block gets a copy of the previous
    block's last ``lookback`` rows, which feed the window but are excluded from its output.
    """
    block_size = max(rows_per_block, lookback)
    indexed_df = with_global_row_index(df, [*keys, *order], "_row")
    indexed_df = indexed_df.withColumn("_home", integer_divide("_row", block_size))
    target_blocks = sequence(
        "_home", integer_divide(col("_row") + lookback, block_size)
    )
    window_cols = build_columns(Window.partitionBy("_block", *keys).orderBy("_row"))
    return (
        indexed_df.withColumn("_block", explode(target_blocks))
        .withColumns(dict(window_cols))
        .where(col("_block") == col("_home"))
        .select(*df.columns, *window_cols)
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the previous row's ``value_col``, or null on a key's first row."""
    return with_lookback_columns(
        df, keys, order, 1, lambda window: {name: lag(value_col).over(window)}
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _range_partition_and_index(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort, adding the partition id ``_slice`` and local row index ``_row``.

    Range boundaries are sampled, so the result is checkpointed to keep them the same across reads.
    """
    index_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK),
    }
    return checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(index_cols)
    )
