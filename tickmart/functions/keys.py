"""Surrogate keys for dimensions and partition keys for storage."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    shiftright,
    upper,
    when,
)

from tickmart.functions.columns import ColumnOrName, as_column

ID_BLOCK_BITS = 22


def surrogate_key(*fields: ColumnOrName) -> Column:
    """Return the hex MD5 of the fields joined by ``|``, treating nulls as empty strings."""
    string_cols = [
        coalesce(as_column(field).cast("string"), lit("")) for field in fields
    ]
    return md5(concat_ws("|", *string_cols))


def pair_folder(symbol: ColumnOrName) -> Column:
    """Return a pair's partition value: the symbol if it is path-safe, otherwise its hash."""
    symbol = as_column(symbol)
    return when(symbol.rlike(r"^[A-Z0-9]{1,40}\z"), symbol).otherwise(
        concat(lit("x"), md5(symbol))
    )


def id_block(trade_id: ColumnOrName) -> Column:
    """Map a trade ID to its block, a range of about four million consecutive IDs.

    Exchanges assign IDs sequentially per pair, so recent trades span few blocks, and all versions
    of a trade map to the same block regardless of timestamp.
    """
    return shiftright(trade_id, ID_BLOCK_BITS)


def upper_is_in(column: str, names: Collection[str]) -> Column:
    """Check whether the uppercased column is in ``names``, with Parquet predicate pushdown.

    Spark cannot push a filter on a function of a column into the scan. However, any match starts
    with either a name's first character or a character >= ``a``. That prefilter can be pushed down
    and lets the scan skip row groups.
    """
    text = col(column)
    prefilter = text >= "a"
    for prefix in sorted({name[:1] for name in names}):
        prefilter |= text.startswith(prefix)
    return prefilter & upper(text).isin(sorted(names))
