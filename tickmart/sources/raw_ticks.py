"""Raw tick table with an index of trade id ranges for partition pruning."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring, upper, width_bucket

from tickmart.functions.keys import id_block
from tickmart.functions.times import parse_iso_date
from tickmart.operators.selection import broadcast_if_small
from tickmart.session import checkpoint
from tickmart.sources.parquet_table import ParquetTable
from tickmart.sources.schemas import RAW_TRADES

TICK_KEY_COLUMNS = ["trade_id", "symbol"]
TICK_KEY_NOT_NULL = "symbol IS NOT NULL AND trade_id IS NOT NULL"

_BLOCK_KEY_COLUMNS = ["symbol", "id_block"]
_ID_RANGE_SCHEMA = {
    "symbol": "string",
    "dt": "date",
    "first_id": "bigint",
    "last_id": "bigint",
    "id_block": "bigint",
}
_MAX_PUSHDOWN_RANGES = 64


class RawTicks(ParquetTable):
    """Ticks partitioned by trade date, with a small index of id ranges per symbol and date.

    The index is updated before the ticks are written. A failure between the two writes only causes
    a later lookup to scan an extra partition, so no cross-table transaction is needed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        partition_exprs = {"dt": parse_iso_date("trade_time_utc")}
        schema = RAW_TRADES | {"dt": "date"}
        super().__init__(
            spark,
            path,
            schema,
            list(partition_exprs),
            partition_exprs,
            ["symbol", "trade_id"],
        )
        self.id_ranges = ParquetTable(
            spark, f"{path}_id_ranges", _ID_RANGE_SCHEMA, ["id_block"]
        )

    def append(self, df: DataFrame) -> None:
        self._widen_ranges(df)
        super().append(df)

    def append_whole(
        self, df: DataFrame, *other_writes: tuple[ParquetTable, DataFrame]
    ) -> None:
        self._widen_ranges(df)
        super().append_whole(df, *other_writes)

    def merge(
        self, df: DataFrame, resolve: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        self._widen_ranges(df)
        super().merge(df, resolve)

    def identities_near(self, ticks: DataFrame) -> DataFrame:
        """Return a superset of the stored tick keys that match ``ticks``, across all dates.

        Only partitions whose id range overlaps the incoming ids for a symbol are read. Files are
        sorted by symbol and id, so pushing down a few literal id ranges skips most of that data too.
        """
        lookup_ranges = checkpoint(
            _aggregate_id_ranges(normalize_ticks(ticks)).toDF(
                *_BLOCK_KEY_COLUMNS, "least", "greatest"
            )
        )
        self._prepare_ranges()
        overlaps = checkpoint(
            self.id_ranges.read_folders(lookup_ranges)
            .join(lookup_ranges, _BLOCK_KEY_COLUMNS)
            .where("first_id <= greatest AND last_id >= least")
        )
        start_id_range = overlaps.agg(F.min("least"), F.max("least")).first()
        bucket = width_bucket("least", *map(lit, start_id_range), _MAX_PUSHDOWN_RANGES)
        bucket_bounds = (
            overlaps.groupBy(bucket).agg(F.min("least"), F.max("greatest")).collect()
        )
        in_range = reduce(
            or_,
            (col("trade_id").between(*bounds) for _, *bounds in bucket_bounds),
            lit(False),
        )
        existing = normalize_ticks(self.read_folders(overlaps).where(in_range))
        candidates = existing.withColumn("id_block", id_block("trade_id")).join(
            broadcast_if_small(lookup_ranges), _BLOCK_KEY_COLUMNS
        )
        return (
            candidates.where("trade_id BETWEEN least AND greatest")
            .select(TICK_KEY_COLUMNS)
            .distinct()
        )

    def _prepare_ranges(self) -> None:
        """Recover any interrupted index write, and run a one-time backfill for unindexed ticks."""
        self.id_ranges.recover()
        marker_path = f"{self.id_ranges.path}/_COMPLETE"
        if not self._files.exists(marker_path):
            if self.exists():
                self._add_ranges(self.read())
            self._files.mark(marker_path)

    def _widen_ranges(self, df: DataFrame) -> None:
        self._prepare_ranges()
        self._add_ranges(df)

    def _add_ranges(self, df: DataFrame) -> None:
        def merge_ranges(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            bounds = F.min("first_id").alias("first_id"), F.max("last_id").alias(
                "last_id"
            )
            return (
                existing.union(incoming).groupBy(*_BLOCK_KEY_COLUMNS, "dt").agg(*bounds)
            )

        # Group by the date string so that it is parsed once per range rather than once per tick.
        date_str = substring("trade_time_utc", 1, 10)
        ranges = _aggregate_id_ranges(
            normalize_ticks(df).withColumn("trade_time_utc", date_str), "trade_time_utc"
        )
        self.id_ranges.merge(
            checkpoint(ranges.withColumns(dict(self.derived))), merge_ranges
        )


def normalize_ticks(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop ticks with a null key, uppercase the symbol, and select the raw and extra columns."""
    normalized = ticks.where(TICK_KEY_NOT_NULL).withColumn("symbol", upper("symbol"))
    return normalized.select(*RAW_TRADES, *extra_columns)


def _aggregate_id_ranges(ticks: DataFrame, *keys: str) -> DataFrame:
    grouped = ticks.groupBy("symbol", id_block("trade_id").alias("id_block"), *keys)
    return grouped.agg(
        F.min("trade_id").alias("first_id"), F.max("trade_id").alias("last_id")
    )
