"""Compact old hourly partitions of the tick landing zone into a date-partitioned archive."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    size,
    upper,
    xxhash64,
)

from tickmart.functions.keys import pair_folder
from tickmart.functions.numbers import exact_sum
from tickmart.jobs.warehouse import Warehouse
from tickmart.operators.selection import broadcast_if_small, semi_join
from tickmart.session import checkpoint
from tickmart.sources.schemas import LANDED_TRADES
from tickmart.sources.small_folders import SmallPartitionTable

log = logging.getLogger(__name__)

ARCHIVE_AGE_DAYS = 90


class TieredLanding:
    """Tiered storage for ticks flushed by a collector.

    Recent ticks are partitioned by date, pair and hour, and archived ticks by date only. Each
    archived row records its source file. Once a file's rows have been verified in the archive, the
    file is added to ``retired`` and is no longer part of the landing zone.

    This library never deletes data written by an earlier run, so configure the storage to expire
    retired files. Until then, reads skip them. Late-arriving files for old dates are still
    archived.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        derived_cols = {"pair": pair_folder(upper("symbol"))}
        layout = {"partition_by": ["dt", "pair", "flush_hour"], "derived": derived_cols}
        schema = LANDED_TRADES | {"pair": "string"}
        path = f"{warehouse.root}/landing/flushed_trades"
        self.hourly = SmallPartitionTable(warehouse.spark, path, schema, **layout)
        self.archive = warehouse.table(
            "archive/trades",
            LANDED_TRADES | {"file": "string"},
            partition_by=["dt"],
            sort_by=["symbol", "trade_id"],
        )
        self.retired = warehouse.table(
            "archive/retired_files", {"dt": "date", "file": "string"}
        )

    def landed(self, through: date | None = None) -> DataFrame:
        """Read the hourly files that are not retired, tagging each row with its source ``file``.

        Retired files and files dated after ``through`` are pruned without being opened.
        """

        def filter_active_files(files: DataFrame) -> DataFrame:
            files_in_range = files.where(col("dt") <= through) if through else files
            return files_in_range.join(
                self.retired.read().select("file"), "file", "anti"
            )

        return self.hourly.read_files(filter_active_files).select(*self.archive.schema)

    def read(self) -> DataFrame:
        """Return every row exactly once, labeled with its ``tier``: landing or archive."""
        archived = semi_join(self.archive.read(), self.retired.read().select("file"))
        archive_tier = archived.withColumn("tier", lit("archive"))
        return archive_tier.union(
            self.landed().withColumn("tier", lit("landing"))
        ).drop("file")

    def archive_old(self, today: date, age_days: int = ARCHIVE_AGE_DAYS) -> int:
        """Archive dates that are at least ``age_days`` old and return the number of files retired.

        Newer dates are not read. The next run completes an interrupted one without duplicates.
        """
        self.archive.recover()
        eligible_rows = checkpoint(self.landed(through=today - timedelta(age_days)))
        expected = checkpoint(_compute_file_checksums(eligible_rows))
        if expected.isEmpty():
            return 0
        archived_files = self.archive.read_folders(expected).select("file").distinct()
        self.archive.append_whole(
            eligible_rows.join(broadcast_if_small(archived_files), "file", "anti")
        )
        if mismatch := expected.subtract(
            _compute_file_checksums(self.archive.read_folders(expected))
        ).first():
            raise OSError(f"the archive does not hold the rows of {mismatch.file}")
        self.retired.append(expected)
        file_count = expected.count()
        log.info(
            "archived %d files; %s lists those that may be expired",
            file_count,
            self.retired.path,
        )
        return file_count

    def contents(self) -> DataFrame:
        """Summarize counts and time coverage by date, pair and storage tier."""
        return (
            self.read()
            .groupBy("dt", upper("symbol").alias("symbol"), "tier")
            .agg(
                count("*").alias("row_count"),
                size(collect_set("flush_hour")).alias("hour_count"),
                count_distinct("trade_id").alias("trade_count"),
                F.min("trade_time_ms").alias("first_time_ms"),
                F.max("trade_time_ms").alias("last_time_ms"),
            )
        )


def _compute_file_checksums(df: DataFrame) -> DataFrame:
    checksum = exact_sum(xxhash64(*LANDED_TRADES)).alias("checksum")
    return df.groupBy("dt", "file").agg(count("*").alias("row_count"), checksum)
