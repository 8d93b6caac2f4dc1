"""Append-only tick journal, used to recompute the aggregates affected by a micro-batch."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, regexp_extract

from tickmart.functions.keys import id_block, pair_folder
from tickmart.functions.times import epoch_hour
from tickmart.jobs.warehouse import Warehouse
from tickmart.operators.selection import semi_join
from tickmart.session import checkpoint
from tickmart.sources.parquet_table import ParquetTable
from tickmart.sources.schemas import Schema


@dataclass(eq=False)
class TickJournal:
    """Stores every version of every tick, in partitions that a flush can read directly by path.

    A replayed batch is appended again. Readers deduplicate to one version per tick, so
    at-least-once appends are sufficient. A partition that exceeds ``most_flushes`` writes is
    compacted, which also removes the duplicates.
    """

    table: ParquetTable
    most_flushes: int = 10

    @classmethod
    def by_hour(
        cls, warehouse: Warehouse, job_name: str, schema: Schema
    ) -> TickJournal:
        """Create a journal partitioned by date and hour, for lookups by trade time."""
        table = warehouse.table(
            f"state/{job_name}/journal",
            {**schema, "hour": "int"},
            partition_by=["trade_date", "hour"],
            derived={"hour": epoch_hour("trade_time_ms")},
            sort_by=["symbol", "trade_time_ms"],
        )
        return cls(table)

    @classmethod
    def by_id(cls, warehouse: Warehouse, job_name: str, schema: Schema) -> TickJournal:
        """Create a journal partitioned by pair and id block, for lookups across trade times."""
        partition_exprs = {
            "pair": pair_folder("symbol"),
            "id_block": id_block("trade_id"),
        }
        table = warehouse.table(
            f"state/{job_name}/journal_by_id",
            {**schema, "pair": "string", "id_block": "bigint"},
            partition_by=list(partition_exprs),
            derived=partition_exprs,
            sort_by=["trade_id"],
        )
        return cls(table)

    def record(self, ticks: DataFrame, *keys: str) -> DataFrame:
        """Append the ticks and return all journal rows that match them on symbol and ``keys``.

        A range filter on the last key is pushed down so that the scan can skip row groups.
        """
        ticks = ticks.withColumns(dict(self.table.derived))
        self.table.recover()
        self.table.append(ticks)
        partition_rows = self.table.read_folders(ticks)
        if self._compact_crowded(partition_rows):
            partition_rows = self.table.read_folders(ticks)
        key_range = ticks.agg(F.min(keys[-1]), F.max(keys[-1])).first()
        candidates = partition_rows.where(col(keys[-1]).between(*key_range))
        return semi_join(candidates, ticks.select("symbol", *keys))

    def _compact_crowded(self, df: DataFrame) -> bool:
        file_counts = Counter(path.rpartition("/")[0] for path in df.inputFiles())
        if max(file_counts.values(), default=0) <= self.most_flushes:
            return False
        # A large write produces many files, all with the same write id in their names.
        write_id = regexp_extract(
            "_metadata.file_name", r"^part-\d+-([0-9a-f-]{36})", 1
        )
        write_counts = df.groupBy(*self.table.partition_by).agg(
            count_distinct(write_id).alias("writes")
        )
        partitions_to_compact = checkpoint(
            write_counts.where(col("writes") > self.most_flushes)
        )
        if partitions_to_compact.isEmpty():
            return False
        self.table.compact(partitions_to_compact, drop_repeats=True)
        return True
