"""Persisted build state that lets the marts be refreshed incrementally instead of rebuilt."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tickmart.functions.numbers import exact_sum
from tickmart.functions.times import parse_date
from tickmart.jobs.warehouse import Warehouse
from tickmart.models.lineage import Models
from tickmart.models.metrics import COIN_DAYS
from tickmart.sources.inputs import create_literal_df

_RAW_FINGERPRINT_SCHEMA = {
    "source": "string",
    "dt": "date",
    "content": "bigint",
    "in_calendar": "boolean",
    "pair_mapping": "string",
}


class BuildState:
    """Incremental refresh state, stored in two tables under ``ROOT/state``.

    Attributes:
        coin_days: Blended metrics for every day, so ticks are only reread for changed days.
        built_from: The ``fingerprint_raw_partitions`` output that the marts reflect. It is written
            last so that rerunning an interrupted run detects the same changes.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.coin_days = warehouse.table(
            "state/coin_days", COIN_DAYS, partition_by=["market_date"]
        )
        self.built_from = warehouse.table("state/built_from", _RAW_FINGERPRINT_SCHEMA)

    def forget(self) -> None:
        """Invalidate the build state, forcing the next refresh to run a full build."""
        self.built_from.overwrite(
            create_literal_df(self.built_from.spark, _RAW_FINGERPRINT_SCHEMA)
        )

    def record(self, models: Models) -> None:
        """Save the state after a full build from the warehouse's own raw tables."""
        self.coin_days.overwrite(models.coin_days)
        self.built_from.overwrite(fingerprint_raw_partitions(models))


def fingerprint_raw_partitions(models: Models) -> DataFrame:
    """Return one fingerprint per source and day, to detect days whose facts may have changed.

    Files are immutable and every write uses new file names, so the names in a daily partition are
    enough to detect changes without scanning ticks or snapshots. The small sentiment table uses
    row counts instead.
    """
    score_counts = (
        models.raw_sentiment.groupBy(parse_date("score_date")).count().dropna()
    )
    fingerprints_by_source = {
        "trades": _checksum_file_names_by_day(models.raw_trades),
        "markets": _checksum_file_names_by_day(models.raw_markets),
        "sentiment": dict(score_counts.collect()),
    }
    mapping_checksum = str(
        models.pair_coins.agg(exact_sum(xxhash64("symbol", "coin_id"))).first()[0]
    )
    rows = [
        (
            source,
            day,
            fingerprint,
            models.calendar.first <= day <= models.calendar.last,
            mapping_checksum,
        )
        for source, fingerprints in fingerprints_by_source.items()
        for day, fingerprint in fingerprints.items()
    ]
    return create_literal_df(models.spark, _RAW_FINGERPRINT_SCHEMA, rows)


def _checksum_file_names_by_day(df: DataFrame) -> Counter[date]:
    checksums: Counter[date] = Counter()
    for path in df.inputFiles():
        if match := re.search(r"/dt=(\d{4}-\d\d-\d\d)/([^/]+)$", path):
            checksums[date.fromisoformat(match[1])] += zlib.crc32(match[2].encode())
    return checksums
