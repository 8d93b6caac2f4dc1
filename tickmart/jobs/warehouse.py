"""Storage layout of the warehouse tables.

    ROOT/landing      parsed feeds, partitioned by date (ticks: by pair, date and hour)
    ROOT/raw          the three append-only raw tables, catalog schema NAME_raw
    ROOT/marts        the star schema, catalog schema NAME_marts
    ROOT/archive      older landed ticks, partitioned by date
    ROOT/live         tables maintained by streaming jobs
    ROOT/quarantine   quarantined rows, partitioned by run
    ROOT/state        job state persisted between runs, and the run log

The catalog schemas NAME_staging and NAME_intermediate hold views over the raw tables.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickmart.dates import calendar_through
from tickmart.functions.keys import pair_folder
from tickmart.functions.times import epoch_date, epoch_hour, parse_date
from tickmart.jobs.mart import Mart
from tickmart.models.lineage import LAYER_BY_MODEL, LAYERS, Models
from tickmart.models.marts import DIM_COIN, DIM_DATE, DIM_SENTIMENT, FACT_TRADES
from tickmart.session import get_checkpoint_dir, unique_name
from tickmart.sources.inputs import create_literal_df
from tickmart.sources.parquet_table import ParquetTable
from tickmart.sources.raw_ticks import RawTicks
from tickmart.sources.schemas import RAW_MARKETS, RAW_SENTIMENT, RAW_TRADES, Schema
from tickmart.sources.small_folders import SmallPartitionTable

log = logging.getLogger(__name__)

_MART_SCHEMAS = dict(
    zip(LAYERS["marts"], (DIM_COIN, DIM_DATE, DIM_SENTIMENT, FACT_TRADES))
)
_RUN_LOG_SCHEMA = {
    "job": "string",
    "finished_at": "timestamp",
    "status": "string",
    "failures": "string",
    "run": "string",
}


@dataclass(frozen=True)
class Outcome:
    """A job's report DataFrame and any non-fatal failures."""

    report: DataFrame
    failures: Sequence[str] = ()


@dataclass(eq=False)
class Warehouse:
    """The tables under ``root``, a path on any Hadoop-compatible storage."""

    spark: SparkSession
    root: str
    name: str = "tickmart"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory, for a trial run."""
        name = unique_name("trial")
        return cls(spark, f"{get_checkpoint_dir(spark)}/{name}", name)

    def table(self, path: str, schema: Schema, **options: object) -> ParquetTable:
        """Return the table at ``path`` under the root, passing ``options`` to ``ParquetTable``."""
        return ParquetTable(self.spark, f"{self.root}/{path}", schema, **options)

    def dated_table(self, path: str, schema: Schema, date_col: str) -> ParquetTable:
        """Return a table partitioned by ``dt``, parsed from the string column ``date_col``."""
        options = {"partition_by": ["dt"], "derived": {"dt": parse_date(date_col)}}
        return self.table(path, {**schema, "dt": "date"}, **options)

    def hourly_buckets(self, path: str, schema: Schema) -> ParquetTable:
        """Return a tick table partitioned by pair and by the UTC date and hour of the trade."""
        partition_exprs = {
            "pair": pair_folder("symbol"),
            "dt": epoch_date("trade_time_ms"),
            "hour": epoch_hour("trade_time_ms"),
        }
        schema = {**schema, "pair": "string", "dt": "date", "hour": "int"}
        return SmallPartitionTable(
            self.spark,
            f"{self.root}/{path}",
            schema,
            list(partition_exprs),
            partition_exprs,
        )

    @cached_property
    def landing(self) -> dict[str, ParquetTable]:
        """The landing zone of each source."""
        return {
            "trades": self.hourly_buckets(
                "landing/trades", RAW_TRADES | {"message_id": "bigint"}
            ),
            "markets": self.dated_table(
                "landing/markets", RAW_MARKETS, "ingested_date"
            ),
            "sentiment": self.dated_table(
                "landing/sentiment", RAW_SENTIMENT, "score_date"
            ),
        }

    @cached_property
    def raw(self) -> dict[str, ParquetTable]:
        """The raw table of each source. The two large ones are partitioned by date."""
        return {
            "trades": RawTicks(self.spark, f"{self.root}/raw/trades"),
            "markets": self.dated_table("raw/markets", RAW_MARKETS, "ingested_date"),
            "sentiment": self.table("raw/sentiment", RAW_SENTIMENT),
        }

    def mart(self, name: str) -> Mart:
        """Return the ``Mart`` that manages releases of the named star schema table."""
        partition_cols = ["market_date"] if name == "fact_trades" else []
        layout = self.table(
            f"marts/{name}", _MART_SCHEMAS[name], partition_by=partition_cols
        )
        return Mart(layout, self.schema_name("marts"), name)

    @property
    def marts(self) -> dict[str, ParquetTable]:
        """The currently published releases of the four star schema tables."""
        return {name: self.mart(name).published() for name in _MART_SCHEMAS}

    @cached_property
    def runs(self) -> ParquetTable:
        """The run log, partitioned by run so that jobs can write to it concurrently."""
        return self.table("state/runs", _RUN_LOG_SCHEMA, partition_by=["run"])

    def schema_name(self, layer: str) -> str:
        """Return the catalog schema name for ``raw`` or a model layer."""
        return f"{self.name}_{layer}"

    def model_name(self, model: str) -> str:
        """Return the schema-qualified name of a published model."""
        return f"{self.schema_name(LAYER_BY_MODEL[model])}.{model}"

    def ensure_raw_tables(self, *sources: str) -> None:
        """Create the raw schema and tables if missing, and refresh their catalog metadata."""
        for source in sources or self.raw:
            self.raw[source].register(self.schema_name("raw"), source)

    @contextmanager
    def loading(self, source: str, df: DataFrame) -> Iterator[ParquetTable]:
        """Yield the raw table for a load, registering only ``df``'s partitions in the catalog."""
        raw_table = self.raw[source]
        schema = self.schema_name("raw")
        raw_table.register(schema, source, df.withColumns(dict(raw_table.derived)))
        yield raw_table
        self.spark.catalog.refreshTable(f"{schema}.{source}")

    def rebuild_mart(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a new release of one mart, and read it back from the catalog."""
        self.mart(name).write_aside(df)
        self.mart(name).publish()
        return self.spark.table(self.model_name(name))

    def models(self, pair_coins: DataFrame, today: date | None = None) -> Models:
        """Return lazily evaluated models over the raw tables' current files."""
        trades, markets, sentiment = (table.read() for table in self.raw.values())
        return Models(trades, markets, sentiment, pair_coins, calendar_through(today))

    def set_aside(
        self, category: str, df: DataFrame, run: str | None = None
    ) -> DataFrame:
        """Quarantine rows and read them back. Reusing a ``run`` overwrites its partition."""
        run = run or _new_run_name()
        partition = create_literal_df(self.spark, {"run": "string"}, [[run]])
        schema = dict(df.dtypes + partition.dtypes)
        table = self.table(f"quarantine/{category}", schema, partition_by=["run"])
        table.overwrite_folders(df.withColumn("run", lit(run)))
        return table.read_folders(partition).drop("run")

    def finish_run(
        self, job: str, report: DataFrame, failures: Sequence[str]
    ) -> Outcome:
        """Record a finished job in the run log, marking it failed if it has any ``failures``."""
        for failure in failures:
            log.warning("%s: %s", job, failure)
        status = "failed" if failures else "succeeded"
        row = (job, datetime.now(UTC), status, "; ".join(failures), _new_run_name())
        self.runs.overwrite_folders(
            create_literal_df(self.spark, _RUN_LOG_SCHEMA, [row])
        )
        return Outcome(report, failures)


def _new_run_name() -> str:
    return unique_name(f"at_{datetime.now(UTC):%Y%m%dT%H%M%S}")
