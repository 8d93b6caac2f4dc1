"""Batch and streaming readers for the input tables in a data directory.

Each table is stored as ``NAME.parquet``, which may be a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickmart.sources.files import HadoopFileSystem
from tickmart.sources.schemas import INPUT_TABLES, PAIR_COINS, Schema, to_ddl

# Tracked pairs and their coin IDs, used when no mapping table is provided.
DEFAULT_PAIR_COINS = {"BTCUSDT": "bitcoin", "ETHUSDT": "ethereum", "SOLUSDT": "solana"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def read_responses(
    spark: SparkSession, folder: str, *sources: str
) -> dict[str, DataFrame]:
    """Read the captured responses of the given daily feeds (both by default), keyed by source."""
    tables = {"markets": "market_responses", "sentiment": "sentiment_responses"}
    return {
        source: read_table(spark, folder, tables[source])
        for source in sources or tables
    }


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files.

    ``files_per_batch`` spreads a backlog over several micro-batches.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def read_pair_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pair-to-coin mapping from ``folder``, falling back to the default if absent."""
    if HadoopFileSystem(spark, folder).exists(f"{folder}/pair_coins.parquet"):
        return read_table(spark, folder, "pair_coins")
    return create_literal_df(spark, PAIR_COINS, DEFAULT_PAIR_COINS.items())


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame of literal rows whose exact size is known to the optimizer."""
    columns = list(zip(*rows))
    if not columns:
        null_exprs = [
            f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in schema.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)
    return spark.createDataFrame(pa.table(dict(zip(schema, columns))), to_ddl(schema))
