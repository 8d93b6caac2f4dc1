"""Adapters for ticks captured by external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, shiftleft, unix_millis

from tickmart.functions.times import from_epoch_ms
from tickmart.sources.files import HadoopFileSystem
from tickmart.sources.inputs import create_literal_df
from tickmart.sources.schemas import LANDED_TRADES, RAW_TRADES, to_ddl

_OFFSET_BITS = 48


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert batch or streaming records from Spark's Kafka source to ``trade_messages`` rows."""
    partition_prefix = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_prefix + col("offset")).alias("message_id"),
        from_epoch_ms(unix_millis("timestamp")).alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def read_landed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Read a collector's ``symbol=PAIR/dt=DATE/trades_HOUR.parquet`` files as ``landed_trades``.

    Returns an empty DataFrame if ``root`` is missing. Filters on pair and date prune partitions.
    """
    if not HadoopFileSystem(spark, root).exists(root):
        return create_literal_df(spark, LANDED_TRADES)
    trades = spark.read.schema(to_ddl(RAW_TRADES | {"dt": "date"})).parquet(root)
    hour = regexp_extract("_metadata.file_name", r"^trades_(\d+)\.parquet$", 1)
    return trades.withColumn("flush_hour", hour.try_cast("int")).select(*LANDED_TRADES)
