"""Direct task I/O on hourly partitions gives the same results as Spark's native reader and writer."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tests.rows import (
    make_input_df,
    to_epoch_ms,
    make_tick,
    make_trade_message,
    write_table,
)
from tests.support import assert_same_rows, list_data_files
from tickmart.jobs import rebuild, ticks
from tickmart.sources import small_folders
from tickmart.sources.inputs import create_literal_df, stream_table
from tickmart.sources.parquet_table import ParquetTable
from tickmart.sources.small_folders import SmallPartitionTable

SCHEMA = {
    "key": "string",
    "value": "double",
    "pair": "string",
    "dt": "date",
    "hour": "int",
}
PARTITION_COLUMNS = ["pair", "dt", "hour"]
DAY = date(2024, 3, 10)
INITIAL_ROWS = [
    ("a", 1.0, "BTC", DAY, 2),
    ("a", 1.0, "BTC", DAY, 2),
    ("é", float("nan"), "BTC", DAY, None),
    (None, None, None, date(9999, 12, 31), 23),
    ("", float("-inf"), "007", None, 0),
]


@pytest.fixture
def table(spark, tmp_path):
    return SmallPartitionTable(
        spark, str(tmp_path / "it's a table"), SCHEMA, PARTITION_COLUMNS
    )


@pytest.fixture
def committed(monkeypatch):
    """Record the row count of each hourly landing write that uses Spark's commit protocol."""
    row_counts = []
    original_write = ParquetTable._write

    def write_spy(table, df, *args, **kwargs):
        if "hour" in table.partition_by:
            row_counts.append(df.count())
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(ParquetTable, "_write", write_spy)
    return row_counts


@pytest.mark.parametrize("mounted", [True, False])
def test_task_io_and_native_spark_io_are_interoperable(
    spark, table, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(table, "_mounted", lambda _: None)
    native_table = ParquetTable(spark, table.path, SCHEMA, PARTITION_COLUMNS)
    assert table.read().collect() == []
    for writer, rows in [
        (table, []),
        (table, INITIAL_ROWS),
        (native_table, INITIAL_ROWS),
        (table, INITIAL_ROWS),
    ]:
        writer.append(create_literal_df(spark, SCHEMA, rows))
    assert table.read().dtypes == native_table.read().dtypes
    assert_same_rows(table.read(), INITIAL_ROWS * 3)
    assert_same_rows(native_table.read(), INITIAL_ROWS * 3)
    dates_df = create_literal_df(
        spark, {"dt": "date"}, [[DAY], [DAY], [None], [date(2000, 1, 1)]]
    )
    assert_same_rows(
        table.read_folders(dates_df), [*INITIAL_ROWS[:3], INITIAL_ROWS[4]] * 3
    )
    assert list_data_files(f"{table.path}.staged") == set()


def test_writes_one_file_per_partition_despite_skew(spark, table, many_partitions):
    pair_expr = "IF(id < 25000, 'HOT', string(id % 301)) AS pair"
    columns = [
        "string(id) AS key",
        "double(id) AS value",
        pair_expr,
        f"DATE '{DAY}' AS dt",
    ]
    df = spark.range(26_000).selectExpr(*columns, "int(id % 2) AS hour")
    table.append(df)
    assert len(list_data_files(table.path)) == 2 * 302
    assert_same_rows(table.read(), df)


def test_task_retries_are_idempotent(spark, table, tmp_path):
    table.append(create_literal_df(spark, SCHEMA, INITIAL_ROWS))
    partition_dirs = [f"pair=BTC/dt={DAY}/hour={hour}" for hour in (2, 3)]
    batch = pa.record_batch(
        {"folder": partition_dirs, "key": ["b", "c"], "value": [2.0, 3.0]}
    )
    for _ in range(2):
        (report,) = small_folders._write_partitions(str(tmp_path / "staged"), [batch])
    for _ in range(2):
        small_folders._publish(table.path, Row(**report.to_pylist()[0]))
    new_rows = [("b", 2.0, "BTC", DAY, 2), ("c", 3.0, "BTC", DAY, 3)]
    assert_same_rows(table.read(), INITIAL_ROWS + new_rows)


def test_reads_collector_file_with_declared_schema(table):
    partition_dir = Path(table.path, f"pair=BTC/dt={DAY}/hour=07")
    partition_dir.mkdir(parents=True)
    columns = {"extra": [1], "Value": pa.array([2.5], pa.float32())}
    pq.write_table(pa.table(columns), partition_dir / "trades.parquet")
    (partition_dir / "empty.parquet").touch()
    assert_same_rows(table.read(), [(None, 2.5, "BTC", DAY, 7)])


def test_rebuild_uses_task_io_for_hourly_partitions(
    spark, warehouse, tmp_path, committed
):
    rows = [make_trade_message(hour, hour, hour * 3_600_000, 5.0) for hour in range(30)]
    write_table(tmp_path / "trade_messages.parquet", "trade_messages", rows)
    messages_df = stream_table(spark, str(tmp_path), "trade_messages")
    responses = {"sentiment": make_input_df(spark, "sentiment_responses", [])}
    rebuild.feeds_to_fact(
        warehouse, messages_df, responses, make_input_df(spark, "pair_coins", []), DAY
    )
    landing_table = warehouse.landing["trades"]
    assert (
        len(list_data_files(landing_table.path))
        == warehouse.raw["trades"].read().count()
        == 30
    )
    assert committed == [] and landing_table.read().inputFiles() == []


def test_rebucketing_uses_spark_commit_only_for_overwritten_partitions(
    spark, warehouse, committed
):
    rows = [
        make_tick(pair, 1, to_epoch_ms("2024-03-10"), 5.0)
        for pair in ("BTCUSDT", "ETHUSDT", "SOLUSDT")
    ]
    ticks.rebucket_landing(warehouse, make_input_df(spark, "landed_trades", rows[:1]))
    partitions_df = ticks.rebucket_landing(
        warehouse, make_input_df(spark, "landed_trades", rows)
    )
    assert_same_rows(
        partitions_df.select("symbol", "row_count"),
        [(row["symbol"], 1) for row in rows],
    )
    assert committed == [1]
