"""Tests that tables rewrite only affected partitions and recover from crashes during commit."""

import shutil
from pathlib import Path

import pytest

from tests.support import assert_same_rows, list_data_files
from tickmart.sources.inputs import create_literal_df
from tickmart.sources.parquet_table import ParquetTable

SCHEMA = {"key": "string", "value": "int", "part": "int"}
INITIAL_ROWS = [("a", 1, 1), ("b", 2, 1), ("c", 3, 2), ("d", 4, None)]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "it's a table"), SCHEMA, ["part"], required="key"
    )
    assert table.read().collect() == []
    table.append(create_literal_df(spark, SCHEMA, INITIAL_ROWS))
    return table


@pytest.mark.parametrize("most_named_folders", [1, 100])
def test_upsert_rewrites_only_affected_partitions(spark, table, most_named_folders):
    table.most_named_folders = most_named_folders
    unaffected_files = list_data_files(f"{table.path}/part=2")
    table.upsert(
        create_literal_df(spark, SCHEMA, [("a", 9, 1), ("e", 5, 3), ("d", 0, None)]),
        ["key"],
    )
    assert_same_rows(
        table.read(), [("a", 9, 1), *INITIAL_ROWS[1:3], ("d", 0, None), ("e", 5, 3)]
    )
    assert list_data_files(f"{table.path}/part=2") == unaffected_files
    assert list_data_files(f"{table.path}.staged") == set()


def test_replace_can_empty_a_partition(spark, table):
    scope = create_literal_df(
        spark, {"key": "string", "part": "int"}, [("a", 1), ("c", 2)]
    )
    table.replace(scope, create_literal_df(spark, SCHEMA))
    assert_same_rows(table.read(), [INITIAL_ROWS[1], INITIAL_ROWS[3]])


def test_partition_lost_during_overwrite_is_restored(spark, table, monkeypatch):
    original_write = table._write

    def delete_partition_then_crash(df, _):
        """Simulate a Spark commit that deletes a partition and crashes before replacing it."""
        original_write(df, "append", folder=f"{table.path}/.spark-staging-1")
        shutil.rmtree(Path(table.path, "part=1"))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "_write", delete_partition_then_crash)
        table.upsert(create_literal_df(spark, SCHEMA, [("a", 9, 1)]), ["key"])
    table.upsert(create_literal_df(spark, SCHEMA, [("a", 10, 1)]), ["key"])
    table.recover()
    assert_same_rows(table.read(), [("a", 10, 1), *INITIAL_ROWS[1:]])


def test_recovery_completes_partial_append_exactly_once(spark, table, monkeypatch):
    new_rows = [("a", 1, 1), ("x", 1, 5), ("x", 1, 5), ("y", 2, 6), ("y", 2, 6)]

    def move_one_partition_then_crash(staging_path):
        next(Path(staging_path).glob("*/part=5")).rename(Path(table.path, "part=5"))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "_move_in", move_one_partition_then_crash)
        table.append_whole(create_literal_df(spark, SCHEMA, new_rows))
    table.recover()
    table.recover()
    assert_same_rows(table.read(), INITIAL_ROWS + new_rows)


def test_append_ignores_uncommitted_files_from_crashed_writer(spark, table):
    orphaned_task_dir = Path(
        table.path, "_temporary", "0", "task_20240101000000_0001_m_000000"
    )
    shutil.copytree(Path(table.path, "part=2"), orphaned_task_dir / "part=7")
    table.append(create_literal_df(spark, SCHEMA, [("e", 5, 3)]))
    assert_same_rows(table.read(), [*INITIAL_ROWS, ("e", 5, 3)])


def test_register_discovers_new_partitions(spark, table):
    table.register("table_test", "numbers")
    table.append(create_literal_df(spark, SCHEMA, [("e", 5, 3)]))
    table.register("table_test", "numbers")
    assert_same_rows(spark.table("table_test.numbers"), [*INITIAL_ROWS, ("e", 5, 3)])


def test_register_adds_only_affected_partitions(spark, table):
    table.register("table_test", "announced")
    df = create_literal_df(spark, SCHEMA, [("e", 5, 3), ("f", 6, 4)])
    table.register("table_test", "announced", df.where("part = 3"))
    table.append(df)
    assert_same_rows(spark.table("table_test.announced"), [*INITIAL_ROWS, ("e", 5, 3)])
