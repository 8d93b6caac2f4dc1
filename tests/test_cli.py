"""End-to-end CLI tests, from data loading to chart output."""

import re
from datetime import date

import pytest

from tests.rows import to_epoch_ms, make_snapshot, make_trade_message, write_table
from tests.support import assert_same_rows, connect_duckdb
from tickmart.cli import main
from tickmart.plans.catalog import get_reference_sql


@pytest.fixture
def run(spark, warehouse, tmp_path):
    tables = {
        "raw_markets": [
            make_snapshot("bitcoin", "2024-01-05", 100.0, symbol="btc"),
            make_snapshot("solana", "2024-01-05", 9.0),
        ],
        "trade_messages": [
            make_trade_message(day, day, to_epoch_ms(f"2024-01-0{day}"), 101.0)
            for day in (5, 6)
        ],
    }
    for name, rows in tables.items():
        write_table(tmp_path / "data" / f"{name}.parquet", name, rows)
    base_args = [
        "--data",
        f"{tmp_path}/data",
        "--warehouse",
        warehouse.root,
        "--name",
        warehouse.name,
    ]
    return lambda command: main([*base_args, *command.split()], spark)


def test_tick_to_chart_pipeline_uses_default_pairs(spark, warehouse, tmp_path, run):
    commands = [
        "import-raw markets",
        "stream trade_landing --once",
        "load-new-trades --pairs ETHUSDT",
        "load-new-trades --dates 2024-01-04..2024-01-05 --pairs btcusdt",
        "refresh --today 2024-01-31",
        f"--output {tmp_path}/chart chart price_over_time",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert warehouse.raw["trades"].read().count() == 1
    day = date(2024, 1, 5)
    chart = spark.read.parquet(f"{tmp_path}/chart")
    assert_same_rows(chart, [(day, "BTC", 101.0), (day, "SOL", 9.0)])


@pytest.mark.parametrize(
    ("command", "status", "expected"),
    [
        (
            "land sentiment --dates 2024-01-01",
            0,
            "SELECT 1 AS rows_landed, 'landed' AS status",
        ),
        (
            "daily --dates 2024-01-01..2024-01-03",
            1,
            "SELECT source, run_date, rows_landed FROM {daily_ingest_run}"
            " WHERE run_date BETWEEN '2024-01-01' AND '2024-01-03'"
            " UNION SELECT unnest(['markets', 'sentiment']), DATE '2024-01-03', 0",
        ),
        ("quarantine-responses", 0, "FROM {failed_responses}"),
        (
            "backfill-sentiment",
            0,
            "SELECT DISTINCT score_date::DATE AS score_date FROM {normalize_sentiment}",
        ),
        (
            "load-trade-days --external --pairs btcusdt,ETHUSDT --dates 2024-01-04",
            0,
            "SELECT symbol, landed_rows AS rows_loaded FROM {load_trade_days}"
            " WHERE dt = '2024-01-04' AND symbol IN ('BTCUSDT', 'ETHUSDT')",
        ),
        (
            "load-ticks --external --dates 2024-01-04",
            0,
            "SELECT symbol, landed_rows FROM {tick_load_run} WHERE run_date = '2024-01-04'",
        ),
        (
            "merge-ticks --start --external",
            0,
            "SELECT * REPLACE ('inserted' AS outcome) FROM {merge_keep_last}"
            " WHERE outcome != 'kept'",
        ),
        ("compact 2024-01-04", 0, "SELECT 0 AS row_count LIMIT 0"),
        ("repair-gaps", 0, "SELECT 0 AS recovered_count LIMIT 0"),
        ("archive --age-days 30", 0, "SELECT 0 AS row_count LIMIT 0"),
        ("rebucket", 0, "FROM {rebucket_landing}"),
        (
            "build --layer staging --layer intermediate",
            0,
            "SELECT model, layer, 0 AS row_count FROM {build_marts} WHERE kind = 'view'",
        ),
        ("check", 0, "SELECT model, column_name, true AS passed FROM {quality_report}"),
        ("query top_coins", 0, "FROM {top_coins}"),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_exit_status_and_report(
    spark, warehouse, odd_folder, tmp_path, command, status, expected
):
    base_args = [
        "--data",
        odd_folder,
        "--warehouse",
        warehouse.root,
        "--name",
        warehouse.name,
    ]
    assert (
        main([*base_args, "--output", f"{tmp_path}/out", *command.split()], spark)
        == status
    )
    rows = connect_duckdb(odd_folder).sql(
        re.sub(r"{(\w+)}", lambda m: f"({get_reference_sql(m[1])})", expected)
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select(rows.columns), rows.fetchall()
    )


def test_job_requires_warehouse_argument():
    with pytest.raises(SystemExit):
        main(["build"])


def test_exits_with_status_one_when_requested_date_has_no_rows(run):
    assert run("load sentiment --dates 2024-01-05") == 1


def test_rejects_reversed_date_range(run):
    with pytest.raises(SystemExit):
        run("daily --dates 2024-01-05..2024-01-01")
