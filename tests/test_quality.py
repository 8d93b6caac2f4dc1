"""Tests that data quality checks detect violations and estimates stay within error bounds."""

import pytest

from tests.support import assert_same_rows, connect_duckdb
from tickmart.plans import quality, ticks
from tickmart.plans.catalog import get_reference_sql
from tickmart.quality import checks
from tickmart.sources.inputs import create_literal_df


def test_each_check_type_detects_violations(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, "b", "y"),
        (None, "?", "y"),
        (None, "?", None),
    ]
    models = {
        "child": create_literal_df(
            spark, {"id": "bigint", "label": "string", "link": "string"}, rows
        ),
        "parent": create_literal_df(spark, {"key": "string"}, [["x"], [None]]),
    }
    suite = [
        checks.check_not_null("child", "id"),
        checks.check_not_null("child", "label"),
        checks.check_unique("child", "id"),
        checks.check_unique("child", "id", "label"),
        checks.check_accepted_values("child", "label", ["a", "b"]),
        checks.check_relationships("child", "link", "parent", "key"),
    ]
    expected_report = [
        ("id", "not_null", 2, False),
        ("label", "not_null", 0, True),
        ("id", "unique", 1, False),
        ("id, label", "unique", 1, False),
        ("label", "accepted_values", 1, False),
        ("link", "relationships", 3, False),
    ]
    expected_failures = [
        (None, 2),
        ("1", 3),
        ('{"id":1,"label":"b"}', 2),
        ("?", 2),
        ("y", 3),
    ]
    assert_same_rows(
        checks.quality_report(models, suite).drop("model"), expected_report
    )
    assert_same_rows(
        checks.quality_failures(models, suite).select("value", "row_count"),
        expected_failures,
    )


def test_unique_check_distinguishes_ids_beyond_double_precision(spark):
    ids = [[2**62], [2**62 + 1], [2**62 + 1], [None]]
    models = {"ticks": create_literal_df(spark, {"id": "bigint"}, ids)}
    failures = checks.quality_failures(models, [checks.check_unique("ticks", "id")])
    assert_same_rows(failures.select("value", "row_count"), [(str(2**62 + 1), 2)])


def test_approx_distinct_trades_are_within_five_percent(spark, folder):
    exact_counts = sorted(
        connect_duckdb(folder)
        .sql(get_reference_sql("exact_distinct_trades"))
        .fetchall()
    )
    estimates = sorted(quality.approx_distinct_trades(spark, folder).collect())
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    expected = pytest.approx([row[3] for row in exact_counts], rel=0.05, abs=2)
    assert [row.distinct_trades for row in estimates] == expected


def assert_quantiles(values, estimates):
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert sum(value <= estimate for value in values) >= (quantile - 0.002) * len(
            values
        )
        assert sum(value < estimate for value in values) <= (quantile + 0.002) * len(
            values
        )


@pytest.mark.parametrize("folder", ["medium_folder", "odd_folder"], indirect=True)
def test_trade_size_quantiles_are_within_rank_error(spark, folder):
    trades = connect_duckdb(folder).sql(get_reference_sql("stage_trades"))
    valid_trades = trades.filter("symbol IS NOT NULL AND quote_qty IS NOT NULL")
    sizes_by_symbol = dict(valid_trades.aggregate("symbol, list(quote_qty)").fetchall())
    rows = ticks.approx_trade_size_quantiles(spark, folder).collect()
    assert {row.symbol: row.trade_count for row in rows} == {
        k: len(v) for k, v in sizes_by_symbol.items()
    }
    for row in rows:
        assert_quantiles(
            sizes_by_symbol[row.symbol],
            {0.5: row.p50_usd, 0.9: row.p90_usd, 0.99: row.p99_usd},
        )


def test_ingest_latency_quantiles_are_within_rank_error(spark, folder):
    received_ticks = connect_duckdb(folder).sql(get_reference_sql("received_ticks"))
    daily_agg_expr = (
        "received_at::DATE, list(epoch_us(received_at) // 1000 - trade_time_ms)"
    )
    latencies_by_day = dict(received_ticks.aggregate(daily_agg_expr).fetchall())
    rows = quality.approx_ingest_lag(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(day, len(v), max(v)) for day, v in latencies_by_day.items()],
    )
    for row in rows:
        assert_quantiles(
            latencies_by_day[row[0]],
            {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms},
        )
