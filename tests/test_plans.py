"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from tests.support import get_physical_plan
from tickmart.plans import feeds, models, ticks
from tickmart.sources.inputs import read_table
from tickmart.streaming.job import parse_priced_ticks


def get_plan_operators(df):
    """Return the physical plan's operator names, from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_daily_bars_use_one_shuffle_no_window_and_column_pruning(spark, tiny_folder):
    bars = models.daily_ohlcv(spark, tiny_folder)
    assert get_plan_operators(bars).count("Exchange") == 1
    assert "Window" not in get_plan_operators(bars)
    assert re.search(
        r"PushedFilters: .*GreaterThan\(price,0.0\)", get_physical_plan(bars)
    )
    assert "ingested_at" not in get_physical_plan(bars)


@pytest.mark.parametrize("query", [ticks.dedup_trades, models.stage_markets])
def test_duplicates_are_dropped_before_shuffle(spark, tiny_folder, query):
    operators = get_plan_operators(query(spark, tiny_folder))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize("query", [ticks.trailing_vwap, ticks.largest_trades])
def test_all_branches_reuse_one_tick_scan(spark, tiny_folder, query):
    result = query(spark, tiny_folder)
    result.collect()
    final_plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_fact_scans_ticks_once(spark, tiny_folder):
    assert (
        get_physical_plan(models.star_join(spark, tiny_folder)).count(
            "raw_trades.parquet"
        )
        == 1
    )


def test_chart_query_pushes_symbol_filter_down_to_tick_scan(spark, tiny_folder):
    plan = get_physical_plan(models.price_vs_rolling_avg(spark, tiny_folder))
    assert re.search(r"PushedFilters: .*StringStartsWith\(symbol,B\)", plan)


def test_market_cap_share_skips_older_snapshots_and_tick_scan(spark, tiny_folder):
    plan = get_physical_plan(models.market_cap_share(spark, tiny_folder))
    assert "GreaterThanOrEqual(ingested_date," in plan
    assert "raw_trades" not in plan


def test_filters_do_not_duplicate_json_parsing(spark, tiny_folder):
    filtered_df = parse_priced_ticks(
        read_table(spark, tiny_folder, "trade_messages")
    ).where("symbol = 'X'")
    for df in (filtered_df, feeds.normalize_markets(spark, tiny_folder)):
        assert get_physical_plan(df).count("from_json(StructField(document") == 1
