"""Views persist and match their models, and marts stay readable during a rebuild."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import expr

from tests.rows import make_input_df, to_epoch_ms, score, make_snapshot, make_tick
from tests.support import assert_same_rows, list_data_files, get_physical_plan
from tickmart.jobs.build import materialize_models
from tickmart.jobs.release import find_changed_keys, republish_marts
from tickmart.models.views import VIEWS
from tickmart.sources.inputs import create_literal_df, read_table

TODAY = date(2024, 1, 10)


def test_views_match_models_in_new_session(spark, warehouse, odd_folder):
    for source, raw_table in warehouse.raw.items():
        raw_table.append(read_table(spark, odd_folder, f"raw_{source}"))
    models = warehouse.models(read_table(spark, odd_folder, "pair_coins"))
    materialize_models(warehouse, models, ["staging", "intermediate"])
    for name in VIEWS:
        view_df = spark.newSession().table(warehouse.model_name(name))
        assert view_df.dtypes == getattr(models, name).dtypes
        assert_same_rows(view_df, getattr(models, name))


def test_view_count_prunes_tiebreaker_columns(spark, warehouse):
    rows = [make_snapshot("bitcoin", "2024-01-02", price) for price in (7.0, 8.0)]
    warehouse.raw["markets"].append(make_input_df(spark, "raw_markets", rows))
    models = warehouse.models(make_input_df(spark, "pair_coins", []))
    views = materialize_models(warehouse, models, ["staging", "intermediate"])
    for name in ("stage_markets", "coin_daily_metrics"):
        count_df = views[name].groupBy().count()
        assert "circulating_supply" not in get_physical_plan(count_df)
        assert_same_rows(count_df, [[1]])


def test_mart_build_skips_aggregating_unmapped_pairs(spark, warehouse):
    pairs_df = make_input_df(
        spark, "pair_coins", [{"symbol": "BTCUSDT", "coin_id": "bitcoin"}]
    )
    ticks = [
        make_tick(pair, 1, to_epoch_ms("2024-01-02"), 9.0)
        for pair in ("btcusdt", "ETHUSDT")
    ]
    snapshots = [make_snapshot("bitcoin", "2024-01-02", 7.0)]
    warehouse.raw["trades"].append(make_input_df(spark, "raw_trades", ticks))
    warehouse.raw["markets"].append(make_input_df(spark, "raw_markets", snapshots))
    models = warehouse.models(pairs_df, TODAY)
    fail_on_unmapped = expr(
        "IF(symbol = 'ETHUSDT', raise_error('summed in vain'), quantity)"
    )
    guarded_models = replace(
        models, raw_trades=models.raw_trades.withColumn("quantity", fail_on_unmapped)
    )
    fact_df = materialize_models(warehouse, guarded_models, ["marts"])["fact_trades"]
    assert_same_rows(fact_df.select("close_price", "trade_count"), [(9.0, 1)])


def test_failed_write_preserves_published_mart(spark, warehouse):
    def make_coins_df(expression):
        columns = [
            f"{expression} AS {name}"
            for name in ("coin_key", "coin_id", "symbol", "name")
        ]
        return spark.range(1).selectExpr(*columns, "NULL AS first_seen_date")

    def read_published_name():
        return spark.newSession().table(warehouse.model_name("dim_coin")).first().name

    warehouse.rebuild_mart("dim_coin", make_coins_df("'first'"))
    with pytest.raises(Exception, match="on purpose"):
        warehouse.rebuild_mart(
            "dim_coin", make_coins_df("raise_error(concat('on purpose', id))")
        )
    assert read_published_name() == "first"
    for name in ("second", "third"):
        warehouse.rebuild_mart("dim_coin", make_coins_df(f"'{name}'"))
        assert read_published_name() == name
    assert len(list_data_files(f"{warehouse.root}/marts")) == 2


def test_mart_release_is_atomic_for_readers(spark, warehouse, monkeypatch):
    def publish_release(*days):
        schema = warehouse.mart("fact_trades").layout.schema
        rows = [
            [{"market_date": date(2024, 1, day)}.get(name) for name in schema]
            for day in days
        ]
        warehouse.rebuild_mart("fact_trades", create_literal_df(spark, schema, rows))

    def run_sql_and_read_mart(*args, original_sql=spark.sql, **kwargs):
        result = original_sql(*args, **kwargs)
        fact_df = spark.newSession().table(warehouse.model_name("fact_trades"))
        observed_states.add(frozenset(row.market_date.day for row in fact_df.collect()))
        return result

    observed_states = set()
    publish_release(1, 2)
    monkeypatch.setattr(spark, "sql", run_sql_and_read_mart)
    publish_release(2, 3, 4)
    publish_release()
    assert observed_states == {frozenset({1, 2}), frozenset({2, 3, 4}), frozenset()}


def test_repointing_table_name_handles_partition_and_schema_changes(spark, warehouse):
    base_schema = {"n": "int", "part": "int"}
    for release, schema in enumerate(
        [base_schema, base_schema, {"added": "int", **base_schema}]
    ):
        table = warehouse.table(f"release_{release}", schema, partition_by=["part"])
        table.append(
            create_literal_df(spark, schema, rows := [[release] * len(schema)])
        )
        (table.take_name if release else table.register)(warehouse.name, "moving")
        assert_same_rows(spark.table(f"{warehouse.name}.moving"), rows)


def test_views_update_on_load_and_marts_update_on_release(spark, warehouse):
    pairs_df = make_input_df(
        spark, "pair_coins", [{"symbol": "BTCUSDT", "coin_id": "bitcoin"}]
    )

    def load_raw(**rows_by_source):
        for source, rows in rows_by_source.items():
            with warehouse.loading(
                source, batch_df := make_input_df(spark, f"raw_{source}", rows)
            ) as raw_table:
                raw_table.append(batch_df)

    def load_new_data():
        load_raw(
            trades=[make_tick("BTCUSDT", 1, to_epoch_ms("2024-01-03"), 9.0)],
            markets=[make_snapshot("bitcoin", "2024-01-05", 7.0, name="Renamed")],
            sentiment=[score("2024-01-05", 10)],
        )

    load_raw(
        markets=[make_snapshot("bitcoin", f"2024-01-0{day}", 7.0) for day in (2, 3, 4)]
    )
    materialize_models(warehouse, warehouse.models(pairs_df, TODAY), refreshable=False)
    assert republish_marts(warehouse, pairs_df, TODAY, load_new_data).collect() == [
        ("stage_trades", "staging", 0, 1, 1, None),
        ("stage_markets", "staging", 3, 4, 4, None),
        ("stage_sentiment", "staging", 0, 1, 1, None),
        ("daily_ohlcv", "intermediate", 0, 1, 1, None),
        ("coin_daily_metrics", "intermediate", 3, 4, 4, None),
        ("dim_coin", "marts", 1, 1, 1, 1),
        ("dim_date", "marts", 10, 10, 10, 0),
        ("dim_sentiment", "marts", 0, 0, 1, 0),
        ("fact_trades", "marts", 3, 3, 4, 2),
    ]


def test_changed_keys_ignore_rounding_but_detect_null_nan_and_infinity(spark):
    nan, inf = float("nan"), float("inf")
    unchanged = [(1.0, 1.0 + 1e-10), (None, None), (nan, nan), (inf, inf)]
    changed = [
        (1.0, 1.0 + 1e-8),
        (None, 0.0),
        (nan, 1.0),
        (inf, 1.0),
        (inf, -inf),
        (0.0, 1e-300),
    ]
    old_df, new_df = (
        create_literal_df(spark, {"key": "int", "value": "double"}, enumerate(values))
        for values in zip(*unchanged, *changed)
    )
    assert_same_rows(find_changed_keys(old_df, new_df), [[key] for key in range(4, 10)])
