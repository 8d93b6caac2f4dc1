"""Tests for load and build jobs: idempotency, date ranges, failures and incremental refresh."""

from datetime import date

import pytest

from tests.rows import (
    make_input_df,
    to_epoch_ms,
    score,
    make_snapshot,
    make_tick,
    make_trade_message,
    write_table,
)
from tests.support import (
    RAW_TABLE_FEED_SQL,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    list_data_files,
)
from tickmart.dates import DateRange
from tickmart.jobs import build, daily, rebuild, ticks
from tickmart.jobs.refresh import compute_affected_facts, refresh_marts
from tickmart.plans.catalog import get_reference_sql
from tickmart.sources.inputs import (
    read_pair_coins,
    read_responses,
    read_table,
    stream_table,
)

NOON = to_epoch_ms("2024-01-05T12:00:00")


def january(day):
    return date(2024, 1, day)


def get_status_by_day(outcome):
    return {row.dt.day: row.status for row in outcome.report.collect()}


@pytest.fixture
def pairs(spark):
    return make_input_df(
        spark, "pair_coins", [{"symbol": "BTCUSDT", "coin_id": "bitcoin"}]
    )


def append_raw_rows(warehouse, **rows_by_source):
    for source, rows in rows_by_source.items():
        warehouse.raw[source].append(
            make_input_df(warehouse.spark, f"raw_{source}", rows)
        )


def test_daily_jobs_skip_processed_dates_and_fail_only_empty_dates(
    spark, warehouse, odd_folder
):
    responses = read_table(spark, odd_folder, "market_responses")
    first_day = DateRange.single(january(1))
    three_days = DateRange(january(1), january(3))
    assert get_status_by_day(
        daily.land_new_dates(warehouse, "markets", responses, first_day)
    ) == {1: "landed"}
    assert get_status_by_day(daily.load_new_dates(warehouse, "markets")) == {
        1: "loaded"
    }

    land_outcome = daily.land_new_dates(warehouse, "markets", responses, three_days)
    load_outcome = daily.load_new_dates(warehouse, "markets", three_days)
    assert get_status_by_day(land_outcome) == {1: "skipped", 2: "landed", 3: "failed"}
    assert get_status_by_day(load_outcome) == {1: "skipped", 2: "loaded", 3: "failed"}
    assert (
        land_outcome.failures
        == load_outcome.failures
        == ["no markets rows for 2024-01-03"]
    )

    landing = warehouse.landing["markets"]
    partitions = {file.parent.name for file in list_data_files(landing.path)}
    assert partitions == {"dt=2024-01-01", "dt=2024-01-02"}
    assert_same_rows(spark.table(f"{warehouse.name}_raw.markets"), landing.read())
    runs = warehouse.runs.read().orderBy("finished_at").collect()
    assert [run.status for run in runs] == [
        "succeeded",
        "succeeded",
        "failed",
        "failed",
    ]


def test_sentiment_backfill_is_idempotent(spark, warehouse, odd_folder):
    responses = read_table(spark, odd_folder, "sentiment_responses")
    day_count = daily.sentiment_backfill(warehouse, responses).count()
    daily.sentiment_backfill(warehouse, responses)
    assert warehouse.raw["sentiment"].read().count() == day_count > 0


def test_new_ticks_for_loaded_day_are_loaded_exactly_once(spark, warehouse):
    assert (
        ticks.load_new_trades(
            warehouse, make_input_df(spark, "landed_trades", [])
        ).rows_loaded
        == 0
    )
    assert list_data_files(warehouse.root) == set()

    append_raw_rows(
        warehouse, trades=[make_tick("btcusdt", 1, to_epoch_ms("2023-06-01"), 5.0)]
    )
    rows = [make_tick("BTCUSDT", trade_id, NOON, 6.0) for trade_id in (1, 2, 2, None)]
    landed_df = make_input_df(spark, "landed_trades", rows)
    loads = [ticks.load_new_trades(warehouse, landed_df) for _ in range(2)]
    assert [(load.rows_loaded, load.rows_without_identity) for load in loads] == [
        (1, 1),
        (0, 1),
    ]
    loaded_df = warehouse.raw["trades"].read()
    assert_same_rows(loaded_df.select("trade_id", "price"), [(1, 5.0), (2, 6.0)])


def test_existing_key_lookup_prunes_partitions_by_trade_id(spark, warehouse):
    history = [
        make_tick("BTCUSDT", day, to_epoch_ms(f"2023-06-0{day}"), 5.0)
        for day in (1, 2, 3)
    ]
    append_raw_rows(
        warehouse,
        trades=[*history, make_tick("ETHUSDT", 3, to_epoch_ms("2023-07-01"), 5.0)],
    )
    landed_df = make_input_df(
        spark,
        "landed_trades",
        [make_tick("BTCUSDT", trade_id, NOON, 6.0) for trade_id in (3, 4)],
    )
    existing_keys = warehouse.raw["trades"].identities_near(landed_df)
    assert_same_rows(existing_keys, [(3, "BTCUSDT")])
    assert [path.split("/")[-2] for path in existing_keys.inputFiles()] == [
        "dt=2023-06-03"
    ]


def test_scheduled_load_reads_configured_pairs_from_earliest_date(spark, warehouse):
    pairs = make_input_df(
        spark, "pair_coins", [{"symbol": "BTCUSDT"}, {"symbol": "ETHUSDT"}]
    )
    rows = [
        make_tick("btcusdt", 1, NOON, 5.0),
        make_tick("BTCUSDT", None, NOON, 5.0),
        make_tick("DOGEUSDT", 1, NOON, 5.0, dt=january(6)),
        make_tick("BTCUSDT", 1, NOON + 9, 7.0, dt=january(7)),
    ]
    for status, rows_loaded in [("loaded", 1), ("current", 0)]:
        report = ticks.tick_load_run(
            warehouse, make_input_df(spark, "landed_trades", rows), pairs
        )
        expected = [
            ("BTCUSDT", january(5), status, 2, 1, rows_loaded),
            ("ETHUSDT", january(5), "empty", 0, 0, 0),
            ("BTCUSDT", january(6), "skipped", 0, 0, 0),
            ("ETHUSDT", january(6), "skipped", 0, 0, 0),
            ("BTCUSDT", january(7), "current", 1, 0, 0),
            ("ETHUSDT", january(7), "empty", 0, 0, 0),
        ]
        assert_same_rows(report, expected)
    stored_df = spark.table(f"{warehouse.name}_raw.trades")
    assert_same_rows(stored_df.select("symbol", "price"), [("BTCUSDT", 5.0)])


def test_crash_between_tick_and_ledger_commits_creates_no_duplicates(
    spark, warehouse, monkeypatch
):
    raw_table = warehouse.raw["trades"]
    landed_df = make_input_df(spark, "landed_trades", [make_tick("btc", 1, NOON, 6.0)])

    def move_ticks_then_crash(staging_path):
        raw_table._files.move_data_files(
            f"{staging_path}/trades", raw_table.path, depth=1
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(raw_table, "_move_in", move_ticks_then_crash)
        ticks.load_trade_days(warehouse, landed_df)
    assert raw_table.read().count() == 1
    assert ticks.load_trade_days(warehouse, landed_df).first().status == "skipped"
    assert raw_table.read().count() == 1


def test_pair_day_with_only_late_ticks_is_not_reloaded(spark, warehouse):
    rows = [
        make_tick(pair, 1, NOON, 6.0, dt=january(6)) for pair in ("BTCUSDT", "SOLUSDT")
    ]
    landed_df = make_input_df(spark, "landed_trades", rows)
    load_args = landed_df, ["btcusdt", "ETHUSDT"], DateRange.single(january(6))
    for status in ("loaded", "skipped"):
        report = ticks.load_trade_days(warehouse, *load_args).select("symbol", "status")
        assert_same_rows(report, [("BTCUSDT", status), ("ETHUSDT", "empty")])
    assert warehouse.raw["trades"].read().count() == 1


def test_compaction_preserves_rows_and_skips_other_partitions(spark, warehouse):
    raw_table = warehouse.raw["trades"]
    for _ in range(3):
        append_raw_rows(
            warehouse,
            trades=[make_tick("BTCUSDT", 1, time_ms, 5.0) for time_ms in (0, NOON)],
        )
    rows_before = raw_table.read().collect()
    ticks.compact_trade_days(warehouse, DateRange.single(january(5)))
    partitions = sorted(file.parent.name for file in list_data_files(raw_table.path))
    assert partitions == ["dt=1970-01-01"] * 3 + ["dt=2024-01-05"]
    assert_same_rows(spark.table(f"{warehouse.name}_raw.trades"), rows_before)


def test_merge_is_idempotent_and_new_batch_recomputes_outcomes(spark, warehouse):
    stored_rows = [make_tick("BTCUSDT", trade_id, NOON, 5.0) for trade_id in (1, 2)]
    landed_rows = [
        make_tick("BTCUSDT", trade_id, to_epoch_ms("2023-06-01"), 6.0)
        for trade_id in (2, 3, None)
    ]
    ticks.initialize_current_ticks(
        warehouse, make_input_df(spark, "raw_trades", stored_rows)
    )
    for _ in range(2):
        merged_df = ticks.merge_keep_last(
            warehouse, make_input_df(spark, "landed_trades", landed_rows)
        )
        expected = [(1, 5.0, "kept"), (2, 6.0, "replaced"), (3, 6.0, "inserted")]
        assert_same_rows(merged_df.select("trade_id", "price", "outcome"), expected)
    assert list_data_files(f"{warehouse.root}/quarantine/ticks_without_identity")

    corrected_df = make_input_df(
        spark, "landed_trades", [make_tick("BTCUSDT", 3, NOON, 7.0)]
    )
    merged_df = ticks.merge_keep_last(warehouse, corrected_df).select(
        "trade_id", "price", "outcome"
    )
    assert_same_rows(
        merged_df, [(1, 5.0, "kept"), (2, 6.0, "kept"), (3, 7.0, "replaced")]
    )


def test_rebucketing_overwrites_only_affected_partitions(spark, warehouse):
    rows = [
        make_tick("BTCUSDT", 1, NOON, 5.0, flush_hour=13),
        make_tick("ETHUSDT", 1, NOON, 5.0),
    ]
    ticks.rebucket_landing(warehouse, make_input_df(spark, "landed_trades", rows))
    report = ticks.rebucket_landing(
        warehouse, make_input_df(spark, "landed_trades", rows[:1])
    )
    assert_same_rows(report.drop("dt"), [("BTCUSDT", 12, 1, 1, 0)])
    assert list_data_files(f"{warehouse.root}/landing/refiled_trades/pair=ETHUSDT")

    ticks.rebucket_landing(
        warehouse,
        make_input_df(spark, "landed_trades", [make_tick("ETHUSDT", 2, NOON, 5.0)]),
    )
    quarantined_df = spark.read.parquet(
        f"{warehouse.root}/quarantine/ticks_of_replaced_folders"
    )
    assert_same_rows(quarantined_df.select("symbol", "trade_id"), [("ETHUSDT", 1)])


def test_failed_check_fails_run_without_rollback(spark, warehouse, pairs):
    append_raw_rows(warehouse, markets=[make_snapshot("bitcoin", january(5), 7.0)])
    assert (
        build.build_marts(warehouse, warehouse.models(pairs, january(31))).failures
        == []
    )
    metrics = spark.newSession().table(
        f"{warehouse.name}_intermediate.coin_daily_metrics"
    )
    assert metrics.first().close_price == 7.0

    append_raw_rows(warehouse, sentiment=[score(january(5), 10, "Panic")])
    outcome = build.build_marts(
        warehouse, warehouse.models(pairs, january(20)), ["marts"]
    )
    assert outcome.failures == [
        "dim_sentiment.classification fails accepted_values (1)"
    ]
    expected = [
        ("dim_coin", 1, 0),
        ("dim_date", 20, 0),
        ("dim_sentiment", 1, 1),
        ("fact_trades", 1, 0),
    ]
    assert_same_rows(outcome.report.drop("layer", "kind"), expected)
    assert_same_rows(
        warehouse.runs.read().select("status"), [["succeeded"], ["failed"]]
    )


def test_interrupted_rebuild_can_be_rerun(spark, warehouse, odd_folder, monkeypatch):
    def run_rebuild():
        messages = stream_table(spark, odd_folder, "trade_messages")
        feeds = (
            messages,
            read_responses(spark, odd_folder),
            read_pair_coins(spark, odd_folder),
        )
        return rebuild.feeds_to_fact(warehouse, *feeds, date(2024, 12, 31))

    def simulate_crash(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.raw["sentiment"], "_write", simulate_crash)
        run_rebuild()
    outcome = run_rebuild()
    fact_df = outcome.report.drop("loaded_at", "market_date")
    assert_matches_sql(
        fact_df,
        connect_duckdb(odd_folder, RAW_TABLE_FEED_SQL),
        get_reference_sql("fact_rows"),
    )
    assert "no markets rows for 2024-01-28" in outcome.failures
    landed_scores = warehouse.landing["sentiment"].read().drop("dt")
    assert_same_rows(warehouse.raw["sentiment"].read(), landed_scores)


def test_second_rebuild_ingests_new_messages(spark, warehouse, pairs, tmp_path):
    append_raw_rows(warehouse, markets=[make_snapshot("bitcoin", january(5), 1.0)])
    responses = {"sentiment": make_input_df(spark, "sentiment_responses", [])}
    second_batch = [(2, 1, NOON, 90.0), (3, 1, NOON + 3_600_000, 200.0), (4, 2, 0, 3.0)]
    for batch_id, trades in enumerate([[(1, 1, NOON, 100.0)], second_batch]):
        rows = [make_trade_message(*trade) for trade in trades]
        write_table(
            tmp_path / f"trade_messages.parquet/{batch_id}.parquet",
            "trade_messages",
            rows,
        )
        messages = stream_table(spark, str(tmp_path), "trade_messages")
        fact_df = rebuild.feeds_to_fact(
            warehouse, messages, responses, pairs, january(9)
        ).report
    assert_same_rows(
        warehouse.raw["trades"].read().select("price"), [[90.0], [200.0], [3.0]]
    )
    assert_same_rows(
        fact_df.select("open_price", "close_price", "trade_count"), [(90.0, 200.0, 2)]
    )


def test_recomputes_only_changed_day_and_next_six_rows(warehouse, pairs):
    append_raw_rows(
        warehouse,
        markets=[
            make_snapshot("bitcoin", january(day), 1.0) for day in range(1, 31, 2)
        ],
    )
    models = warehouse.models(pairs, january(31))
    facts = compute_affected_facts(
        models, models.coin_days, [date(1970, 1, 1), january(3), january(27)]
    )
    assert sorted(row.market_date.day for row in facts.collect()) == [
        *range(3, 16, 2),
        27,
        29,
    ]


def test_refresh_rewrites_only_changed_partitions(spark, warehouse, pairs):
    def refresh_and_get_rewritten_days(pair_coins, today):
        files_before = list_data_files(warehouse.marts["fact_trades"].path)
        refresh_marts(warehouse, pair_coins, today)
        fact_table = warehouse.marts["fact_trades"]
        full_build = warehouse.models(pair_coins, today)
        assert_same_rows(warehouse.marts["dim_coin"].read(), full_build.dim_coin)
        assert_same_rows(
            fact_table.read().drop("loaded_at"),
            full_build.fact_trades.drop("loaded_at"),
        )
        return {
            int(file.parent.name[-2:])
            for file in list_data_files(fact_table.path) - files_before
        }

    days = ["2023-12-31", *map(january, [1, 2, 5, 6, 7, 8, 9, 20, 21, 22, 23])]
    append_raw_rows(
        warehouse,
        markets=[
            make_snapshot("bitcoin", day, 100.0 + n) for n, day in enumerate(days)
        ],
    )
    build.materialize_models(warehouse, warehouse.models(pairs, january(24)), ["marts"])

    append_raw_rows(
        warehouse,
        trades=[
            make_tick("BTCUSDT", 1, NOON, 50.0),
            make_tick("DOGEUSDT", 1, to_epoch_ms("2024-01-23"), 1.0),
        ],
        markets=[
            make_snapshot("solana", january(day), 9.0, name=str(day))
            for day in (24, 25)
        ],
        sentiment=[score(january(2), 10)],
    )
    assert refresh_and_get_rewritten_days(pairs, january(24)) == {
        2,
        5,
        6,
        7,
        8,
        9,
        20,
        21,
        24,
    }
    assert refresh_and_get_rewritten_days(pairs, january(24)) == set()
    assert refresh_and_get_rewritten_days(pairs, january(25)) == {25}
    remapped_pairs = make_input_df(
        spark, "pair_coins", [{"symbol": "DOGEUSDT", "coin_id": "bitcoin"}]
    )
    assert refresh_and_get_rewritten_days(remapped_pairs, january(25)) == {
        5,
        6,
        7,
        8,
        9,
        20,
        21,
        23,
    }
    assert spark.table(f"{warehouse.name}_marts.dim_coin").count() == 2
    assert spark.table(f"{warehouse.name}_marts.dim_sentiment").count() == 1
    assert max(refresh_and_get_rewritten_days(remapped_pairs, january(6))) == 6
