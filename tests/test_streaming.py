"""Streaming results match batch results regardless of micro-batch boundaries, order or restarts."""

import random
import time
from functools import partial
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    at,
    make_input_df,
    make_message,
    to_epoch_ms,
    make_snapshot,
    make_trade_message,
    write_table,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    list_data_files,
)
from tickmart.plans.catalog import get_reference_sql
from tickmart.sources.inputs import create_literal_df, read_table, stream_table
from tickmart.streaming.bars import DailyBars, MinuteBars
from tickmart.streaming.bursts import TradeBursts
from tickmart.streaming.journal import TickJournal
from tickmart.streaming.landing import MarketSnapshots, TradeLanding
from tickmart.streaming.monitors import FeedHealth, LatestPrices, PriceAlerts

MIDNIGHT = to_epoch_ms("2024-01-10")

JOBS = {
    "stream_ingest_trades": lambda warehouse, read: TradeLanding(warehouse),
    "stream_market_snapshots": lambda warehouse, read: MarketSnapshots(warehouse),
    "stream_daily_ohlcv": lambda warehouse, read: DailyBars(warehouse),
    "stream_minute_bars": lambda warehouse, read: MinuteBars(warehouse),
    "stream_trade_bursts": lambda warehouse, read: TradeBursts(warehouse),
    "stream_feed_health": lambda warehouse, read: FeedHealth(warehouse),
    "stream_latest_prices": lambda warehouse, read: LatestPrices(
        warehouse, read("pair_coins")
    ),
    "stream_price_alerts": lambda warehouse, read: PriceAlerts(
        warehouse, read("pair_coins"), partial(read, "raw_markets")
    ),
}


def run_micro_batches(job, *batches):
    for batch_id, rows in enumerate(batches):
        job.flush(make_input_df(job.warehouse.spark, job.source, rows), batch_id)
    return job.read()


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_after_out_of_order_batches_and_replay(
    spark, warehouse, odd_folder, tmp_path, name
):
    read = partial(read_table, spark, odd_folder)
    job = JOBS[name](warehouse, read)
    restarted_job = JOBS[name](warehouse, read)
    rows = pq.read_table(f"{odd_folder}/{job.source}.parquet").to_pylist()
    random.Random(8).shuffle(rows)
    for part in range(2):
        write_table(
            tmp_path / f"{job.source}.parquet/{part}.parquet", job.source, rows[part::2]
        )
    stream_df = stream_table(spark, str(tmp_path), job.source, files_per_batch=1)
    original_flush = job.flush

    def fail_before_second_commit(batch_df, batch_id):
        original_flush(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")

    job.flush = fail_before_second_commit
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.drain(stream_df)
    assert_matches_sql(
        restarted_job.drain(stream_df),
        connect_duckdb(odd_folder),
        get_reference_sql(name),
    )


def test_flush_without_ticks_writes_no_landing_files(warehouse):
    # The payload is intentionally malformed.
    run_micro_batches(TradeLanding(warehouse), [], [make_message(1, "{", MIDNIGHT)])
    assert list_data_files(f"{warehouse.root}/landing") == set()
    quarantined_files = list_data_files(f"{warehouse.root}/quarantine")
    assert {file.parent.name for file in quarantined_files} == {"run=batch_1"}


def test_shutdown_flushes_pending_messages_for_selected_pairs(
    spark, warehouse, tmp_path
):
    rows = [
        make_trade_message(1, 1, MIDNIGHT, 5.0),
        make_trade_message(2, 1, MIDNIGHT, 5.0, s="ETHUSDT"),
    ]
    write_table(tmp_path / "trade_messages.parquet", "trade_messages", rows)
    stop_event = Event()
    stop_event.set()
    stream_df = stream_table(spark, str(tmp_path), "trade_messages")
    landed_df = TradeLanding(warehouse, ["ethusdt"]).run(
        stream_df, stop_event, flush_seconds=3600
    )
    assert_same_rows(landed_df.select("symbol"), [["ETHUSDT"]])


def test_flushes_periodically_while_running(spark, warehouse, tmp_path):
    job = TradeLanding(warehouse)
    input_dir = tmp_path / "trade_messages.parquet"
    input_dir.mkdir()
    query = job.start(
        stream_table(spark, str(tmp_path), "trade_messages"), flush_seconds=1
    )
    try:
        for count in (1, 2):
            write_table(
                tmp_path / "next",
                "trade_messages",
                [make_trade_message(count, count, 0, 5.0)],
            )
            (tmp_path / "next").rename(input_dir / f"{count}.parquet")
            deadline = time.monotonic() + 120
            while len(list_data_files(f"{job.table.path}/pair=BTCUSDT")) < count:
                assert time.monotonic() < deadline and not query.awaitTermination(0.2)
    finally:
        query.stop()
    assert job.read().count() == 2


def test_flush_appends_new_ticks_and_overwrites_only_corrected_partitions(
    warehouse, monkeypatch
):
    job, writes = TradeLanding(warehouse), []
    run_micro_batches(
        job, [make_trade_message(1, 1, 0, 5.0), make_trade_message(2, 2, MIDNIGHT, 5.0)]
    )
    files_before = list_data_files(job.table.path)
    original_write = job.table._write

    def write_spy(df, mode):
        writes.append((mode, df.count()))
        original_write(df, mode)

    monkeypatch.setattr(job.table, "_write", write_spy)
    landed_df = run_micro_batches(
        job, [make_trade_message(3, 1, 0, 6.0), make_trade_message(4, 3, MIDNIGHT, 7.0)]
    )
    assert_same_rows(
        landed_df.select("trade_id", "price"), [(1, 6.0), (2, 5.0), (3, 7.0)]
    )
    assert writes == [("overwrite", 1), ("append", 1)]
    assert [
        file.parts[-3] for file in files_before & list_data_files(job.table.path)
    ] == ["dt=2024-01-10"]


def test_flush_of_many_partitions_skips_unaffected_partitions(warehouse):
    job = TradeLanding(warehouse)
    job.table.most_named_folders = 1
    run_micro_batches(
        job,
        [
            make_trade_message(1, 1, 0, 5.0),
            make_trade_message(2, 1, 0, 5.0, s="ETHUSDT"),
        ],
    )
    (unaffected_file,) = list_data_files(f"{job.table.path}/pair=ETHUSDT")
    original_bytes = unaffected_file.read_bytes()
    # Intentionally corrupt the file so that any attempt to read it fails.
    unaffected_file.write_text("cut off")
    run_micro_batches(
        job, [make_trade_message(3, 1, 0, 6.0), make_trade_message(4, 2, MIDNIGHT, 7.0)]
    )
    unaffected_file.write_bytes(original_bytes)
    expected = [("BTCUSDT", 1, 6.0), ("BTCUSDT", 2, 7.0), ("ETHUSDT", 1, 5.0)]
    assert_same_rows(job.read().select("symbol", "trade_id", "price"), expected)


@pytest.mark.parametrize("kind", [MinuteBars, TradeBursts])
def test_single_tick_flush_writes_only_affected_partitions(warehouse, kind):
    trade_times = [
        MIDNIGHT + day * 86_400_000 + offset
        for day in range(4)
        for offset in (0, 7_200_000)
    ]
    job = kind(warehouse)
    run_micro_batches(
        job,
        [
            make_trade_message(n, n, trade_time, 5.0)
            for n, trade_time in enumerate(trade_times)
        ],
    )
    files_before = list_data_files(warehouse.root)
    run_micro_batches(job, [make_trade_message(9, 9, trade_times[2] + 1, 5.0)])
    changed_path_parts = {
        part
        for file in list_data_files(warehouse.root) ^ files_before
        for part in file.parts
    }
    time_partitions = {
        part for part in changed_path_parts if part.startswith(("trade_date=", "hour="))
    }
    assert time_partitions == {"trade_date=2024-01-11", "hour=0"}
    assert sorted(row.trade_count for row in job.read().collect()) == [1] * 7 + [2]


def test_compacts_journal_partition_over_flush_limit(spark, warehouse):
    schema = {"symbol": "string", "trade_id": "bigint"}
    journal = TickJournal.by_id(warehouse, "test", schema)
    journal.most_flushes = 2
    for trade_id in (1, 2, 2):
        matched_df = journal.record(
            create_literal_df(spark, schema, [("BTC", trade_id)]), "trade_id"
        )
    assert matched_df.count() == len(list_data_files(journal.table.path)) == 1
    assert journal.table.read().count() == 2


def test_late_tick_merges_multi_day_bursts(warehouse):
    ticks = [
        make_trade_message(n, n, MIDNIGHT + n * 60_000, 5.0) for n in range(7 * 1440)
    ]
    late_tick = ticks.pop(5000)
    bursts_df = run_micro_batches(TradeBursts(warehouse), ticks, [late_tick])
    assert_same_rows(
        bursts_df.select("first_time", "trade_count"), [(at(MIDNIGHT), 7 * 1440)]
    )


def test_volume_excludes_infinite_notional(warehouse):
    rows = [
        make_trade_message(1, 1, MIDNIGHT, 4.0),
        make_trade_message(2, 2, MIDNIGHT, 1e200, q="1e200"),
    ]
    assert run_micro_batches(DailyBars(warehouse), rows).first().volume_usd == 4.0


def test_deletes_bar_when_its_only_tick_is_retracted(warehouse):
    original = make_trade_message(1, 7, MIDNIGHT, 5.0)
    retraction = make_trade_message(2, 7, MIDNIGHT, 0.0)
    assert (
        run_micro_batches(DailyBars(warehouse), [original], [retraction]).collect()
        == []
    )


def test_out_of_order_message_moves_tick_to_previous_day(warehouse):
    earlier = make_trade_message(1, 7, MIDNIGHT - 1, 5.0)
    later = make_trade_message(2, 7, MIDNIGHT, 6.0)
    bars_df = run_micro_batches(MinuteBars(warehouse), [later], [earlier])
    assert_same_rows(
        bars_df.select("bar_start", "close_price"), [(at(MIDNIGHT - 60_000), 5.0)]
    )


def test_alerts_use_snapshot_loaded_between_batches(spark, warehouse):
    markets_table = warehouse.raw["markets"]
    pairs_df = make_input_df(
        spark, "pair_coins", [{"symbol": "BTCUSDT", "coin_id": "bitcoin"}]
    )
    job = PriceAlerts(warehouse, pairs_df, markets_table.read)
    for n, (day, price) in enumerate([("2024-01-03", 100.0), ("2024-01-10", 80.0)]):
        markets_table.append(
            make_input_df(spark, "raw_markets", [make_snapshot("bitcoin", day, price)])
        )
        alerts_df = run_micro_batches(job, [make_trade_message(n, n, MIDNIGHT, 90.0)])
    assert_same_rows(
        alerts_df.select("direction", "snapshot_price"), [("down", 100.0), ("up", 80.0)]
    )


def test_late_ticks_merge_bursts_across_midnight(warehouse):
    def make_trades(*offsets):
        return [
            make_trade_message(offset, offset, MIDNIGHT + offset, 5.0)
            for offset in offsets
        ]

    on_time = make_trades(-120_000, 60_000, 120_001)
    late = make_trades(-60_000, 0)
    bursts_df = run_micro_batches(TradeBursts(warehouse), on_time, late)
    intervals = [(-120_000, 60_000, 4), (120_001, 120_001, 1)]
    expected = [
        (at(MIDNIGHT + start), at(MIDNIGHT + end), count)
        for start, end, count in intervals
    ]
    assert_same_rows(bursts_df.drop("symbol"), expected)
