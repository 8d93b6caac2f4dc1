"""Tests that ticks captured by external tools are read into the declared schemas."""

import json
from datetime import UTC

from tests.rows import at, make_input_df, to_epoch_ms, make_tick, write_table
from tests.support import assert_same_rows
from tickmart.feeds.trades import normalize_trades
from tickmart.sources.captures import kafka_records_to_messages, read_landed_trades
from tickmart.sources.inputs import create_literal_df
from tickmart.sources.schemas import TRADE_MESSAGES

TRADE_TIME_MS = to_epoch_ms("2024-03-10T07:30:00")


def test_same_offset_in_different_kafka_partitions_gets_distinct_message_ids(spark):
    payload = json.dumps(
        {"s": "BTCUSDT", "t": 1, "T": TRADE_TIME_MS, "p": "2", "q": "3", "m": True}
    )
    schema = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    records = [
        (partition, 5, at(TRADE_TIME_MS).replace(tzinfo=UTC), payload.encode())
        for partition in (0, 1)
    ]
    messages = kafka_records_to_messages(create_literal_df(spark, schema, records))
    assert dict(messages.dtypes) == TRADE_MESSAGES
    ticks = normalize_trades(messages).collect()
    assert len({row.message_id for row in ticks}) == 2
    assert {row.ingested_at for row in ticks} == {"2024-03-10T07:30:00+00:00"}


def test_parses_date_and_hour_from_collector_paths(spark, tmp_path):
    root = tmp_path / "collected"
    rows = [make_tick("BTCUSDT", 1, TRADE_TIME_MS, 2.0)]
    assert read_landed_trades(spark, str(root)).collect() == []
    write_table(
        root / "symbol=BTCUSDT/dt=2024-03-10/trades_07.parquet", "raw_trades", rows
    )
    assert_same_rows(
        read_landed_trades(spark, str(root)),
        make_input_df(spark, "landed_trades", rows),
    )
