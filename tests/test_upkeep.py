"""External file imports, gap backfills and archiving neither drop nor duplicate rows."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.rows import (
    make_input_df,
    make_message,
    to_epoch_ms,
    score,
    make_snapshot,
    make_tick,
    make_trade_message,
    write_table,
)
from tests.support import assert_same_rows, list_data_files
from tickmart.dates import DateRange
from tickmart.jobs.archive import TieredLanding
from tickmart.jobs.imports import import_daily_files
from tickmart.jobs.repair import repair_trade_gaps


def write_with_column_overrides(partition_dir, source, rows, **overrides):
    path = partition_dir / "day.parquet"
    write_table(path, f"raw_{source}", rows)
    table = pq.ParquetFile(path).read().drop_columns(list(overrides))
    pq.write_table(
        pa.table({**dict(zip(table.column_names, table.columns)), **overrides}), path
    )


def test_import_accepts_scores_only_when_cast_is_lossless(spark, warehouse, tmp_path):
    scores_by_day = {
        1: [20, 30],
        2: [40.0, None],
        3: [40.5, 1.0],
        4: [2**31, 1],
        5: [float("nan"), 1.0],
    }
    for day, scores in scores_by_day.items():
        rows = [score(f"2024-01-0{day}", None)] * 2
        write_with_column_overrides(
            tmp_path / f"in/dt=2024-01-0{day}", "sentiment", rows, score=scores
        )
    (tmp_path / "in/dt=2024-02-30").mkdir()
    # This file is intentionally corrupt.
    (tmp_path / "in/dt=2024-01-06").mkdir()
    (tmp_path / "in/dt=2024-01-06/day.parquet").write_text("cut off")

    first_day = DateRange.single(date(2024, 1, 1))
    assert (
        import_daily_files(
            warehouse, "sentiment", f"{tmp_path}/in", first_day
        ).report.count()
        == 1
    )
    result = import_daily_files(warehouse, "sentiment", f"{tmp_path}/in")
    assert {row.load_date.day: row[3:] for row in result.report.collect()} == {
        1: ("bigint", 2, 0, 20, 30),
        2: ("double", 2, 1, 40, 40),
        3: ("double", 0, 0, None, None),
        4: ("bigint", 0, 0, None, None),
        5: ("double", 0, 0, None, None),
        6: (None, 0, 0, None, None),
    }
    assert len(result.failures) == 4
    stored_df = spark.table(f"{warehouse.name}_raw.sentiment").select("score")
    assert stored_df.dtypes == [("score", "int")] and stored_df.count() == 4


def test_import_rejects_date_when_market_cap_overflows_bigint(warehouse, tmp_path):
    for day, market_cap in [("2024-01-01", 2.0**63), ("2024-01-02", 2.0**62)]:
        rows = [make_snapshot("bitcoin", day, 1.0)]
        write_with_column_overrides(
            tmp_path / f"in/dt={day}", "markets", rows, market_cap_usd=[market_cap]
        )
    assert len(import_daily_files(warehouse, "markets", f"{tmp_path}/in").failures) == 1
    assert_same_rows(
        warehouse.raw["markets"].read().select("market_cap_usd"), [[2**62]]
    )


def test_gap_backfill_uses_latest_valid_message_and_is_idempotent(spark, warehouse):
    raw_table = warehouse.raw["trades"]
    raw_table.append(
        make_input_df(
            spark, "raw_trades", [make_tick("btcusdt", n, 0, 1.0) for n in (1, 5, 7, 9)]
        )
    )
    trades = [(2, 3.0), (2, 4.0), (4, 5.0), (5, 9.0), (6, 0.0), (10, 9.0), (0, 9.0)]
    rows = [
        make_trade_message(n, trade_id, 0, price)
        for n, (trade_id, price) in enumerate(trades)
    ]
    # The last payload is intentionally malformed.
    rows += [make_trade_message(8, 3, 0, 1.0, s="ETHUSDT"), make_message(9, "{", 0)]
    messages_df = make_input_df(spark, "trade_messages", rows)
    first_report, second_report = (
        repair_trade_gaps(warehouse, messages_df).drop("symbol").collect() for _ in "12"
    )
    assert_same_rows(
        first_report, [(2, 4, 2, 1, 9.0), (6, 6, 1, 0, None), (8, 8, 0, 1, None)]
    )
    assert_same_rows(second_report, [(3, 3, 0, 1, None), (8, 8, 0, 1, None)])
    assert raw_table.read().count() == 7


def test_archives_old_dates_exactly_once_despite_interruption_and_late_file(
    spark, warehouse, monkeypatch
):
    landing = TieredLanding(warehouse)
    today = date(2024, 6, 1)
    old_ms = to_epoch_ms("2024-03-03")
    recent_ms = to_epoch_ms("2024-03-04")
    rows = [
        make_tick("btc", 1, old_ms, 1.0),
        make_tick("BTC", 1, old_ms + 5, 1.0, flush_hour=3),
    ] * 2
    rows += [make_tick(None, None, old_ms, -1.0), make_tick("BTC", 2, recent_ms, 1.0)]
    landing.hourly.append(make_input_df(spark, "landed_trades", rows))
    landed_files = list_data_files(landing.hourly.path)

    def raise_interrupted(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(landing.retired, "append", raise_interrupted)
        landing.archive_old(today)
    assert landing.read().count() == len(rows)
    assert [landing.archive_old(today), landing.archive_old(today)] == [3, 0]
    assert (
        list_data_files(landing.hourly.path) == landed_files
        and len(list_data_files(landing.archive.path)) == 1
    )

    landing.hourly.append(make_input_df(spark, "landed_trades", rows[:1]))
    assert landing.archive_old(today) == 1
    assert_same_rows(
        landing.read().drop("tier"),
        make_input_df(spark, "landed_trades", rows + rows[:1]),
    )
    expected = [
        ("BTC", "archive", 5, 2, 1, old_ms, old_ms + 5),
        (None, "archive", 1, 1, 0, old_ms, old_ms),
        ("BTC", "landing", 1, 1, 1, recent_ms, recent_ms),
    ]
    assert_same_rows(landing.contents().drop("dt"), expected)


def test_landing_file_is_not_read_after_archiving(spark, warehouse):
    landing = TieredLanding(warehouse)
    today = date(2024, 6, 1)
    rows = [
        make_tick("BTC", 1, to_epoch_ms("2024-03-03"), 1.0),
        make_tick("BTC", 2, to_epoch_ms("2024-03-04"), 1.0),
    ]
    landing.hourly.append(make_input_df(spark, "landed_trades", rows))
    assert landing.archive_old(today) == 1
    (retired_file,) = list_data_files(f"{landing.hourly.path}/dt=2024-03-03")
    # Intentionally corrupt the file so that any attempt to read it fails.
    retired_file.write_text("cut off")
    assert landing.archive_old(today) == 0
    assert_same_rows(
        landing.contents().select("tier", "row_count"), [("archive", 1), ("landing", 1)]
    )
