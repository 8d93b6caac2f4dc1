"""Tests for column helpers, using Python's arithmetic and date handling as the reference."""

from datetime import date, datetime
from functools import partial
from hashlib import md5

from pyspark.sql.functions import col, lit

from tests.rows import at, iso, to_epoch_ms
from tests.support import assert_matches_sql, connect_duckdb
from tickmart.dates import DateRange, calendar_through
from tickmart.functions import times
from tickmart.functions.keys import pair_folder, surrogate_key, upper_is_in
from tickmart.functions.numbers import percent_of_total
from tickmart.models.marts import dim_date
from tickmart.plans.catalog import get_reference_sql
from tickmart.sources.inputs import create_literal_df


def evaluate(spark, sql_type, values, column_fn):
    df = create_literal_df(spark, {"value": sql_type}, [[value] for value in values])
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_surrogate_key_concatenates_fields_and_treats_null_as_empty(spark):
    day = lit(date(2024, 3, 9))
    keys = evaluate(
        spark, "string", ["münze", "", None], lambda coin: surrogate_key(coin, day)
    )
    hash_inputs = ["münze|2024-03-09", "|2024-03-09", "|2024-03-09"]
    assert keys == [md5(text.encode()).hexdigest() for text in hash_inputs]


def test_pair_folders_are_path_safe_and_distinct(spark):
    symbols = ["BTCUSDT", "BTCUSDT ", "", "../x", "Ü", "A" * 999]
    folders = evaluate(spark, "string", symbols, pair_folder)
    assert folders[0] == "BTCUSDT"
    assert len(set(folders)) == 6
    assert all(
        name.isascii() and name.isalnum() and len(name) <= 40 for name in folders
    )


def test_timestamps_round_trip_including_session_timezone_dst_gap(spark):
    epoch_ms = [
        0,
        1,
        to_epoch_ms("2024-03-10T02:30:00.250"),
        to_epoch_ms("2024-11-03T01:30:00"),
        253402300799999,
    ]
    assert evaluate(spark, "bigint", epoch_ms, times.from_epoch_ms) == list(
        map(at, epoch_ms)
    )
    assert evaluate(spark, "bigint", epoch_ms, times.epoch_to_iso) == list(
        map(iso, epoch_ms)
    )
    assert (
        evaluate(spark, "timestamp_ntz", map(at, epoch_ms), times.to_epoch_ms)
        == epoch_ms
    )


def test_iso_parsing_ignores_fractional_seconds_and_offset(spark):
    texts = [
        "2024-05-01T23:04:51.9-05:00",
        "2024-05-01 23:04:51",
        "2023-02-29T00:00",
        "2024-5-1",
    ]
    parsed = evaluate(spark, "string", texts, times.parse_iso_time)
    assert parsed == [datetime(2024, 5, 1, 23, 4, 51), None, None, None]
    parsed = evaluate(spark, "string", texts, times.parse_iso_date)
    assert parsed == [date(2024, 5, 1), date(2024, 5, 1), None, None]


def test_percent_of_total_rounds_half_away_from_zero_exactly(spark):
    cases = {
        (1, 16): 6.3,
        (-1, 16): -6.3,
        (1, -16): -6.3,
        (5, 0): None,
        (10**17 - 1, 16 * 10**17): 6.2,
        (2**63 - 1, 2**63 - 1): 100.0,
    }
    df = create_literal_df(spark, {"part": "bigint", "total": "bigint"}, cases)
    percentages = df.select(
        percent_of_total("part", col("total").cast("decimal(30,0)"))
    )
    assert [row[0] for row in percentages.collect()] == list(cases.values())


def test_dim_date_uses_iso_weeks_and_sunday_as_day_zero(spark, tiny_folder):
    calendar = dim_date(spark, calendar_through(date(2024, 12, 31)))
    assert_matches_sql(
        calendar, connect_duckdb(tiny_folder), get_reference_sql("dim_date")
    )


def test_date_spine_is_empty_for_reversed_range(spark):
    assert (
        DateRange(date(2024, 1, 5), date(2024, 1, 1)).spine(spark, "day").count() == 0
    )


def test_pushdown_name_filter_matches_all_case_variants(spark):
    texts = [
        "SOL",
        "Sol",
        "sOL",
        "ſol",
        " SOL",
        "SOLO",
        "1inch",
        "BTC",
        "ßv",
        "étoile",
        "",
    ]
    for names in ({"SOL", "1INCH", "SSV", "ÉTOILE"}, {""}, set()):
        matches = evaluate(spark, "string", texts, partial(upper_is_in, names=names))
        assert matches == [text.upper() in names for text in texts]
