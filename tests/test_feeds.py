"""Tests for the feed parsers. All payloads are synthetic, and many are deliberately corrupted."""

import json
import math
import random
import re
from datetime import date, datetime

from tests.rows import make_input_df, iso, make_message, to_epoch_ms
from tests.support import assert_same_rows
from tickmart.feeds.markets import normalize_markets
from tickmart.feeds.sentiment import (
    normalize_sentiment,
    scan_sentiment_payloads,
    sentiment_for_dates,
)
from tickmart.feeds.trades import normalize_trades, reject_malformed_trades

TRADE_TIME_MS = to_epoch_ms("2024-04-02T08:15:30.125")
TRADE = {
    "e": "trade",
    "s": "SOLUSDT",
    "t": 88,
    "p": "150.25",
    "q": 4,
    "T": TRADE_TIME_MS,
    "m": False,
}


def make_response(response_id, body, day=date(2024, 4, 2)):
    fetched_at = datetime(2024, 4, 2, 1)
    return dict(
        response_id=response_id,
        run_date=day,
        fetched_at=fetched_at,
        http_status=200,
        body=body,
    )


def generate_corrupted_texts(text, count):
    """Yield copies of ``text`` with up to three random insertions, replacements or deletions."""
    rng = random.Random(len(text))
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(corrupted) + 1)
            noise = rng.choice(["", "", *"{}[]\",:\\'01.-e \t", "null", "NaN"])
            corrupted = corrupted[:pos] + noise + corrupted[pos + rng.randint(0, 1) :]
        yield corrupted


def strict_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def expected_trade(text):
    document = strict_json(text)
    trade = document.get("data", document) if isinstance(document, dict) else None
    field_types = {"t": int, "s": str, "T": int, "m": bool}
    if not isinstance(trade, dict) or any(
        type(trade.get(k)) is not v for k, v in field_types.items()
    ):
        return None
    amounts = [str(trade.get(key)) for key in "pq"]
    if not all(
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text) for text in amounts
    ):
        return None
    price, quantity = map(float, amounts)
    if (
        math.isinf(price)
        or math.isinf(quantity)
        or not 0 <= trade["T"] <= 253402300799999
    ):
        return None
    return trade["t"], trade["s"], price, quantity, trade["T"], trade["m"]


def test_parses_trade_with_or_without_envelope(spark):
    payloads = [
        json.dumps(TRADE),
        json.dumps({"stream": "solusdt@trade", "data": TRADE}),
    ]
    messages = make_input_df(
        spark,
        "trade_messages",
        [make_message(1, text, TRADE_TIME_MS + 875) for text in payloads],
    )
    ingested_at = "2024-04-02T08:15:31+00:00"
    tick = (
        1,
        88,
        "SOLUSDT",
        150.25,
        4.0,
        601.0,
        TRADE_TIME_MS,
        iso(TRADE_TIME_MS),
        False,
        ingested_at,
    )
    assert_same_rows(normalize_trades(messages), [tick, tick])


def test_malformed_trades_report_rejection_reason(spark):
    reasons = {
        "": "payload is empty",
        json.dumps(TRADE) + "}": "payload is not valid JSON",
        json.dumps(TRADE | {"data": None}): "trade is not a JSON object",
        json.dumps(TRADE | {"m": 0}): "'m' is missing or not a boolean",
        json.dumps(
            TRADE | {"T": TRADE_TIME_MS * 1000}
        ): "'T' is outside the years 1970 to 9999",
    }
    messages = make_input_df(
        spark,
        "trade_messages",
        [make_message(1, text, TRADE_TIME_MS) for text in reasons],
    )
    assert_same_rows(
        reject_malformed_trades(messages).select("payload", "reason"), reasons.items()
    )


def test_fuzzed_trade_messages_match_strict_parser(spark):
    originals = [
        TRADE,
        {"stream": "x", "data": TRADE | {"route": [{"t": 0}, "a"]}, "id": 1},
    ]
    payloads = [
        text
        for original in originals
        for text in generate_corrupted_texts(json.dumps(original), 15_000)
    ]
    messages = make_input_df(
        spark,
        "trade_messages",
        [make_message(*row, TRADE_TIME_MS) for row in enumerate(payloads)],
    )
    expected = [
        (n, *trade) for n, trade in enumerate(map(expected_trade, payloads)) if trade
    ]
    ticks = normalize_trades(messages).drop(
        "quote_qty", "trade_time_utc", "ingested_at"
    )
    assert 1000 < len(expected) < 10_000
    assert_same_rows(ticks, expected)


def test_fuzzed_market_pages_match_strict_parser(spark):
    coin = {
        "id": "a",
        "symbol": "b",
        "name": "c",
        "current_price": 1.5,
        "market_cap": 20,
    }
    page = [
        coin | {"last_updated": "now"},
        coin | {"roi": {"x": [1]}, "total_supply": "many"},
    ]
    payloads = list(generate_corrupted_texts(json.dumps(page), 20_000))

    def is_valid_page(coins):
        records = coins if isinstance(coins, list) else [None]
        required_keys = ("id", "symbol", "name")
        values = (
            isinstance(coin, dict) and coin.get(key)
            for coin in records
            for key in required_keys
        )
        return all(isinstance(value, str) for value in values)

    valid_pages = [
        (n, coins)
        for n, coins in enumerate(map(strict_json, payloads))
        if is_valid_page(coins)
    ]
    responses = make_input_df(
        spark, "market_responses", [make_response(*row) for row in enumerate(payloads)]
    )
    markets = normalize_markets(responses).select("response_id", "coin_id")
    assert_same_rows(
        markets,
        [
            (response_id, coin["id"])
            for response_id, coins in valid_pages
            for coin in coins
        ],
    )


def test_sentiment_selects_only_record_matching_run_date(spark):
    def make_record(day, value):
        return {
            "value": value,
            "value_classification": "Greed",
            "timestamp": str(to_epoch_ms(day) // 1000),
        }

    body = json.dumps(
        {"data": [make_record("2024-04-03", "70"), make_record("2024-04-02", "3")]}
    )
    rows = [make_response(1, body), make_response(2, body, date(2024, 4, 1))]
    responses = make_input_df(spark, "sentiment_responses", rows)
    expected = (
        "2024-04-02",
        3,
        "Greed",
        "2024-04-02T00:00:00+00:00",
        "2024-04-02T01:00:00+00:00",
    )
    assert_same_rows(sentiment_for_dates(responses), [expected])


def test_feed_error_propagates_to_rejection_reason(spark):
    body = json.dumps({"data": [], "metadata": {"error": "try later"}})
    scanned = scan_sentiment_payloads(
        make_input_df(spark, "sentiment_responses", [make_response(1, body)])
    )
    assert scanned.first().reason == "feed error: try later"


def test_duplicate_json_key_does_not_affect_other_records(spark):
    valid = json.dumps(
        {"value": "3", "value_classification": "Fear", "timestamp": "86400"}
    )
    history = ", ".join(
        ['{"x": 1, "x": 2}', valid, json.dumps(valid), f"[{valid}]", "7", "null"]
    )
    rows = [make_response(1, f'{{"data": [{history}]}}')]
    records = normalize_sentiment(make_input_df(spark, "sentiment_responses", rows))
    assert_same_rows(records.select("position", "score"), [(1, 3)])


def test_market_cap_is_null_on_bigint_overflow(spark):
    caps = ["9.223372036854775808e18", "9223372036854775807", "9e18"]
    coins = [
        f'{{"id": "a", "symbol": "b", "name": "c", "market_cap": {cap}}}'
        for cap in caps
    ]
    markets = normalize_markets(
        make_input_df(
            spark, "market_responses", [make_response(1, f"[{','.join(coins)}]")]
        )
    )
    assert_same_rows(
        markets.select("market_cap_usd"), [[None], [2**63 - 1], [9 * 10**18]]
    )
