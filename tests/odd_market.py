"""Generate a small market dataset of edge cases and write it to a data folder.

All data is synthetic test data, including the deliberately corrupted payloads and values.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

from tests.rows import (
    iso,
    make_message,
    to_epoch_ms,
    make_snapshot,
    make_tick,
    write_table,
)

PAIRS = {
    "BTCUSDT": "bitcoin",
    "ETHUSDT": "ethereum",
    "SOLUSDT": "solana",
    "LOSTUSDT": "unlisted",
}
EDGE_CASE_SYMBOLS = ["btcusdt", "BTCUSDT ", "", "a/b=c%2F", "éthusdt", "X" * 300, "007"]
COINS = {
    "bitcoin": "btc",
    "ethereum": "eth",
    "solana": "SOL",
    "Bitcoin": "btc",
    "": "nil",
    "münze-😀": "mün",
    "münze-～": "mün",
    "pegged": "peg",
    "tab\tand|bar": "eth",
}
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    "[]",
    "{}",
    '{"data": null}',
    '{"data": [1]}',
    '{"result": null, "id": 1}',
]
TRADE_EDGE_CASES = {
    "t": [None, "7", 7.0, 7.5, 2**63, True, -(2**63)],
    "T": [
        None,
        "1704067200000",
        1704067200000.0,
        -1,
        1704067200000000,
        0,
        253402300799999,
    ],
    "s": [None, 5, ["BTCUSDT"]],
    "m": [None, 1, "true"],
    "p": [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "1d",
        True,
        [1],
        100,
        1e2,
        "-3",
        "0",
        ".5",
    ],
    "q": ["n/a", {"v": 1}, "0", -2, "1E+1"],
}
RAW_TICK_EDGE_CASES = {
    "trade_id": [None, -5, -64, 0, 2**62, 2**63 - 1],
    "symbol": [None, *EDGE_CASE_SYMBOLS],
    "price": [None, nan, inf, -inf, 0.0, -1.0, 1000.0, 50.0, 1e-9],
    "quantity": [None, nan, inf, 0.0, -0.5, 1e9],
    "quote_qty": [None, nan, -inf],
    "trade_time_ms": [-1, 0, 1704067200000000, 253402300799999, 2**63 - 1, -(2**63)],
    "trade_time_utc": [
        "",
        "2024-01-01",
        "2024-01-01 10:00:00",
        "2024-01-01T25:00:00+00:00",
        "2024-02-30T10:00:00+00:00",
        "2024-1-2T3:04:05.000000+00:00",
        "2024-01-01T23:30:00-05:00",
    ],
    "is_buyer_maker": [None],
    "ingested_at": [
        "",
        "yesterday",
        "2024-01-02T03:00:00+00:00",
        "2024-01-09T00:00:00+00:00",
    ],
}
SNAPSHOT_EDGE_CASES = {
    "coin_id": [None],
    "symbol": [None, "new"],
    "name": [None, "", "Renamed", "é" * 150],
    "current_price_usd": [None, nan, inf, 0.0, -4.0],
    "market_cap_usd": [None, 0, -10, 5000, 2**63 - 1],
    "total_volume_usd": [None, 0, 2**63 - 1],
    "high_24h_usd": [None, nan],
    "total_supply": [inf],
    "ingested_date": [None, "", "2024-02-30", "2024-1-5", "2024-01-05 ", "2025-01-02"],
    "ingested_at": [
        None,
        "",
        "2024-01-01T23:59:00+00:00",
        "2024-01-02T00:00:00.5+00:00",
    ],
}
COIN_EDGE_CASES = {
    "current_price": [None, "12.5", True, 0, 10**400],
    "market_cap": [2**63, 2**63 - 1, 1e30, -7.9, "9", 1.5e3],
    "market_cap_rank": [2**31, 3.99, {"rank": 1}],
    "last_updated": [17, None],
    "total_supply": ["unlimited", [1]],
}

_MIDNIGHTS = [
    to_epoch_ms("2024-01-01"),
    to_epoch_ms("2024-01-02"),
    to_epoch_ms("2024-01-04"),
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write all eight input tables."""
    rng = random.Random(seed)
    trades = _generate_trades(rng)
    loaded_trades = [
        trade for trade in trades if trade[2] < to_epoch_ms("2024-01-04")
    ] + _generate_hourly_trades(rng)
    tables = {
        "pair_coins": [
            {"symbol": pair, "coin_id": coin} for pair, coin in PAIRS.items()
        ],
        "raw_trades": _generate_raw_ticks(rng, loaded_trades, nulls=True),
        "landed_trades": _landed_ticks(rng, trades[len(trades) // 2 :]),
        "trade_messages": _generate_messages(rng, trades),
        "raw_markets": _snapshots(rng),
        "market_responses": _generate_market_responses(rng),
        "raw_sentiment": _generate_sentiment_scores(rng),
        "sentiment_responses": _generate_sentiment_responses(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder / f"{name}.parquet", name, rows)


def _generate_variants(
    rng: random.Random, rows: list[dict], edge_cases: dict[str, list]
) -> list[dict]:
    """Return a copy of a random row for each edge-case value, with its field set to that value."""
    return [
        rng.choice(rows) | {name: value}
        for name, values in edge_cases.items()
        for value in values
    ]


def _generate_trades(rng: random.Random) -> list[tuple]:
    """Generate (pair, id, time, price, quantity) around three midnights, skewed to one pair."""
    trades = []
    next_ids = {"BTCUSDT": 2**22 - 90, "ETHUSDT": 1, "SOLUSDT": 1, "PEGUSDT": 60}
    for midnight in _MIDNIGHTS:
        for pair in next_ids:
            time_ms = midnight - (600_000 if pair == "BTCUSDT" else 120_000)
            for _ in range(70 if pair == "BTCUSDT" else 12):
                time_ms += rng.choice([0, 0, 0, 1, 400, 1000, 60_000, 60_001])
                next_ids[pair] += rng.choice([1] * 12 + [2, 70])
                price = 100 + rng.randint(-28, 28) / 4
                trades.append(
                    (pair, next_ids[pair], time_ms, price, rng.randint(1, 400) / 8)
                )
    return trades


def _generate_hourly_trades(rng: random.Random) -> list[tuple]:
    """Generate two trades per hour for 30 hours, for a varying-price and a constant-price pair."""
    prices = {"SLOWUSDT": [9.5, 10.0, 11.0], "FLATUSDT": [0.1]}
    return [
        (
            pair,
            step,
            _MIDNIGHTS[0] + step * 1_800_000,
            rng.choice(prices[pair]),
            1.0 + step % 5,
        )
        for pair in prices
        for step in range(60)
    ]


def _generate_raw_ticks(
    rng: random.Random, trades: list[tuple], nulls: bool
) -> list[dict]:
    rows = [make_tick(*trade, is_buyer_maker=rng.random() < 0.5) for trade in trades]
    edge_cases = RAW_TICK_EDGE_CASES
    if nulls:
        edge_cases = {name: [None, *values] for name, values in edge_cases.items()}
    new_id_rows = [row | {"trade_id": row["trade_id"] + 5000} for row in rows]
    corrected = [row | {"price": row["price"] + 1} for row in rng.sample(rows, 10)]
    duplicates = rng.sample(rows, 10) + [rows[0]] * 40
    return (
        rows
        + corrected
        + duplicates
        + _generate_variants(rng, rows, edge_cases)
        + _generate_variants(rng, new_id_rows, edge_cases)
    )


def _landed_ticks(rng: random.Random, trades: list[tuple]) -> list[dict]:
    rows = _generate_raw_ticks(rng, trades, nulls=False)
    flushes = [(date(2024, 1, 2), 0), (date(2024, 1, 4), 0), (date(2024, 1, 4), 1)]
    return [row | dict(zip(("dt", "flush_hour"), rng.choice(flushes))) for row in rows]


def _generate_messages(rng: random.Random, trades: list[tuple]) -> list[dict]:
    events = [
        {
            "E": 1,
            "M": True,
            "s": s,
            "t": t,
            "T": time_ms,
            "p": str(p),
            "q": str(q),
            "m": False,
        }
        for s, t, time_ms, p, q in trades
    ]
    revisions = [
        event
        | rng.choice(
            [{}, {"p": "120"}, {"p": "0"}, {"q": "3"}, {"T": event["T"] + shift}]
        )
        for shift in (1, 60_000, 3_600_000, -86_400_000)
        for event in rng.sample(events, 15)
    ]
    variants = _generate_variants(rng, events, TRADE_EDGE_CASES)
    variants += _generate_variants(rng, events, {"s": EDGE_CASE_SYMBOLS})
    payloads = [
        json.dumps(
            event if rng.random() < 0.2 else {"stream": "x", "t": 1, "data": event}
        )
        for event in events + revisions + variants
    ]
    valid = payloads[0]
    payloads += [
        *MALFORMED_PAYLOADS,
        valid[:-1],
        valid + " x",
        valid + valid,
        f"[{valid}]",
        f" {valid}\n",
    ]
    send_times = [event["T"] for event in events + revisions]
    send_times += rng.choices(send_times, k=len(payloads) - len(send_times))
    delays = [-5, 0, 20, 20, 20, 300_000, 300_001, 2 * 86_400_000]
    ids = rng.sample(range(10 * len(payloads)), len(payloads))
    return [
        make_message(*row, time_ms + rng.choice(delays))
        for *row, time_ms in zip(ids, payloads, send_times)
    ]


def _snapshots(rng: random.Random) -> list[dict]:
    days = [
        date(2023, 12, 29) + timedelta(offset) for offset in range(27) if offset != 9
    ]
    rows = [
        make_snapshot(
            coin,
            day,
            100.0 if coin == "pegged" else 100 + rng.randint(-40, 40) / 8,
            symbol=ticker,
            market_cap_usd=rng.choice([5000, rng.randint(1, 10**12)]),
            total_volume_usd=rng.randint(1, 10**9),
            ingested_at=f"{day}T00:0{rng.randint(0, 3)}:00.250000+00:00",
        )
        for coin, ticker in COINS.items()
        for day in days
        if rng.random() < (0.4 if coin == "Bitcoin" else 0.98)
    ]
    reruns = [row | {"ingested_at": "2024-02-01T00:00:00+00:00"} for row in rows]
    variants = [
        _generate_variants(rng, source, SNAPSHOT_EDGE_CASES)
        for source in (rows, reruns)
    ]
    last_day_rows = [row for row in reruns if row["ingested_date"] == str(days[-1])]
    max_cap_rows = [row | {"market_cap_usd": 2**63 - 1} for row in last_day_rows]
    return rows + rng.sample(rows, 10) + variants[0] + variants[1] + max_cap_rows[:2]


def _generate_market_responses(rng: random.Random) -> list[dict]:
    def make_page() -> list[dict]:
        return [
            {"id": coin, "symbol": ticker, "name": coin.title(), "roi": {"name": None}}
            | {
                "current_price": rng.randint(720, 880) / 8,
                "market_cap": rng.randint(1, 99),
            }
            for coin, ticker in COINS.items()
        ]

    valid = json.dumps(make_page())
    missing_name = valid.replace('"name"', '"n"', 1)
    invalid_bodies = [
        valid[:-9],
        valid + "]",
        "[]",
        json.dumps(make_page()[0]),
        "[1]",
        "[null]",
        None,
        missing_name,
    ]
    attempts = [
        (day, 1, 200, json.dumps(make_page())) for day in (1, 1, 2, 4, 7, 7, 26, 27)
    ]
    attempts += [
        (7, 2, 200, json.dumps(_generate_variants(rng, make_page(), COIN_EDGE_CASES)))
    ]
    attempts += [(rng.choice([2, 28]), 1, 200, body) for body in invalid_bodies]
    attempts += [(26, 2, 429, valid), (28, 1, None, valid)]
    return [
        _make_response(rng, response_id, day, status, body) | {"page_no": page_no}
        for response_id, (day, page_no, status, body) in enumerate(attempts)
    ]


def _generate_sentiment_scores(rng: random.Random) -> list[dict]:
    labels = ["Fear", "Greed", "Neutral", "fear", " Greed", None]
    rows = [
        {
            "score_date": str(date(2023, 12, 29) + timedelta(offset)),
            "score": rng.randint(0, 100),
            "classification": rng.choice(labels),
            "ingested_at": rng.choice([iso(0), iso(1), None]),
        }
        for offset in [0, 1, 3, 3, 3, 5, 5, 8, 10, 11, 12, 12, 20]
    ]
    edge_cases = {
        "score": [None],
        "score_date": [None, "", "2024-13-01", "2024-1-3", "0000-01-01"],
    }
    null_score_row = rows[0] | {"score_date": "2024-01-04", "score": None}
    return [*rows, rows[0], null_score_row, *_generate_variants(rng, rows, edge_cases)]


def _generate_sentiment_responses(rng: random.Random) -> list[dict]:
    def make_body(day: int, **envelope: object) -> str:
        history = [
            {"value": str(rng.randint(0, 100)), "value_classification": "Fear"}
            | {
                "timestamp": str(
                    to_epoch_ms("2023-12-31") // 1000 + 86_400 * (day - age)
                )
            }
            for age in (0, 0, 1, 2)
        ]
        edge_cases = {
            "value": [7, "", "-1", "1.5", "1234567890", "007", "5\n"],
            "timestamp": [None, "1" * 12, "0"],
            "value_classification": [None, ""],
        }
        return json.dumps(
            {"data": [None, *_generate_variants(rng, history, edge_cases), *history]}
            | envelope
        )

    attempts = [
        (1, 200, make_body(1)),
        (2, 200, make_body(2, metadata={"error": None})),
        (2, 200, make_body(2, metadata={"error": ""})),
        (4, 200, make_body(4, metadata=None)),
        (5, 200, make_body(5, metadata={"error": "provisional"})),
        (5, 200, make_body(5, metadata={"error": False})),
        (7, 200, make_body(6)),
        (15, 500, make_body(15)),
        (15, 200, make_body(15, metadata="none")),
        (16, 200, make_body(16, data={})),
        (16, 200, make_body(16)[:-5]),
        (16, None, None),
    ]
    return [
        _make_response(rng, response_id, *attempt)
        for response_id, attempt in enumerate(attempts)
    ]


def _make_response(
    rng: random.Random, response_id: int, day: int, status: int, body: str
) -> dict:
    return {
        "response_id": response_id,
        "run_date": date(2024, 1, day),
        "fetched_at": datetime(2024, 1, day, 1, 0, 5, rng.choice([0, 0, 250_000])),
        "http_status": status,
        "body": body,
    }
