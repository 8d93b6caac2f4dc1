"""Tests for generic operators against brute force, with a hot key spanning many partitions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import collect_list, lag, spark_partition_id

from tests.support import assert_same_rows, get_physical_plan
from tickmart.functions.times import DAY_MS
from tickmart.operators.asof import asof_join
from tickmart.operators.components import connected_components
from tickmart.operators.ordered import (
    with_lookback_columns,
    with_global_row_index,
    with_exclusive_cumsum,
)
from tickmart.operators.selection import (
    broadcast_if_small,
    earliest_per_key,
    latest_per_key,
)
from tickmart.session import temporary_setting
from tickmart.sources.inputs import create_literal_df

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = {"key": "string", "step": "bigint", "amount": "bigint"}


@pytest.fixture
def skewed():
    rng = random.Random(3)
    keys = rng.choices(["hot", "a", "z", "rare"], [80, 10, 9, 1], k=400)
    return [(key, step, rng.randint(-5, 50)) for step, key in enumerate(keys)]


def with_preceding_amounts(rows):
    """Yield each row with the amounts of the preceding rows for the same key."""
    amounts_by_key = defaultdict(list)
    for key, step, amount in rows:
        yield (key, step, amount), list(amounts_by_key[key])
        amounts_by_key[key].append(amount)


def test_exclusive_cumsum(spark, skewed):
    totals = with_exclusive_cumsum(
        create_literal_df(spark, SCHEMA, skewed), ["key"], ["step"], sum="amount"
    )
    assert_same_rows(
        totals,
        [(*row, sum(preceding)) for row, preceding in with_preceding_amounts(skewed)],
    )


@pytest.mark.parametrize("rows_per_block", [1, 7, 1000])
def test_lookback_spans_block_boundaries(spark, skewed, rows_per_block):
    def collect_previous_five(window):
        return {"earlier": collect_list("amount").over(window.rowsBetween(-5, -1))}

    df = create_literal_df(spark, SCHEMA, reversed(skewed))
    result = with_lookback_columns(
        df, ["key"], ["step"], 5, collect_previous_five, rows_per_block
    )
    assert_same_rows(
        result,
        [(*row, preceding[-5:]) for row, preceding in with_preceding_amounts(skewed)],
    )


def test_hot_key_is_distributed_across_partitions(spark, skewed):
    def lag_amount(window):
        return {"seen": lag("amount").over(window)}

    df = create_literal_df(spark, SCHEMA, skewed)
    totals = with_exclusive_cumsum(df, ["key"], ["step"], seen="amount")
    for result in (
        totals,
        with_lookback_columns(df, ["key"], ["step"], 1, lag_amount, rows_per_block=5),
    ):
        rows = result.withColumn("task", spark_partition_id()).collect()
        assert max(Counter(row.task for row in rows).values()) < len(skewed) / 3


def test_ordered_operators_handle_empty_input(spark):
    empty_df = create_literal_df(spark, SCHEMA)
    assert with_global_row_index(empty_df, ["step"], "place").collect() == []
    assert (
        with_exclusive_cumsum(empty_df, ["key"], ["step"], sum="amount").collect() == []
    )


def test_ties_are_broken_by_remaining_columns_with_nulls_lowest(spark):
    rows = [
        ("a", 1, 5),
        ("a", 2, None),
        ("a", 2, -3),
        ("a", None, 9),
        (None, 1, 1),
        (None, 1, 1),
    ]
    versions = create_literal_df(spark, SCHEMA, rows)
    assert_same_rows(
        latest_per_key(versions, ["key"], ["step"]), [("a", 2, -3), (None, 1, 1)]
    )
    assert_same_rows(
        earliest_per_key(versions, ["key"], ["step"]), [("a", None, 9), (None, 1, 1)]
    )


def test_dataframe_over_broadcast_limit_uses_shuffle_join(spark):
    large_df = spark.range(100)
    keys_df = spark.range(10)
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Broadcast" in get_physical_plan(
            large_df.join(broadcast_if_small(keys_df, 10), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            large_df.join(broadcast_if_small(keys_df, 9), "id")
        )


def test_asof_join(spark):
    rng = random.Random(5)
    timestamps = [
        day * DAY_MS + offset
        for day in (0, 1, 2, 9)
        for offset in (0, 1, 500, DAY_MS - 1)
    ]
    events = [
        (rng.choice("aab"), rng.choice(timestamps[2:]), amount) for amount in range(30)
    ]
    probes = [
        (key, timestamp)
        for key in "abc"
        for timestamp in [None, *rng.choices(timestamps, k=9)]
    ]

    def find_latest_event(key, timestamp):
        candidates = [
            e[1:]
            for e in events
            if e[0] == key and timestamp is not None and e[1] <= timestamp
        ]
        return max(candidates, default=(None, None))

    probes_df = create_literal_df(spark, {"key": "string", "moment": "bigint"}, probes)
    events_df = create_literal_df(spark, SCHEMA, events)
    joined_df = asof_join(probes_df, events_df, "key", "moment", "step", ["amount"])
    expected = [(*probe, *find_latest_event(*probe)) for probe in probes]
    assert_same_rows(joined_df.select("key", "moment", "event.*"), expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(9).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (7, 7),
        (999, 999),
    ]
    components = connected_components(
        create_literal_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    expected = [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in range(101, 151)
    ]
    assert_same_rows(components, expected)
