"""Tests that each named query returns the same results as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    RAW_TABLE_FEED_SQL,
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
)
from tickmart.plans import jobs, streams
from tickmart.plans.catalog import has_reference_sql, named_queries, get_reference_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_reference_sql(name)]
STREAM_QUERIES = [
    name for name in QUERIES_WITH_SQL if QUERIES[name].__module__ == streams.__name__
]
JOB_QUERIES = [
    name for name in QUERIES_WITH_SQL if QUERIES[name].__module__ == jobs.__name__
]
BATCH_CASES = [
    (name, folder)
    for name in QUERIES_WITH_SQL
    if name not in STREAM_QUERIES
    for folder in (
        "tiny_folder" if name in JOB_QUERIES else "small_folder",
        "odd_folder",
    )
]


def compare(spark, name, folder):
    result = QUERIES[name](spark, folder)
    assert_matches_sql(result, connect_duckdb(folder), get_reference_sql(name))
    plan = get_physical_plan(result)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected batch cases concurrently, since small jobs leave most cores idle."""
    items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            (name, folder): pool.submit(
                compare, spark, name, request.getfixturevalue(folder)
            )
            for name, folder in (item.callspec.params["case"] for item in items)
        }


@pytest.mark.parametrize("case", BATCH_CASES, ids="-".join)
def test_batch_query(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_streaming_query(spark, odd_folder, name):
    compare(spark, name, odd_folder)


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("reject_malformed_trades", "malformed_messages"),
        ("reject_bad_responses", "failed_responses"),
    ],
)
def test_every_rejected_record_has_a_reason(spark, folder, name, statement):
    rejected_df = QUERIES[name](spark, folder)
    assert_matches_sql(
        rejected_df.drop("reason"), connect_duckdb(folder), get_reference_sql(statement)
    )
    assert all(row.reason for row in rejected_df.collect())


def test_fact_has_single_load_timestamp(spark, folder):
    fact_df = QUERIES["fact_trades"](spark, folder)
    assert_matches_sql(
        fact_df.drop("loaded_at"),
        connect_duckdb(folder),
        get_reference_sql("fact_rows"),
    )
    assert len({row.loaded_at for row in fact_df.collect()} - {None}) == 1


def test_incremental_refresh_matches_full_build_on_updated_tables(spark, odd_folder):
    updated_table_sql = {
        "raw_trades": f"FROM raw_trades UNION ALL FROM ({get_reference_sql('load_new_trades')})",
        "raw_markets": get_reference_sql("load_markets"),
        "raw_sentiment": get_reference_sql("load_sentiment"),
    }
    fact_df = jobs.incremental_fact_refresh(spark, odd_folder)
    assert_matches_sql(
        fact_df,
        connect_duckdb(odd_folder, updated_table_sql),
        get_reference_sql("fact_rows"),
    )


def test_fact_from_feeds_matches_full_build_on_landed_rows(spark, tiny_folder):
    fact_df = jobs.feeds_to_fact(spark, tiny_folder)
    assert_matches_sql(
        fact_df,
        connect_duckdb(tiny_folder, RAW_TABLE_FEED_SQL),
        get_reference_sql("fact_rows"),
    )
