"""Test that score-at-a-time search matches brute force and terminates early."""

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import EMBEDDING_SCHEMA, table
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan
from tickmart.llm import queries
from tickmart.llm.impact_search import Shard, build_impact_index, quantise, search_top_k


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        rows += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return rows


@pytest.mark.parametrize("largest", [0, 1, 40, 10**8])
@pytest.mark.parametrize("density", [0.1, 1.0])
def test_shard_top_k_matches_brute_force(largest, density):
    rng = np.random.default_rng(largest)
    matrix = rng.integers(-largest, largest + 1, (400, 12)) * (
        rng.random((400, 12)) < density
    )
    actual = Shard.of(np.arange(400), matrix, 16).best(
        np.arange(20), matrix[:20], 3, True
    )
    expected = brute_force_top_k(dict(enumerate(matrix.tolist())), range(20), 3)
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_search_terminates_before_reading_low_impact_postings():
    matrix = np.floor(32 * np.random.default_rng(0).standard_normal((3000, 64))).astype(
        np.int64
    )
    shard = Shard.of(np.arange(3000), matrix, 32)
    assert (np.diff(shard.impacts) <= 0).all()
    # Fill the lowest-impact segments with an out-of-range index so that reading them raises.
    shard.postings[shard.sizes[shard.impacts > 1].sum() :] = 3000
    indices, _ = shard.possible_members(matrix[:50], 5)
    assert len(indices) < 0.03 * 50 * 3000


@pytest.mark.usefixtures("many_partitions")
def test_handles_edge_case_rows_across_shards_and_blocks(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(0, 0.3, (60, 4)).tolist()))
    vectors |= {vec_id: [0.5] * 4 for vec_id in range(60, 90)}
    vectors |= {90: [], 91: [0.0] * 4, 92: [-0.001], 93: [1.0] * 6}
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan")],
        [float("-inf")],
        [1e300],
        [2e7],
    ]
    rows = [
        *vectors.items(),
        (5, vectors[5]),
        (93, [2.0]),
        (None, [9.0]),
        *enumerate(invalid_vectors, 100),
    ]
    quantised_df = quantise(
        table(spark, f"{EMBEDDING_SCHEMA}, vector int, shard int", rows)
    )
    result_df = search_top_k(
        build_impact_index(quantised_df, 20),
        quantised_df,
        5,
        True,
        queries_per_block=40,
    )
    int_vectors = {
        vec_id: [int(np.floor(256 * x)) for x in vector]
        for vec_id, vector in vectors.items()
    }
    assert_same_rows(result_df, brute_force_top_k(int_vectors, int_vectors, 5))
    assert not [
        node
        for node in ("Cartesian", "NestedLoop")
        if node in get_physical_plan(result_df)
    ]


@pytest.mark.parametrize(
    ("count", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, 65536), (1, 1, 0, 65536)])]
)
def test_fewer_vectors_than_k(spark, count, expected):
    vectors_df = quantise(
        table(spark, EMBEDDING_SCHEMA, [(vec_id, [1.0]) for vec_id in range(count)])
    )
    assert_same_rows(
        search_top_k(build_impact_index(vectors_df), vectors_df, 5, True), expected
    )


def test_query_matches_reference_sql(spark, small_folder):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{small_folder}/embeddings.parquet'"
    )
    reference_sql = queries.get_reference_sql("nearest_vectors")
    assert_matches_sql(
        queries.nearest_vectors(spark, small_folder), connection, reference_sql
    )
