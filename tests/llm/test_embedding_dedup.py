"""Test that LSH embedding deduplication finds the same edges and clusters as brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, lit, when

from tests.llm.corpus import EMBEDDING_SCHEMA, find_component_roots, table
from tests.support import assert_same_rows
from tickmart.llm.buckets import TILE_KEYS, label_components, tile_mixed_buckets
from tickmart.llm.embedding_dedup import PStableLSH, find_near_duplicate_vectors


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = find_component_roots(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, degree, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, degree in zip(ids.tolist(), degrees)
    ]


def test_clusters_match_brute_force_with_edge_case_rows(spark):
    rng = np.random.default_rng(0)
    centre, x_axis, y_axis = np.eye(16)[:3]
    vectors = [
        *rng.normal(size=(100, 16)),
        *(centre + rng.normal(0, 0.002, (80, 16))),
        *(centre + rng.normal(0, 0.035, (80, 16))),
        *(
            np.cos(angle) * x_axis + np.sin(angle) * y_axis
            for angle in 0.19 * np.arange(12)
        ),
        *[-centre] * 60,
        -5 * centre,
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in zip(ids, vectors)]
    rows += [
        (1000, centre.tolist(), 1),
        (1001, centre.tolist(), 1),
        (1001, centre.tolist(), 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None] * 16,
        [float("nan")] * 16,
        [float("inf")] * 16,
    ] * 2
    invalid_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 2000)
    ]
    invalid_rows += [
        (3000, [1.0], None),
        (3001, [1.0], None),
        (None, centre.tolist(), 0),
    ]
    extreme_rows = [(4000, [1e300, 0.0], 2), (4001, [1e-300], 2)]
    embeddings_df = table(
        spark,
        f"{EMBEDDING_SCHEMA}, kept string, node long",
        rows + invalid_rows + extreme_rows,
    )
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, vectors_per_block=32),
        brute_force_dedup(rows)
        + [(row[0], 0, row[0], True) for row in invalid_rows]
        + [(4000, 1, 4000, True), (4001, 1, 4000, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, EMBEDDING_SCHEMA)).collect() == []


def test_lsh_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs():
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(2000, 32, 2))).Q
    vectors = basis[:, :, 0]
    orthogonal = basis[:, :, 1]
    hash_vectors = PStableLSH().keys
    similar = 0.98 * vectors + np.sqrt(1 - 0.98**2) * orthogonal
    assert (hash_vectors(vectors) == hash_vectors(similar)).any(axis=1).mean() >= 0.999
    assert (hash_vectors(vectors) == hash_vectors(orthogonal)).any(
        axis=1
    ).mean() <= 0.002


def test_tiles_are_bounded_and_cover_each_cross_class_pair_once(spark):
    classes = {node: 0 if node < 300 else node for node in range(330)}
    rows = [(node, 1, class_id) for node, class_id in classes.items()] + [
        (1, 2, 0),
        (2, 2, 0),
    ]
    members_df = table(spark, "node long, bucket long, class long", rows)
    side_aggs = (
        collect_list(when(col(side), col("node"))) for side in ("on_left", "on_right")
    )
    pair_counts = Counter()
    tiles_df = tile_mixed_buckets(members_df, lit(1), 10)
    for *_, left, right in tiles_df.groupBy(*TILE_KEYS).agg(*side_aggs).collect():
        assert max(len(left), len(right)) <= 25
        pair_counts.update(
            {(min(a, b), max(a, b)) for a in left for b in right if a != b}
        )
    assert pair_counts == Counter(
        pair for pair in combinations(classes, 2) if pair[1] >= 300
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_label_components_matches_reference(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(label_components(20, src, dst))) == find_component_roots(
        range(20), edges
    )
