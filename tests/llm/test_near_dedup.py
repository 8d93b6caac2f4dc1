"""Test DartMinHash weighted Jaccard estimates and duplicate clusters against brute force."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    replace_random_words,
    find_component_roots,
    generate_text,
    read_table_rows,
    table,
)
from tests.support import assert_same_rows
from tickmart.llm import queries
from tickmart.llm.darts import (
    WeightedSets,
    dart_signatures,
    weighted_jaccard,
    weighted_shingles,
)
from tickmart.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def shingles(text):
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def brute_force_dedup(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    roots = find_component_roots(shingle_sets, edges)
    cluster_sizes = Counter(roots.values())
    return [
        (doc_id, root, cluster_sizes[root], doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_weighted_shingle_similarity_matches_reference():
    texts = [
        *EDGE_CASE_TEXTS[4:],
        "A b",
        "a  B",
        "a b c d e f",
        "x " * 40,
        "x " * 9 + "a b c d e",
    ]
    shingle_sets = weighted_shingles(pa.array(texts), 5)
    for (i, left), (j, right) in combinations(enumerate(map(shingles, texts)), 2):
        assert weighted_jaccard(shingle_sets[i], shingle_sets[j]) == pytest.approx(
            similarity(left, right)
        )


@pytest.mark.parametrize("elements", [1, 7, 300, 5000])
def test_signature_match_rate_estimates_weighted_jaccard(elements):
    rng, n_pairs = np.random.default_rng(elements), 40
    element_ids = np.repeat(
        np.sort(rng.integers(0, 2**63, (n_pairs, elements), np.uint64)), 2, axis=0
    )
    weights = rng.uniform(1, 4, element_ids.shape)
    sets = WeightedSets(
        element_ids.ravel(), weights.ravel(), np.arange(2 * n_pairs + 1) * elements
    )
    signatures = dart_signatures(sets, 192)
    exact_jaccard = np.array(
        [weighted_jaccard(sets[2 * i], sets[2 * i + 1]) for i in range(n_pairs)]
    )
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - exact_jaccard
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.045


def test_signatures_are_independent_of_batching():
    texts = [generate_text(i, 3**i) for i in range(9)] + [""]
    batched = dart_signatures(weighted_shingles(pa.array(texts), 5), 192)
    unbatched = [
        dart_signatures(weighted_shingles(pa.array([text]), 5), 192)[0]
        for text in texts
    ]
    assert (batched == unbatched).all()


def test_duplicate_clusters_match_brute_force(spark):
    tight_base = generate_text("original", 200)
    loose_base = generate_text("loose", 200)
    prefix = generate_text("passage", 80)
    edit_chain = [generate_text("chain", 200)]
    for step in range(10):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    boundary_words = generate_text("boundary", 104).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[tight_base] * 30,
        *(replace_random_words(tight_base, seed, 1) for seed in range(60)),
        *(replace_random_words(loose_base, seed, 2 + seed % 3) for seed in range(60)),
        *(f"{prefix} {generate_text(seed, 5 + seed)}" for seed in range(40)),
        *edit_chain,
        *(" ".join(boundary_words[:n_words]) for n_words in (104, 84, 67)),
        generate_text("long", 30_000),
        replace_random_words(generate_text("long", 30_000), 0, 300),
    ]
    texts_by_id = dict(
        zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts)
    )
    docs_df = table(spark, f"{TEXT_SCHEMA}, digest int, kept int", texts_by_id.items())
    assert_same_rows(
        find_near_duplicates(docs_df, bytes_per_block=80_000),
        brute_force_dedup(texts_by_id),
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in "abc")
    expected = [
        (1, text_a, "x"),
        (1, text_b, "x"),
        (None, text_c, "x"),
        (7, None, "x"),
        (8, " ", None),
    ]
    duplicates = [
        (1, text_a, "x"),
        (2, replace_random_words(text_a, 0, 1), "y"),
        (None, text_a, "y"),
        (7, None, "x"),
    ]
    docs_df = table(spark, f"{TEXT_SCHEMA}, row_key string", duplicates + expected)
    assert_same_rows(drop_near_duplicates(docs_df), expected)


def test_query_matches_brute_force(spark, tiny_folder):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_folder, "documents")
    }
    expected = [
        (doc_id, root, is_canonical)
        for doc_id, root, _, is_canonical in brute_force_dedup(texts)
    ]
    assert_same_rows(queries.duplicate_documents(spark, tiny_folder), expected)
