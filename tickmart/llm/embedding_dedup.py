"""Near-duplicate embedding detection with p-stable LSH, verified by exact cosine similarity.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance. Each
hash table projects vectors onto a few Gaussian directions and bins every projection, so nearby
vectors usually share a bucket. See Datar et al., "Locality-Sensitive Hashing Scheme Based on
p-Stable Distributions" (2004).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tickmart.llm import buckets
from tickmart.llm.batches import split_by_cost
from tickmart.llm.ragged import as_matrix, rows_as_lists
from tickmart.llm.vectors import as_doubles, is_finite
from tickmart.llm.words import splitmix64_mix
from tickmart.operators.components import connected_components
from tickmart.session import checkpoint

VECTORS_PER_BLOCK = 512

_VECTORS_PER_BATCH = 2048
# Prevents rounding error from putting two vectors just below the similarity threshold in a clique.
_CLIQUE_MARGIN = 1e-9


@dataclass(frozen=True)
class PStableLSH:
    """LSH with enough tables for a false negative rate of ``miss_chance`` at ``least_cosine``.

    The bin width is ``width_in_radii`` times the maximum match distance. Each additional projection
    per table cuts random collisions by about two thirds, but requires more tables.
    """

    least_cosine: float = 0.98
    projections: int = 12
    width_in_radii: float = 6.0
    miss_chance: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.least_cosine < 1:
            raise ValueError("least_cosine must lie between 0 and 1")

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        ratio = self.width_in_radii
        boundary_prob = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
        collision_prob = math.erf(ratio / math.sqrt(2)) - boundary_prob
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(collision_prob**self.projections))
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute each unit vector's bucket key in each hash table."""
        n_hashes = self.tables * self.projections
        bin_width = self.width_in_radii * math.sqrt(2 - 2 * self.least_cosine)
        rng = np.random.default_rng(self.seed)
        offsets = rng.random(n_hashes)
        # Sampled last and row by row, so zero-padding a vector does not change its keys.
        directions = rng.standard_normal((unit_vectors.shape[1], n_hashes))
        bins = (
            np.floor(unit_vectors @ directions / bin_width + offsets)
            .astype(np.int64)
            .view(np.uint64)
        )
        salted = splitmix64_mix(
            bins + splitmix64_mix(np.arange(n_hashes, dtype=np.uint64))
        )
        return (
            salted.reshape(len(unit_vectors), self.tables, self.projections)
            .sum(axis=2)
            .view(np.int64)
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    lsh: PStableLSH = PStableLSH(),
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Match rows with the same ``label`` whose ``embedding`` similarity meets ``lsh.least_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    A row has no matches if its id or label is null, or its vector is null, zero or has a null or
    non-finite component. Repeated rows count as ordinary duplicates. Shorter vectors are treated as
    zero-padded. Other columns are ignored.

    Identical vectors are hashed once. Vectors within half the threshold angle of the same leader
    form a clique, so their matches are counted without pairwise comparison.
    """
    vector = as_doubles("embedding")
    is_valid = is_finite(vector) & exists(vector, lambda component: component != 0)
    is_valid &= col("vec_id").isNotNull() & col("label").isNotNull()
    label = col("label").cast("string")
    digest = unhex(sha2(to_json(struct(label.alias("l"), vector.alias("v"))), 256))
    columns = {"vec_id": col("vec_id").cast("long"), "label": label, "vector": vector}
    vectors_df = checkpoint(
        embeddings.select(
            *(column.alias(name) for name, column in columns.items()),
            when(is_valid, digest).alias("digest"),
        )
    )
    valid_df = vectors_df.where(col("digest").isNotNull())
    nodes_df = checkpoint(_hashed_nodes(valid_df, lsh))
    components_df = checkpoint(
        _link_nodes(nodes_df, lsh.least_cosine, vectors_per_block)
    )
    linked_df = valid_df.join(components_df.hint("shuffle_hash"), "digest")
    invalid_df = vectors_df.where(col("digest").isNull()).selectExpr(
        "vec_id", "0L", "vec_id"
    )
    result_df = linked_df.select("vec_id", "n_links", "component_id").union(invalid_df)
    return result_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _to_unit_vectors(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    matrix = as_matrix(vectors, width)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hashed_nodes(df: DataFrame, lsh: PStableLSH) -> DataFrame:
    """Deduplicate to one ``node`` per label and vector, with its row count and bucket ``keys``."""

    def compute_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for chunk in split_by_cost(np.ones(len(vectors)), _VECTORS_PER_BATCH):
                yield rows_as_lists(lsh.keys(_to_unit_vectors(vectors[chunk])))

    distinct_df = df.groupBy("digest", "label", "vector").agg(
        F.min("vec_id").alias("least_id"), count("*").alias("copies")
    )
    nodes_df = distinct_df.withColumn("node", monotonically_increasing_id())
    return nodes_df.withColumn("keys", arrow_udf(compute_keys, "array<long>")("vector"))


def _link_nodes(
    nodes_df: DataFrame, min_cosine: float, vectors_per_block: int
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each ``digest``."""
    exploded_df = nodes_df.select(
        "node", "label", posexplode("keys").alias("table", "key")
    )
    collisions_df = buckets.filter_shared_buckets(
        exploded_df.select(
            "node", "table", xxhash64("label", "table", "key").alias("bucket")
        )
    )
    cliques_df = checkpoint(
        _assign_cliques(buckets.choose_leaders(collisions_df), nodes_df, min_cosine)
    )
    members_df = collisions_df.drop("size").join(
        cliques_df.select("node", "class"), "node"
    )
    tiles_df = buckets.tile_mixed_buckets(members_df, lit(1), vectors_per_block)
    cross_clique_df = buckets.map_tiles(
        tiles_df.join(
            nodes_df.select("node", "label", "copies", "vector", "keys"), "node"
        ),
        "node long, root long, n_links long",
        lambda batch, tiles: _compare_tiles(batch, tiles, min_cosine),
    )
    edges_df = checkpoint(
        cross_clique_df.union(cliques_df.select("node", "class", "n_links"))
    )
    link_counts_df = edges_df.groupBy("node").agg(
        F.sum("n_links").alias("to_other_nodes")
    )
    roots_df = connected_components(edges_df.select("node", "root"))
    node_stats_df = checkpoint(
        nodes_df.join(link_counts_df, "node", "left")
        .join(roots_df, "node", "left")
        .select(
            "digest",
            "least_id",
            coalesce("root", "node").alias("root"),
            (col("copies") - 1 + zeroifnull("to_other_nodes")).alias("n_links"),
        )
    )
    component_ids_df = checkpoint(
        node_stats_df.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    return node_stats_df.join(component_ids_df.hint("shuffle_hash"), "root").drop(
        "root", "least_id"
    )


def _assign_cliques(
    leaders_df: DataFrame, nodes_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each ``node`` with its clique's minimum node (``class``) and in-clique ``n_links``."""

    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        width = max(
            vectors.value_lengths().to_numpy().max(initial=1)
            for vectors in (left, right)
        )
        return pa.array(
            np.einsum(
                "ij,ij->i",
                _to_unit_vectors(left, width),
                _to_unit_vectors(right, width),
            )
        )

    pivots_df = nodes_df.select(
        col("node").alias("leader"), col("vector").alias("pivot")
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _CLIQUE_MARGIN
    is_near_leader = arrow_udf(cosine, "double")("vector", "pivot") >= half_angle_cosine
    assignments_df = checkpoint(
        leaders_df.join(nodes_df.select("node", "copies", "vector"), "node")
        .join(pivots_df, "leader")
        .select(
            "node",
            "copies",
            when(is_near_leader, col("leader"))
            .otherwise(-1 - col("node"))
            .alias("clique"),
        )
    )
    totals_df = assignments_df.groupBy("clique").agg(
        F.min("node").alias("class"), F.sum("copies").alias("all")
    )
    joined_df = assignments_df.join(
        checkpoint(totals_df).hint("shuffle_hash"), "clique"
    )
    return joined_df.select(
        "node", "class", (col("all") - col("copies")).alias("n_links")
    )


def _compare_tiles(
    batch: pa.RecordBatch, tiles: list[slice], min_cosine: float
) -> pa.RecordBatch:
    """Return the match count and local component root for each row with matches in its tile.

    A pair is counted only in the first hash table where it collides.
    """
    unit_vectors = _to_unit_vectors(batch["vector"])
    keys = as_matrix(batch["keys"])
    nodes, copies, tables = (
        batch[name].to_numpy() for name in ("node", "copies", "table")
    )
    labels = batch["label"].dictionary_encode().indices.to_numpy()
    roots = nodes.copy()
    n_links = np.zeros(len(nodes), np.int64)
    for tile, (left, right, is_match) in zip(
        tiles, buckets.iter_candidate_pairs(batch, tiles)
    ):
        is_match &= unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if not is_match.any():
            continue
        earlier_keys = keys[:, : tables[tile.start]]
        is_match &= (earlier_keys[left, None] != earlier_keys[right]).all(axis=2)
        is_match &= labels[left, None] == labels[right]
        left_idx, right_idx = is_match.nonzero()
        if len(left_idx):
            n_links[left] += is_match @ copies[right]
            n_links[right] += copies[left] @ is_match
            endpoints = left[left_idx] - tile.start, right[right_idx] - tile.start
            roots[tile] = nodes[tile][
                buckets.label_components(tile.stop - tile.start, *endpoints)
            ]
    has_links = n_links > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }
    )
