"""Near-duplicate detection with DartMinHash LSH, verified by exact weighted Jaccard similarity.

Exact duplicates are collapsed into one node before any comparison. Nodes whose signatures match on
a band share a bucket, and ``buckets`` splits those into tiles of bounded size. Signatures only
generate candidate pairs: every edge is verified, and clusters are the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tickmart.llm import buckets
from tickmart.llm.batches import text_or_empty, split_by_bytes, with_text_columns
from tickmart.llm.darts import dart_signatures, weighted_jaccard, weighted_shingles
from tickmart.llm.ragged import as_lists, lengths_to_offsets
from tickmart.operators.components import connected_components
from tickmart.session import checkpoint

BYTES_PER_BLOCK = 4 << 20

# Minimum size counted for each text, so the byte budget also limits the rows per block.
_MIN_BYTES = 8 << 10
# Skip verifying pairs whose signature match count is more than this many standard errors below
# the count expected at the similarity threshold.
_STANDARD_ERRORS = 4.5
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LSHBanding:
    """Similarity threshold and LSH signature parameters for near-duplicate detection.

    With the defaults, the false negative rate is 1 in 17,000 at similarity 0.8 and 1 in 4 million
    at 0.85.
    """

    least_similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    @property
    def size(self) -> int:
        """Number of hash values in a signature, one byte each."""
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching signature positions for a pair to be verified."""
        threshold = self.least_similarity
        return self.size * threshold - _STANDARD_ERRORS * math.sqrt(
            self.size * threshold * (1 - threshold)
        )


def find_near_duplicates(
    documents: DataFrame,
    banding: LSHBanding = LSHBanding(),
    bytes_per_block: int = BYTES_PER_BLOCK,
) -> DataFrame:
    """Cluster documents transitively by the weighted Jaccard similarity of their full ``text``.

    Returns one row per input row with ``doc_id``, ``cluster_id`` (the minimum id in the cluster),
    ``cluster_size`` (the cluster's row count) and ``kept`` (whether the row has that minimum id).

    A null or blank text is clustered only with duplicates of its own row. Duplicate rows and ids
    are all returned. ``cluster_id`` is null only if every id in the cluster is null. Other columns
    are ignored.
    """
    doc_digests, clusters = _cluster_documents(documents, banding, bytes_per_block)
    clustered = doc_digests.join(clusters.hint("shuffle_hash"), "digest")
    is_canonical = col("doc_id").eqNullSafe(col("cluster_id"))
    return clustered.select(
        "doc_id", "cluster_id", "cluster_size", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame,
    banding: LSHBanding = LSHBanding(),
    bytes_per_block: int = BYTES_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum id, per ``find_near_duplicates`` cluster."""
    clusters = _cluster_documents(documents, banding, bytes_per_block)[1]
    canonical_keys = clusters.where("stays").select(
        _row_key(col("digest"), col("cluster_id"))
    )
    keyed_rows = documents.select(
        _row_key(_content_digest(), col("doc_id")), struct("*").alias("row")
    )
    # Duplicate rows are dropped before the shuffle, and the join reuses its partitioning.
    deduplicated = keyed_rows.dropDuplicates(["row_key"])
    return deduplicated.join(
        canonical_keys.hint("shuffle_hash"), "row_key", "semi"
    ).select("row.*")


def _content_digest() -> Column:
    """Hash the text for exact deduplication. Blank texts match only if their ids also match."""
    text = text_or_empty("text")
    blank_prefix = concat_ws("", lit("blank "), col("doc_id").cast("long"), lit(":"))
    prefix = when(text.rlike(r"(?U)[^\s\x1c-\x1f]"), "words:").otherwise(blank_prefix)
    return substring(unhex(sha2(concat(prefix, text), 256)), 1, 16).alias("digest")


def _row_key(digest: Column, doc_id: Column) -> Column:
    id_bytes = concat_ws("", doc_id.cast("long")).cast("binary")
    return concat(digest, id_bytes).alias("row_key")


def _cluster_documents(
    documents: DataFrame, banding: LSHBanding, bytes_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``digest``, and each digest's cluster assignment."""
    texts = documents.select(
        col("doc_id").cast("long"),
        _content_digest(),
        text_or_empty("text").alias("text"),
    )
    signatures = checkpoint(_compute_signatures(texts, banding))
    nodes = checkpoint(
        signatures.groupBy("digest", "n_bytes", "signature")
        .agg(F.min("doc_id").alias("least_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = connected_components(
        _find_duplicate_links(nodes, texts, banding, bytes_per_block)
    )
    labeled_nodes = checkpoint(
        nodes.join(components, "node", "left").select(
            "digest", "least_id", "copies", coalesce("root", "node").alias("root")
        )
    )
    canonical = F.min(struct(isnull("least_id").alias("unnamed"), "least_id", "digest"))
    cluster_stats = labeled_nodes.groupBy("root").agg(
        canonical.alias("first"), F.sum("copies").alias("cluster_size")
    )
    clusters = labeled_nodes.join(
        checkpoint(cluster_stats).hint("shuffle_hash"), "root"
    ).select(
        "digest",
        col("first.least_id").alias("cluster_id"),
        "cluster_size",
        (col("digest") == col("first.digest")).alias("stays"),
    )
    return signatures.select("doc_id", "digest"), clusters


def _compute_signatures(texts: DataFrame, banding: LSHBanding) -> DataFrame:
    """Replace ``text`` with ``n_bytes`` and ``signature`` (null for a text with no words)."""

    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for batch in batches:
            shingle_sets = weighted_shingles(batch, banding.shingle_words)
            signatures = [
                row.tobytes() for row in dart_signatures(shingle_sets, banding.size)
            ]
            yield (
                pa.array(
                    signatures, pa.binary(), mask=np.diff(shingle_sets.offsets) == 0
                ),
            )

    sized_texts = texts.withColumn(
        "n_bytes", greatest(octet_length("text"), lit(_MIN_BYTES))
    )
    return with_text_columns(
        sized_texts, "text", "signature binary", hash_batches
    ).drop("text")


def _find_duplicate_links(
    nodes: DataFrame, texts: DataFrame, banding: LSHBanding, bytes_per_block: int
) -> DataFrame:
    """Return enough edges to connect each component of verified near duplicates."""
    signatures = nodes.where(col("signature").isNotNull()).select("node", "signature")
    banded = signatures.withColumn(
        "band", explode(sequence(lit(0), lit(banding.bands - 1)))
    )
    band_bytes = substring(
        "signature", col("band") * banding.band_size + 1, banding.band_size
    )
    shared_buckets = buckets.filter_shared_buckets(
        banded.select("node", "band", xxhash64("band", band_bytes).alias("bucket"))
    )
    candidates = checkpoint(
        buckets.choose_leaders(shared_buckets).join(
            nodes.drop("signature", "copies"), "node"
        )
    )
    candidate_texts = checkpoint(_join_texts(candidates, texts))

    leader_edges = checkpoint(
        _verify_candidates(
            _leader_tiles(candidates, bytes_per_block), candidate_texts, banding
        )
    )
    classes = candidates.join(leader_edges, "node", "left").select(
        "node", "n_bytes", coalesce("partner", "node").alias("class")
    )
    members = shared_buckets.drop("size").join(classes, "node")
    tiles = buckets.tile_mixed_buckets(members, col("n_bytes"), bytes_per_block)
    candidate_tiles = buckets.map_tiles(
        tiles.drop("n_bytes").join(signatures, "node"),
        "bucket long, left_block int, right_block int, node long, partners array<long>",
        lambda batch, tiles: _find_candidate_partners(batch, tiles, banding),
    )
    return leader_edges.union(
        _verify_candidates(candidate_tiles, candidate_texts, banding)
    )


def _join_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each ``node`` to its ``text``. The join key includes the id to avoid hot-key skew."""
    node_keys = nodes.select("node", _row_key(col("digest"), col("least_id")))
    keyed_texts = texts.select("text", _row_key(col("digest"), col("doc_id")))
    joined = keyed_texts.join(node_keys.hint("shuffle_hash"), "row_key")
    return joined.select("node", "text").dropDuplicates(["node"])


def _leader_tiles(candidates: DataFrame, bytes_per_block: int) -> DataFrame:
    """Build tiles of a leader and a block of its followers, each paired only with the leader."""
    followers = candidates.where("node != leader")
    n_blocks = ceil(F.sum("n_bytes") / bytes_per_block).cast("int")
    leaders = checkpoint(followers.groupBy("leader").agg(n_blocks.alias("n_blocks")))
    follower_rows = followers.join(leaders.hint("shuffle_hash"), "leader").select(
        "leader", pmod(F.hash("node"), "n_blocks"), lit(0), "node", array("leader")
    )
    block_index = explode(sequence(lit(0), col("n_blocks") - 1))
    leader_rows = leaders.select(
        "leader", block_index, lit(0), "leader", array().cast("array<long>")
    )
    return follower_rows.union(leader_rows).toDF(*buckets.TILE_KEYS, "node", "partners")


def _find_candidate_partners(
    batch: pa.RecordBatch, tiles: list[slice], banding: LSHBanding
) -> pa.RecordBatch:
    """Return the rows in each tile's candidate pairs, with the ``partners`` to compare each to.

    A pair is emitted only for the first band on which its signatures match.
    """
    signature_bytes = b"".join(batch["signature"].to_pylist())
    signatures = np.frombuffer(signature_bytes, np.uint8).reshape(-1, banding.size)
    band_values = signatures.view(f"V{banding.band_size}")
    nodes = batch["node"].to_numpy()
    bands = batch["band"].to_numpy()
    pairs = [np.zeros((2, 0), np.int64)]
    for tile, (left, right, pair_mask) in zip(
        tiles, buckets.iter_candidate_pairs(batch, tiles)
    ):
        pair_mask &= (
            _count_signature_matches(signatures[left], signatures[right])
            >= banding.least_agreement
        )
        if pair_mask.any():
            left_indices, right_indices = pair_mask.nonzero()
            tile_pairs = np.stack([left[left_indices], right[right_indices]])
            for earlier_band in band_values.T[: bands[tile.start]]:
                tile_pairs = tile_pairs[
                    :, earlier_band[tile_pairs[0]] != earlier_band[tile_pairs[1]]
                ]
                if not tile_pairs.size:
                    break
            pairs.append(tile_pairs)
    source_rows, partner_rows = np.concatenate(pairs, axis=1)
    partner_lists = as_lists(
        nodes[partner_rows],
        lengths_to_offsets(np.bincount(source_rows, minlength=len(nodes))),
    )
    with_partners = batch.select([*buckets.TILE_KEYS, "node"]).append_column(
        "partners", partner_lists
    )
    return with_partners.take(np.union1d(source_rows, partner_rows))


def _count_signature_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching positions for every pair of a left and a right signature."""
    counts = np.zeros((len(left), len(right)), np.uint16)
    for start in range(0, len(left), 16):
        matches = left[start : start + 16, None] == right
        counts[start : start + 16] = matches.view(np.uint8).sum(axis=2, dtype=np.uint16)
    return counts


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, banding: LSHBanding
) -> DataFrame:
    """Return (``node``, ``partner``) edges that meet the threshold, skipping connected pairs."""

    def verify_batch(batch: pa.RecordBatch, _: list[slice]) -> pa.RecordBatch:
        nodes, first_rows = np.unique(batch["node"].to_numpy(), return_index=True)
        distinct_texts = batch["text"].take(first_rows)
        shingle_sets = []
        for chunk in split_by_bytes(distinct_texts):
            shingles = weighted_shingles(distinct_texts[chunk], banding.shingle_words)
            shingle_sets += [shingles[index] for index in range(len(shingles))]
        components, edges = np.arange(len(nodes)), []
        for source, partners in zip(
            nodes.searchsorted(batch["node"]), batch["partners"]
        ):
            targets = nodes.searchsorted(partners.values)
            while len(targets := targets[components[targets] != components[source]]):
                target, targets = targets[0], targets[1:]
                if (
                    weighted_jaccard(shingle_sets[source], shingle_sets[target])
                    >= banding.least_similarity - _ROUNDING_TOLERANCE
                ):
                    components[components == components[source]] = components[target]
                    edges.append((source, target))
        sources, targets = nodes[np.array(edges, np.int64).reshape(-1, 2).T]
        return pa.record_batch({"node": sources, "partner": targets})

    return buckets.map_tiles(
        tiles.join(texts, "node"), "node long, partner long", verify_batch
    )
