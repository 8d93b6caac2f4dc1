"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Vectors are partitioned into shards. A shard stores a posting for every component under the term
(dimension, sign), with the component's uniformly quantised magnitude as its impact. Postings with
the same term and impact form a segment, and segments are sorted by descending impact.

A search adds segments to its accumulators in that order. The error in a vector's partial score,
from both unprocessed postings and quantisation, is at most the query's norm times the norm of the
vector's residual. A query terminates early once that bound puts all but a few vectors below its
k-th best exact score. Those candidates are rescored in integers, so the result matches brute force.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from tickmart.llm.batches import split_by_cost
from tickmart.llm.ragged import as_lists, as_matrix, lengths_to_offsets
from tickmart.llm.vectors import as_doubles, is_finite
from tickmart.operators.selection import top_per_key
from tickmart.session import checkpoint

VECTORS_PER_SHARD = 4096
QUERIES_PER_BLOCK = 4096
IMPACT_LEVELS = 16

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18
_QUERIES_PER_BATCH = 128
_PAIRS_PER_BATCH = 1 << 14
# A query terminates once its candidate count is at most this multiple of k.
_RESCORED_PER_RESULT = 16
# Bounds are computed in doubles and widened by this fraction of the maximum possible score.
_ROUNDING_TOLERANCE = 1e-6

_INDEX_SCHEMA = (
    "shard long, width long, step long, ids array<long>, components array<long>,"
    " impacts array<int>, dimensions array<int>, signs array<int>, sizes array<int>,"
    " postings array<int>"
)


def quantise(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Quantise embeddings to one integer ``vector`` per ``vec_id`` using ``floor(scale * x)``.

    Rows are dropped if their id or ``embedding`` is null, a component is null or non-finite, or
    their norm is so large that a score could overflow 64 bits. Duplicate ids keep the
    lexicographically smallest vector. Other columns are ignored.
    """
    scaled = transform(as_doubles("embedding"), lambda component: component * scale)
    df = embeddings.select(col("vec_id").cast("long"), scaled.alias("vector"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    is_valid = col("vec_id").isNotNull() & is_finite(col("vector"))
    df = df.where(is_valid & (squared_norm < _MAX_SQUARED_NORM))
    min_vector = F.min(transform("vector", lambda component: floor(component)))
    return checkpoint(df.groupBy("vec_id").agg(min_vector.alias("vector")))


def build_impact_index(
    vectors: DataFrame,
    vectors_per_shard: int = VECTORS_PER_SHARD,
    levels: int = IMPACT_LEVELS,
) -> DataFrame:
    """Build an index of quantised vectors, with one row per shard, that can be saved as a table."""

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        matrix = as_matrix(rows["vector"].combine_chunks())
        return pa.table(
            {"shard": [key[0]], **Shard.of(rows["vec_id"], matrix, levels).as_row()}
        )

    sharded_df = _assign_hash_buckets(vectors, "shard", vectors_per_shard)[0]
    return checkpoint(
        sharded_df.groupBy("shard").applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` per quantised query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by ascending id. A query returns all vectors if there are fewer than ``k``, and
    no rows if there are none. When dimensions differ, the shorter vector is zero-padded.

    Each (query block, shard) pair is joined into one row, so task memory is bounded and nothing is
    broadcast. Only each query's top ``k`` per shard are shuffled for the final ranking.
    """
    bucketed_df, n_blocks = _assign_hash_buckets(queries, "block", queries_per_block)
    blocks_df = bucketed_df.groupBy("block").agg(
        collect_list(struct("vec_id", "vector")).alias("asked")
    )
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    blocks_df = blocks_df.withColumn(
        "shard", explode(expr(f"sequence(0L, {last_shard}L)"))
    )
    shards_df = index.withColumn(
        "block", explode(expr(f"sequence(0L, {n_blocks - 1}L)"))
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard.from_row(batch, row)
                query_block = batch["asked"][row].values
                for chunk in split_by_cost(
                    np.ones(len(query_block)), _QUERIES_PER_BATCH
                ):
                    ids, vectors = query_block[chunk].flatten()
                    yield shard.best(ids.to_numpy(), as_matrix(vectors), k, skip_own_id)

    pairs_df = shards_df.hint("merge").join(blocks_df, ["shard", "block"])
    candidates_df = pairs_df.mapInArrow(
        search_shards, "query_id long, vec_id long, score long"
    )
    top_k_df = top_per_key(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class Shard:
    """Vectors and their posting segments. Segment ``s`` holds ``sizes[s]`` indices into ``ids``."""

    width: int
    step: int
    ids: np.ndarray
    components: np.ndarray
    impacts: np.ndarray
    dimensions: np.ndarray
    signs: np.ndarray
    sizes: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, levels: int) -> Shard:
        """Index integer vectors. Impacts are in units of ``step``; zero impacts are omitted."""
        step = max(-(-int(np.abs(vectors).max(initial=0)) // levels), 1)
        quantised = np.rint(vectors / step).astype(np.int32)
        vector_idx, dimensions = np.nonzero(quantised)
        signed_impacts = quantised[vector_idx, dimensions]
        keys = (
            np.abs(signed_impacts) * np.int64(vectors.shape[1]) + dimensions
        ) * 2 + (signed_impacts > 0)
        order = np.argsort(-keys, kind="stable")
        _, first, sizes = np.unique(-keys, return_index=True, return_counts=True)
        arrays = (
            np.abs(signed_impacts[first]),
            dimensions[first],
            np.sign(signed_impacts[first]),
            sizes,
            vector_idx[order],
        )
        int32_arrays = (values.astype(np.int32) for values in arrays)
        return cls(
            vectors.shape[1], step, np.asarray(ids), vectors.ravel(), *int32_arrays
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> Shard:
        """Deserialise a shard from one row of the index."""
        width, step, *lists = (batch[field.name][row] for field in fields(cls))
        return cls(
            width.as_py(), step.as_py(), *(cell.values.to_numpy() for cell in lists)
        )

    def as_row(self) -> dict[str, pa.Array]:
        """Serialise the shard to single-row Arrow columns."""
        return {
            name: (
                as_lists(value, [0, len(value)])
                if np.ndim(value)
                else pa.array([value])
            )
            for name, value in vars(self).items()
        }

    @property
    def vectors(self) -> np.ndarray:
        """The exact vectors, for rescoring."""
        return self.components.reshape(len(self.ids), self.width)

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` vectors in this shard, with exact scores."""
        queries = np.pad(queries, ((0, 0), (0, self.width)))[:, : self.width]
        vector_idx, query_idx = self.possible_members(queries, k + skip_own_id)
        if skip_own_id:
            not_self = self.ids[vector_idx] != query_ids[query_idx]
            vector_idx = vector_idx[not_self]
            query_idx = query_idx[not_self]
        scores = self._exact_scores(vector_idx, queries, query_idx)
        order = np.lexsort((self.ids[vector_idx], -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < k]
        columns = [
            query_ids[query_idx[top_k]],
            self.ids[vector_idx[top_k]],
            scores[top_k],
        ]
        return pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector and query indices of the top-k candidates that remain after pruning."""
        k = min(k, len(self.ids))
        residuals = self.vectors.astype(np.float64)
        margins = _ROUNDING_TOLERANCE * np.linalg.norm(residuals, axis=1)
        weights = np.ascontiguousarray(queries.T, np.float64)
        active = np.arange(len(queries))
        accumulators = np.zeros((len(self.ids), len(queries)))
        offsets = lengths_to_offsets(self.sizes)
        candidates = []
        for impact in range(self.impacts.max(initial=1), 0, -1):
            for segment in np.flatnonzero(self.impacts == impact):
                vector_idx = self.postings[offsets[segment] : offsets[segment + 1]]
                value = float(self.signs[segment]) * impact * self.step
                accumulators[vector_idx] += value * weights[self.dimensions[segment]]
                residuals[vector_idx, self.dimensions[segment]] -= value
            residual_norms = np.linalg.norm(residuals, axis=1) + margins
            # Bounds are too loose to be worth checking until the median residual norm has halved.
            if (
                impact > 1
                and np.median(residual_norms)
                > np.median(margins) / _ROUNDING_TOLERANCE / 2
            ):
                continue
            upper_bounds = accumulators + np.outer(
                residual_norms, np.linalg.norm(weights, axis=0)
            )
            is_candidate = upper_bounds >= self._floors(
                accumulators, queries[active], k
            )
            is_done = (is_candidate.sum(axis=0) <= _RESCORED_PER_RESULT * k) | (
                impact == 1
            )
            vector_idx, columns = np.nonzero(is_candidate[:, is_done])
            candidates.append((vector_idx, active[is_done][columns]))
            active = active[~is_done]
            accumulators = accumulators.compress(~is_done, axis=1)
            weights = weights.compress(~is_done, axis=1)
            if not len(active):
                break
        return tuple(np.concatenate(parts) for parts in zip(*candidates))

    def _floors(
        self, accumulators: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's ``k``-th best exact score."""
        top_k = np.argpartition(accumulators.T, -k, axis=1)[:, -k:]
        query_idx = np.repeat(np.arange(len(queries)), k)
        return (
            self._exact_scores(top_k.ravel(), queries, query_idx)
            .reshape(-1, k)
            .min(axis=1)
        )

    def _exact_scores(
        self, vector_idx: np.ndarray, queries: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(vector_idx), np.int64)
        for chunk in split_by_cost(np.ones(len(vector_idx)), _PAIRS_PER_BATCH):
            scores[chunk] = np.einsum(
                "ij,ij->i", self.vectors[vector_idx[chunk]], queries[query_idx[chunk]]
            )
        return scores


def _assign_hash_buckets(
    df: DataFrame, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Hash rows by id into buckets of about ``bucket_size``; return them and the bucket count."""
    n_buckets = max(-(-df.count() // bucket_size), 1)
    bucket = pmod(xxhash64("vec_id"), lit(n_buckets))
    return df.select("vec_id", "vector", bucket.alias(bucket_col)), n_buckets
