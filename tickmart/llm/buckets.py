"""Compare hash bucket members without materializing pairs or loading a whole bucket in one task.

Both near-duplicate operators work in two steps. First, each node is compared with one leader, which
assigns a dense cluster of any size to one class in linear time. Then all pairs in the same bucket
but different classes are compared in bounded-size tiles. No pair is missed or stored as a row.

Joins on a bucket or leader read checkpointed tables, so that adaptive query execution can split
the skewed partitions of hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from tickmart.session import checkpoint

TILE_KEYS = ("bucket", "left_block", "right_block")


def filter_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Drop (``node``, ``bucket``) rows in singleton buckets and add the bucket ``size``."""
    sizes = (
        memberships.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    return checkpoint(
        memberships.join(checkpoint(sizes).hint("shuffle_hash"), "bucket")
    )


def choose_leaders(memberships: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``leader``, the most central node that it shares a bucket with.

    Centrality is the total size of a node's buckets, which favours the original in a group of
    near-duplicates. A node may be its own leader.
    """
    centrality = memberships.groupBy("node").agg(F.sum("size").alias("standing"))
    scored = memberships.select("node", "bucket").join(centrality, "node")
    rank_key = struct("standing", col("node").alias("leader"))
    bucket_leaders = checkpoint(
        scored.groupBy("bucket").agg(F.max(rank_key).alias("best"))
    )
    candidates = memberships.select("node", "bucket").join(
        bucket_leaders.hint("shuffle_hash"), "bucket"
    )
    return checkpoint(
        candidates.groupBy("node").agg(F.max("best")["leader"].alias("leader"))
    )


def tile_mixed_buckets(
    members: DataFrame, cost: Column, cost_per_block: int
) -> DataFrame:
    """Replicate (``node``, ``bucket``, ``class``) rows to the tiles where they are compared.

    Members of a bucket's largest class are inner and the rest are outer. Both are hash-partitioned
    into blocks of about ``cost_per_block``. A tile pairs an outer block (``on_left``) with itself,
    a later outer block or an inner block (``on_right``). Any two members of different classes are
    compared in exactly one tile, and a single-class bucket produces no tiles.
    """
    costs = members.groupBy("bucket", "class").agg(F.sum(cost).alias("cost"))
    inner_cost = F.max("cost")
    outer_cost = F.sum("cost") - F.max("cost")
    layouts = costs.groupBy("bucket").agg(
        max_by("class", "cost").alias("inner_class"),
        ceil(outer_cost / cost_per_block).cast("int").alias("n_outer"),
        ceil(inner_cost / cost_per_block).cast("int").alias("n_inner"),
        (F.sum("cost") <= cost_per_block).alias("one_tile"),
    )
    layouts = checkpoint(layouts.where("n_outer > 0"))
    is_inner = (col("class") == col("inner_class")) & ~col("one_tile")
    member_hash = F.hash("node", "bucket")
    block = when(is_inner, col("n_outer") + pmod(member_hash, "n_inner")).otherwise(
        pmod(member_hash, "n_outer")
    )
    n_replicas = col("n_outer") + when(is_inner | col("one_tile"), 0).otherwise(
        col("n_inner")
    )
    replicated_df = (
        members.join(layouts.hint("shuffle_hash"), "bucket")
        .withColumn("own", block)
        .withColumn("other", explode(sequence(lit(0), n_replicas - 1)))
    )
    return replicated_df.select(
        *members.columns,
        least("own", "other").alias("left_block"),
        greatest("own", "other").alias("right_block"),
        (col("own") <= col("other")).alias("on_left"),
        (col("own") >= col("other")).alias("on_right"),
    )


def map_tiles(
    df: DataFrame,
    schema: str,
    compute: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
) -> DataFrame:
    """Call ``compute`` with batches of complete tiles and the row slice of each tile.

    Most tiles have two or three rows, so the overhead of one call per tile, as in
    ``applyInArrow``, would far exceed the cost of the comparisons.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) != 0 for key in TILE_KEYS], axis=0
            )
            starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
            carryover = [batch[starts[-1] :]]
            if starts[-1]:
                yield compute(
                    batch[: starts[-1]], [slice(*bounds) for bounds in pairwise(starts)]
                )
        for last_tile in carryover:
            yield compute(last_tile, [slice(0, last_tile.num_rows)])

    return (
        df.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
        .mapInArrow(process_batches, schema)
    )


def iter_candidate_pairs(
    batch: pa.RecordBatch, tiles: list[slice]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's left and right row indices, and a mask of the pairs to compare."""
    on_left, on_right, classes = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("on_left", "on_right", "class")
    )
    is_diagonal = batch["left_block"].to_numpy() == batch["right_block"].to_numpy()
    for tile in tiles:
        left = tile.start + on_left[tile].nonzero()[0]
        right = tile.start + on_right[tile].nonzero()[0]
        compare = np.less if is_diagonal[tile.start] else np.not_equal
        yield left, right, compare(classes[left, None], classes[right])


def label_components(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each row with the lowest index in its connected component, given the edge list."""
    roots = np.arange(n_rows)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
