"""Strategies for partitioning daily series into the tiles that ``correlation`` processes.

Each tile has one or two distinct ``block`` values. A single-block tile compares all pairs within
the block; a two-block tile compares all pairs across the two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode_outer,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from tickmart.functions.numbers import integer_divide
from tickmart.operators.correlation import to_matrix
from tickmart.operators.ordered import with_global_row_index, with_exclusive_cumsum
from tickmart.session import checkpoint

SERIES_PER_BLOCK = 1024

_SIGNATURE_BITS = 30
# Well above the floating-point error of an angle, so pruning never drops a qualifying pair.
_ANGLE_MARGIN = 1e-5
_BLOCK_SUMMARY_SCHEMA = (
    "block long, first_day int, last_day int, centre array<double>, radius double"
)


def all_pairs_tiles(
    query_df: DataFrame, other_df: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles that pair each series in ``query_df`` with every series in both inputs.

    Series are hash-partitioned into blocks, and each tile holds a pair of blocks. The result is
    exact, and the cost scales with the number of query series times the total number of series.
    """

    def assign_blocks(series_df: DataFrame, first_block: int) -> tuple[DataFrame, int]:
        num_blocks = max(math.ceil(series_df.count() / block_size), 1)
        block_id = first_block + pmod(xxhash64("id"), lit(num_blocks))
        return series_df.withColumn("block", block_id), first_block + num_blocks

    query_df, num_query_blocks = assign_blocks(query_df, 0)
    other_df, total_blocks = assign_blocks(other_df, num_query_blocks)
    num_partners = when(col("block") < num_query_blocks, total_blocks).otherwise(
        num_query_blocks
    )
    tile_id = least("block", "partner") * total_blocks + greatest("block", "partner")
    replicated_df = query_df.union(other_df).withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    return replicated_df.withColumn("tile", tile_id).drop("partner")


def random_projection_tiles(
    series_df: DataFrame, num_signatures: int, tile_size: int
) -> DataFrame:
    """Assign each series to ``num_signatures`` tiles of up to ``tile_size`` similar series.

    Series are sorted by the sign bits of random projections and split into fixed-size chunks, so a
    common signature spreads over several tiles instead of one skewed tile. The cost is linear.
    """

    @pandas_udf("array<bigint>")
    def compute_signatures(days: pd.Series, values: pd.Series) -> pd.Series:
        matrix, calendar = to_matrix(days, values)
        centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
        rngs = (np.random.default_rng(day % 2**32) for day in calendar)
        hyperplanes = np.array(
            [rng.normal(size=num_signatures * _SIGNATURE_BITS) for rng in rngs]
        )
        sign_bits = (centred @ hyperplanes > 0).reshape(
            len(centred), num_signatures, _SIGNATURE_BITS
        )
        return pd.Series(list(sign_bits @ (1 << np.arange(_SIGNATURE_BITS))))

    signatures_df = series_df.withColumn(
        "signatures", compute_signatures("days", "values")
    ).select(
        *series_df.columns, posexplode_outer("signatures").alias("order", "signature")
    )
    sort_keys = ["signature", xxhash64("id", "order"), "id"]
    indexed_df = with_exclusive_cumsum(
        signatures_df, ["order"], sort_keys, place=lit(1)
    )
    tile_id = xxhash64("order", integer_divide("place", tile_size))
    return indexed_df.select(
        *series_df.columns, lit(0).alias("block"), tile_id.alias("tile")
    )


def neighbourhood_tiles(
    series_df: DataFrame, neighbourhoods_df: DataFrame, tile_size: int
) -> DataFrame:
    """Build tiles that pair the series within each small neighbourhood.

    Neighbourhoods are given as (``centre``, ``id``) rows. They are packed into tiles of about
    ``tile_size`` series and are never split across tiles.
    """
    grouped_df = neighbourhoods_df.groupBy("centre").agg(collect_set("id").alias("ids"))
    offsets_df = with_exclusive_cumsum(grouped_df, [], ["centre"], place=size("ids"))
    tile_id = integer_divide("place", tile_size).alias("tile")
    members_df = offsets_df.select(tile_id, explode("ids").alias("id")).distinct()
    return series_df.join(members_df, "id").withColumn("block", lit(0))


def candidate_pair_tiles(
    series_df: DataFrame, threshold: float, min_overlap_days: int, block_size: int
) -> DataFrame:
    """Build tiles for all pairs that may reach ``threshold`` and do not yet share a ``group``.

    Large sets of series with the same group and days get dedicated blocks; the rest are pooled and
    sorted by their days. A block pair is pruned if all its series are in one group, its date ranges
    overlap too little, or its series have identical days and the bounding cones are too far apart.
    The last rule follows from the triangle inequality, since the correlation of such series is the
    cosine of the angle between them. When nothing can be pruned, as with uncorrelated series, the
    number of tiles is still quadratic.
    """
    blocked_df = _block_similar_series(series_df, block_size)

    def value_if_constant(col_name: str) -> Column:
        return when(F.min(col_name) == F.max(col_name), F.min(col_name)).alias(col_name)

    summary_df = blocked_df.groupBy("block").applyInPandas(
        _summarize_block, _BLOCK_SUMMARY_SCHEMA
    )
    summary_df = summary_df.join(
        blocked_df.groupBy("block").agg(
            value_if_constant("group"), value_if_constant("days")
        ),
        "block",
    )
    summary_df = with_global_row_index(checkpoint(summary_df), ["block"], "number")
    partner_index = explode(sequence(lit(0), "number")).alias("number")
    block_pairs_df = summary_df.select(struct("*").alias("a"), partner_index).join(
        summary_df.select(struct("*").alias("b"), "number"), "number"
    )
    overlap_days = expr(
        "least(a.last_day, b.last_day) - greatest(a.first_day, b.first_day) + 1"
    )
    cosine = expr(
        "aggregate(zip_with(a.centre, b.centre, (x, y) -> x * y), 0D, (s, x) -> s + x)"
    )
    min_angle = acos(greatest(least(cosine, lit(1)), lit(-1))) - expr(
        "a.radius + b.radius"
    )
    below_threshold = expr("a.days = b.days") & (
        min_angle > math.acos(threshold) + _ANGLE_MARGIN
    )
    is_pruned = (
        expr("a.group = b.group") | (overlap_days < min_overlap_days) | below_threshold
    )
    tile_blocks_df = block_pairs_df.where(~is_pruned.eqNullSafe(True)).select(
        (shiftleft("a.number", 32) + col("b.number")).alias("tile"),
        explode(array_distinct(array("a.block", "b.block"))).alias("block"),
    )
    return blocked_df.drop("group").join(tile_blocks_df, "block")


def _block_similar_series(series_df: DataFrame, block_size: int) -> DataFrame:
    keyed_df = checkpoint(series_df.withColumn("cell", xxhash64("group", "days")))
    large_cells_df = (
        keyed_df.groupBy("cell").count().where(col("count") >= block_size / 2)
    )
    dedicated_pools_df = checkpoint(
        large_cells_df.select("cell", col("cell").alias("pool"))
    )
    pooled_df = keyed_df.join(dedicated_pools_df, "cell", "left").fillna({"pool": 0})
    sort_keys = [col("days")[0], xxhash64("days"), "group", "id"]
    indexed_df = with_exclusive_cumsum(pooled_df, ["pool"], sort_keys, place=lit(1))
    block_id = xxhash64("pool", integer_divide("place", block_size))
    return checkpoint(indexed_df.select(*series_df.columns, block_id.alias("block")))


def _summarize_block(block: pd.DataFrame) -> pd.DataFrame:
    """Return a block's date range and the bounding cone of its normalized series."""
    matrix, calendar = to_matrix(block["days"], block["values"])
    with np.errstate(all="ignore"):
        vectors = matrix - matrix.mean(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        centre = vectors.sum(axis=0) / np.linalg.norm(vectors.sum(axis=0))
        radius = np.nan_to_num(
            np.arccos((vectors @ centre).clip(-1, 1)).max(), nan=np.pi
        )
    day_range = int(calendar[0]), int(calendar[-1])
    return pd.DataFrame(
        [(block["block"].iloc[0], *day_range, np.nan_to_num(centre), radius)]
    )
