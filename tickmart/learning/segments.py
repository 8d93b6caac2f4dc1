"""K-means segmentation of coins by market cap, volume and volatility."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from tickmart.analytics.returns import with_daily_return
from tickmart.functions.numbers import finite_or_null, integer_divide
from tickmart.operators.ordered import with_global_row_index
from tickmart.session import checkpoint

NUM_CLUSTERS = 5
MIN_RETURNS = 10

_FEATURES = ("log_cap", "log_volume", "volatility")
# K-means has converged once an iteration lowers the cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-4
# Round distances so that floating-point differences count as ties.
_DISTANCE_DIGITS = 12


def coin_profiles(staged_markets: DataFrame) -> DataFrame:
    """Compute log mean cap, log mean volume and return volatility for coins with enough history."""
    return (
        with_daily_return(staged_markets)
        .groupBy("coin_id")
        .agg(
            avg("market_cap_usd").alias("cap"),
            avg("total_volume_usd").alias("volume"),
            stddev_samp("daily_return").alias("volatility"),
            count("daily_return").alias("returns"),
        )
        .where(f"cap > 0 AND volume > 0 AND returns >= {MIN_RETURNS}")
        .selectExpr(
            "coin_id", "ln(cap) AS log_cap", "ln(volume) AS log_volume", "volatility"
        )
    )


def cluster_coins(
    staged_markets: DataFrame, n_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add a ``cluster_id`` to the coin profiles, using k-means on features scaled to unit variance.

    Lloyd's algorithm starts from equal-sized market cap bands and iterates while the cost falls, so
    the result is never worse than the bands. An empty cluster is reseeded with the coin furthest
    from its centroid, which then stays pinned to it. Cluster ids increase with market cap.
    """
    profiles = checkpoint(coin_profiles(staged_markets))
    features = [zeroifnull(finite_or_null(name)) for name in _FEATURES]
    n_coins, *scales = profiles.agg(count("*"), *map(stddev_pop, features)).first()
    point = array(
        *(feature / (scale or 1.0) for feature, scale in zip(features, scales))
    )
    points = checkpoint(
        _assign_market_cap_bands(profiles, n_coins, n_clusters).withColumn(
            "point", point
        )
    )
    assignments = points
    pinned_coins = {}
    cost = math.inf
    while True:
        centroids, new_cost = _compute_centroids_and_cost(assignments)
        if empty_ids := sorted(set(range(min(n_coins, n_clusters))) - set(centroids)):
            candidates = _assign_to_nearest_centroid(
                points, centroids, pinned_coins
            ).where(~col("coin_id").isin(list(pinned_coins)))
            furthest = candidates.orderBy(desc("distance"), "coin_id").first()
            pinned_coins[furthest.coin_id], centroids[empty_ids[0]] = (
                empty_ids[0],
                furthest.point,
            )
        elif new_cost >= cost * (1 - _CONVERGENCE_TOLERANCE):
            break
        cost = new_cost
        assignments = _assign_to_nearest_centroid(points, centroids, pinned_coins)
    ids_by_cap = sorted(centroids, key=lambda cluster: (centroids[cluster][0], cluster))
    rank = array_position(lit(ids_by_cap).cast("array<int>"), col("cluster_id")) - 1
    return assignments.select(*profiles.columns, rank.cast("int").alias("cluster_id"))


def _assign_market_cap_bands(
    profiles: DataFrame, n_coins: int, n_bands: int
) -> DataFrame:
    """Split coins into near-equal bands by market cap; the first bands take the remainder."""
    size, remainder = divmod(n_coins, n_bands)
    row_index = col("place")
    band = when(
        row_index < remainder * (size + 1), integer_divide(row_index, size + 1)
    ).otherwise(integer_divide(row_index - remainder, max(size, 1)))
    indexed_df = with_global_row_index(profiles, ["log_cap", "coin_id"], "place")
    return indexed_df.withColumn("cluster_id", band.cast("int")).drop("place")


def _compute_centroids_and_cost(
    assignments: DataFrame,
) -> tuple[dict[int, list[float]], float]:
    """Return the centroid of each non-empty cluster and the within-cluster sum of squares."""
    coords = [col("point")[index] for index in range(len(_FEATURES))]
    cost = count("*") * sum(map(var_pop, coords))
    rows = (
        assignments.groupBy("cluster_id").agg(array(*map(avg, coords)), cost).collect()
    )
    return {cluster: centroid for cluster, centroid, _ in rows}, sum(
        row[2] for row in rows
    )


def _assign_to_nearest_centroid(
    banded_df: DataFrame,
    centroids: dict[int, list[float]],
    pinned_coins: dict[str, int],
) -> DataFrame:
    """Assign each unpinned coin to its nearest centroid, preferring its initial band on ties."""

    def build_candidate(cluster: int) -> Column:
        distance = sum(
            (col("point")[axis] - x) ** 2 for axis, x in enumerate(centroids[cluster])
        )
        leaves_band = (col("cluster_id") != cluster).alias("leaves_band")
        rounded = F.round(distance, _DISTANCE_DIGITS).alias("distance")
        return struct(rounded, leaves_band, lit(cluster).alias("cluster"))

    overrides = (
        when(col("coin_id") == coin, cluster) for coin, cluster in pinned_coins.items()
    )
    return banded_df.withColumn(
        "nearest", array_min(array(*map(build_candidate, centroids)))
    ).withColumns(
        {
            "cluster_id": coalesce(*overrides, "nearest.cluster"),
            "distance": col("nearest.distance"),
        }
    )
