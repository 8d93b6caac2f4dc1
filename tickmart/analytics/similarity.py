"""Similarity of coin returns: nearest neighbours, co-movement groups and the market factor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    inline,
    lit,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from tickmart.functions.numbers import has_multiple_values
from tickmart.operators.components import connected_components
from tickmart.operators.correlation import spanning_links, strongest_partners, to_matrix
from tickmart.operators.selection import top_per_key
from tickmart.operators.tiles import (
    SERIES_PER_BLOCK,
    neighbourhood_tiles,
    all_pairs_tiles,
    random_projection_tiles,
    candidate_pair_tiles,
)
from tickmart.session import checkpoint
from tickmart.sources.inputs import create_literal_df

MIN_RETURN_DAYS = 30
PEER_COUNT = 5
CORRELATION_THRESHOLD = 0.8
SEARCH_PROJECTIONS = 8

# Candidates kept per reported peer. The extra candidates help the search find better neighbours.
_CANDIDATES_PER_PEER = 3
# The search has converged once an iteration updates at most this fraction of the reported peers.
_CONVERGENCE_FRACTION = 0.02
_GROUPING_PROJECTIONS = 2
# Block Lanczos settings: search directions per iteration, and the relative residual to stop at.
_LANCZOS_BLOCK_SIZE = 8
_RESIDUAL_TOLERANCE = 1e-13


def build_return_series(
    returns: DataFrame, min_days: int = MIN_RETURN_DAYS
) -> DataFrame:
    """Collect each coin's returns into one row, dropping series that are too short or constant."""
    point = struct(unix_date("market_date").alias("day"), "daily_return")
    return (
        returns.where(col("daily_return").isNotNull())
        .groupBy(col("coin_id").alias("id"))
        .agg(
            sort_array(collect_list(point)).alias("points"),
            has_multiple_values("daily_return").alias("moves"),
        )
        .where(col("moves") & (size("points") >= min_days))
        .selectExpr("id", "points.day AS days", "points.daily_return AS values")
    )


def similar_coins(
    returns: DataFrame,
    num_peers: int = PEER_COUNT,
    min_days: int = MIN_RETURN_DAYS,
    orders: int = SEARCH_PROJECTIONS,
    block_size: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Find each coin's ``num_peers`` approximate nearest neighbours by return correlation.

    Each coin is first compared with its ``block_size`` neighbours in ``orders`` random-projection
    orderings. NN-Descent then compares each coin's forward and reverse neighbours with each other
    until convergence (Dong et al., "Efficient K-Nearest Neighbor Graph Construction", 2011).
    Each iteration is linear in the number of coins. Coins left with too few peers, because few
    others share their dates, fall back to a brute-force search. Reported correlations are exact.
    """
    series = checkpoint(build_return_series(returns, min_days))
    num_candidates = _CANDIDATES_PER_PEER * num_peers

    def rank_neighbours(tiles: DataFrame, *previous_dfs: DataFrame) -> DataFrame:
        """Return each coin's top neighbours; ``is_new`` flags those not in ``previous_dfs``."""
        candidates = strongest_partners(tiles, num_candidates, min_days).withColumn(
            "is_new", lit(True)
        )
        for previous_df in previous_dfs:
            candidates = candidates.union(
                previous_df.drop("position").withColumn("is_new", lit(False))
            )
        deduplicated = candidates.groupBy("id", "partner").agg(
            F.max("correlation").alias("correlation"),
            bool_and("is_new").alias("is_new"),
        )
        return checkpoint(
            top_per_key(
                deduplicated, ["id"], [desc("correlation"), "partner"], num_candidates
            )
        )

    is_top_peer = col("position") <= num_peers
    neighbours = rank_neighbours(random_projection_tiles(series, orders, block_size))
    while (
        neighbours.where(is_top_peer)
        .agg(avg(col("is_new").cast("int")) > _CONVERGENCE_FRACTION)
        .first()[0]
    ):
        tiles = neighbourhood_tiles(
            series,
            _get_updated_neighbourhoods(neighbours, num_candidates),
            max(block_size, 4 * num_candidates),
        )
        neighbours = rank_neighbours(tiles, neighbours)
    complete_ids = neighbours.where(col("position") == num_peers).select("id")
    incomplete_df, complete_df = (
        series.join(complete_ids, "id", how) for how in ("anti", "semi")
    )
    if not incomplete_df.isEmpty():
        neighbours = rank_neighbours(
            all_pairs_tiles(incomplete_df, complete_df, block_size), neighbours
        )
    top_peers = neighbours.where(is_top_peer)
    return top_peers.selectExpr(
        "id AS coin_id", "position", "partner AS peer_id", "correlation"
    )


def comovement_groups(
    coin_returns: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    min_days: int = MIN_RETURN_DAYS,
    block_size: int = 2 * SERIES_PER_BLOCK,
) -> DataFrame:
    """Group coins into connected components, with edges between strongly correlated coins.

    The group id is the lowest coin id, and an isolated coin forms its own group. One missed edge
    could split a group, so the search is exact. Identical series are deduplicated, a linear pass
    over likely neighbours finds most edges, and all pairs not resolved by those edges or by proven
    bounds are then compared. Worst-case runtime is quadratic in the number of coins, but per-task
    memory is not.
    """
    series = checkpoint(build_return_series(coin_returns, min_days))
    unique_series = checkpoint(
        series.groupBy("days", "values").agg(F.min("id").alias("id"))
    )
    duplicate_edges = series.join(
        unique_series.withColumnRenamed("id", "partner"), ["days", "values"]
    )
    projection_tiles = random_projection_tiles(
        unique_series, _GROUPING_PROJECTIONS, block_size
    )
    initial_components = connected_components(
        spanning_links(projection_tiles, threshold, min_days)
    ).toDF("id", "root")
    grouped = unique_series.join(initial_components, "id", "left").withColumn(
        "group", coalesce("root", "id")
    )
    candidate_tiles = candidate_pair_tiles(
        grouped.drop("root"), threshold, min_days, block_size
    )
    edges = spanning_links(candidate_tiles, threshold, min_days).union(
        initial_components
    )
    members = connected_components(edges.union(duplicate_edges.select("id", "partner")))
    members = members.toDF("coin_id", "root")
    sizes = members.groupBy(col("root").alias("group_id")).agg(
        count("*").alias("others")
    )
    return (
        coin_returns.select("coin_id")
        .distinct()
        .join(members, "coin_id", "left")
        .withColumn("group_id", coalesce("root", "coin_id"))
        .join(sizes, "group_id", "left")
        .select("coin_id", "group_id", (zeroifnull("others") + 1).alias("group_size"))
    )


def market_factor(returns: DataFrame, min_days: int = MIN_RETURN_DAYS) -> DataFrame:
    """Compute each coin's loading on the first principal component of standardised returns.

    The factor is the leading eigenvector of the day-by-day Gram matrix. That matrix is never
    materialised: tasks multiply it by a few vectors, and each iteration collects one row per day.
    """
    series = checkpoint(build_return_series(returns, min_days))
    factor = create_literal_df(
        returns.sparkSession,
        {"days": "int", "weight": "double"},
        _compute_leading_factor(series),
    )
    # The dot product with standardised returns is their covariance with the factor, rescaled.
    loading = count("*") * try_divide(
        covar_pop("values", "weight"), stddev_pop("values")
    )
    return (
        series.select(col("id").alias("coin_id"), inline(arrays_zip("days", "values")))
        .join(broadcast(factor), "days")
        .groupBy("coin_id")
        .agg(count("*").cast("int").alias("return_days"), loading.alias("loading"))
        .withColumn("explained_share", expr("least(pow(loading, 2) / return_days, 1D)"))
    )


def _get_updated_neighbourhoods(
    neighbours: DataFrame, num_candidates: int
) -> DataFrame:
    """Return the forward and top reverse neighbours of each ``centre`` that has a new edge."""
    reverse_neighbours = top_per_key(
        neighbours, ["partner"], [desc("correlation"), "id"], num_candidates
    )
    edges = neighbours.select("id", "partner", "is_new").union(
        reverse_neighbours.select("partner", "id", "is_new")
    )
    edges = edges.toDF("centre", "id", "is_new")
    return checkpoint(
        edges.join(edges.where("is_new").select("centre"), "centre", "semi")
    )


def _compute_leading_factor(series: DataFrame) -> list[tuple[int, float]]:
    """Return the factor weight per epoch day, signed so that the sum of loadings is non-negative.

    Uses the block Lanczos method, taking the leading Ritz vector of the Krylov subspace so far.
    """
    days = sorted(row[0] for row in series.select(explode("days")).distinct().collect())
    if not days:
        return []
    basis = products = np.zeros((len(days), 0))
    block = np.random.default_rng(0).standard_normal((len(days), _LANCZOS_BLOCK_SIZE))
    while True:
        directions = np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]
        totals, block = _compute_daily_products(series, np.array(days), directions)
        basis = np.hstack([basis, directions])
        products = np.hstack([products, block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        weights = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            products @ eigenvectors[:, -1] - eigenvalues[-1] * weights
        )
        if residual <= _RESIDUAL_TOLERANCE * eigenvalues[-1] or basis.shape[1] == len(
            days
        ):
            return list(
                zip(days, (-weights if weights @ totals < 0 else weights).tolist())
            )


def _compute_daily_products(
    series: DataFrame, days: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the daily sums of standardised returns, and their Gram matrix times ``directions``."""
    sum_columns = [f"sum_{index}" for index in range(1 + directions.shape[1])]

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(days), len(sum_columns)))
        for batch in batches:
            matrix, batch_days = to_matrix(batch["days"], batch["values"])
            centred = matrix - np.nanmean(matrix, axis=1, keepdims=True)
            z_scores = np.nan_to_num(centred / np.nanstd(matrix, axis=1, keepdims=True))
            day_indices = days.searchsorted(batch_days)
            sums[day_indices] += z_scores.T @ np.column_stack(
                [np.ones(len(batch)), z_scores @ directions[day_indices]]
            )
        yield pd.DataFrame(sums, columns=sum_columns).assign(day=days)

    partial_sums = series.mapInPandas(
        compute_partial_sums,
        ", ".join([*(f"{n} double" for n in sum_columns), "day long"]),
    )
    sums = np.array(sorted(partial_sums.groupBy("day").sum(*sum_columns).collect()))
    return sums[:, 1], sums[:, 2:]
