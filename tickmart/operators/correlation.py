"""Pairwise correlation of many daily series without materializing a row per pair.

Series are grouped into ``tiles`` of bounded size. Each task correlates its tile with a few matrix
products and returns only what the caller needs: each series' top partners, or enough edges to
preserve its connected components. A series is a row of ``id``, ``days`` (day numbers) and
``values``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Below this fraction of the sum of squares, a variance from matrix products loses precision.
_PRECISE_FALLBACK_RATIO = 1e-4


def strongest_partners(tiles: DataFrame, count: int, least_days: int) -> DataFrame:
    """Return each series' top ``count`` partners per tile: ``id``, ``partner``, ``correlation``."""

    def select_top_k(
        ids: np.ndarray, partners: np.ndarray, matrix: np.ndarray
    ) -> pd.DataFrame:
        columns = np.argsort(-matrix, axis=1, kind="stable")[:, :count]
        values = np.take_along_axis(matrix, columns, axis=1)
        rows, ranks = np.nonzero(~np.isnan(values))
        top_k = ids[rows], partners[columns[rows, ranks]], values[rows, ranks]
        return pd.DataFrame(dict(zip(("id", "partner", "correlation"), top_k)))

    def select_both_sides(
        left: np.ndarray, right: np.ndarray, matrix: np.ndarray
    ) -> pd.DataFrame:
        if left is right:
            return select_top_k(left, right, matrix)
        return pd.concat(
            [select_top_k(left, right, matrix), select_top_k(right, left, matrix.T)]
        )

    return _correlate_tiles(
        tiles,
        least_days,
        select_both_sides,
        "id string, partner string, correlation double",
    )


def spanning_links(tiles: DataFrame, threshold: float, least_days: int) -> DataFrame:
    """Return (``id``, ``partner``) edges spanning the graph of correlations >= ``threshold``.

    Each tile returns at most one edge per series, even if all its series are identical.
    """

    def build_edges(
        left: np.ndarray, right: np.ndarray, matrix: np.ndarray
    ) -> pd.DataFrame:
        ids = np.union1d(left, right)
        rows, columns = np.nonzero(matrix >= threshold)
        endpoints = (
            np.searchsorted(ids, left)[rows],
            np.searchsorted(ids, right)[columns],
        )
        labels = np.arange(len(ids))
        while (labels[endpoints[0]] != labels[endpoints[1]]).any():
            min_labels = np.minimum(labels[endpoints[0]], labels[endpoints[1]])
            for nodes in endpoints:
                np.minimum.at(labels, nodes, min_labels)
            labels = labels[labels]
        return pd.DataFrame({"id": ids, "partner": ids[labels]})[ids != ids[labels]]

    return _correlate_tiles(tiles, least_days, build_edges, "id string, partner string")


def to_matrix(days: pd.Series, values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Return a series-by-day matrix (NaN if missing) and the observed days labeling its columns."""
    unique_days, columns = np.unique(np.concatenate(days.tolist()), return_inverse=True)
    rows = np.repeat(np.arange(len(days)), days.map(len))
    matrix = np.full((len(days), len(unique_days)), np.nan)
    matrix[rows, columns] = np.concatenate(values.tolist())
    return matrix, unique_days.astype(np.int64)


def _correlate_tiles(
    tiles: DataFrame,
    least_days: int,
    summarize: Callable[[np.ndarray, np.ndarray, np.ndarray], pd.DataFrame],
    schema: str,
) -> DataFrame:
    def correlate_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id")
        ids, (series, _) = tile["id"].to_numpy(), to_matrix(
            tile["days"], tile["values"]
        )
        in_first_block = (tile["block"] == tile["block"].min()).to_numpy()
        if not in_first_block.all():
            matrix = _correlate(
                series[in_first_block], series[~in_first_block], least_days
            )
            return summarize(ids[in_first_block], ids[~in_first_block], matrix)
        matrix = _correlate(series, series, least_days)
        np.fill_diagonal(matrix, np.nan)
        return summarize(ids, ids, matrix)

    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions by size.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.repartition(num_partitions, "tile")
        .groupBy("tile")
        .applyInPandas(correlate_tile, schema)
    )


def _correlate(left: np.ndarray, right: np.ndarray, least_days: int) -> np.ndarray:
    """Compute the Pearson correlation of each left row with each right row over their shared days.

    The result is NaN if they share fewer than ``least_days`` days or either is constant on them.
    """
    sides = (left, right)
    mask_x, mask_y = (1.0 * ~np.isnan(side) for side in sides)
    x, y = (
        np.nan_to_num(side - np.nanmedian(side, axis=1, keepdims=True))
        for side in sides
    )
    with np.errstate(all="ignore"):
        num_days = mask_x @ mask_y.T
        sum_x = x @ mask_y.T
        sum_y = mask_x @ y.T
        sum_xx = x**2 @ mask_y.T
        sum_yy = mask_x @ (y**2).T
        sq_dev_x = sum_xx - sum_x**2 / num_days
        sq_dev_y = sum_yy - sum_y**2 / num_days
        matrix = (x @ y.T - sum_x * sum_y / num_days) / np.sqrt(sq_dev_x * sq_dev_y)
        has_min_days = num_days >= least_days
        is_unstable = (sq_dev_x < _PRECISE_FALLBACK_RATIO * sum_xx) | (
            sq_dev_y < _PRECISE_FALLBACK_RATIO * sum_yy
        )
        for row in np.flatnonzero((is_unstable & has_min_days).any(axis=1)):
            columns = is_unstable[row] & has_min_days[row]
            matrix[row, columns] = _correlate_precisely(left[row], right[columns])
    # Round so that a pair's correlation is the same regardless of which tile computes it.
    return np.where(has_min_days, matrix.clip(-1, 1).round(12), np.nan)


def _correlate_precisely(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    is_missing = np.isnan(series) | np.isnan(others)
    x, y = (np.where(is_missing, np.nan, side) for side in (series, others))
    x, y = (side - np.nanmin(side, axis=1, keepdims=True) for side in (x, y))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True)) for side in (x, y)
    )
    return (x * y).sum(axis=1) / np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))
