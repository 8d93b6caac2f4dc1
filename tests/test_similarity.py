"""Check peers, groups and the market factor against brute-force pandas and NumPy references."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, connect_duckdb
from tickmart.analytics import similarity
from tickmart.operators.tiles import candidate_pair_tiles
from tickmart.plans import coins
from tickmart.plans.catalog import get_reference_sql
from tickmart.plans.inputs import read_returns
from tickmart.sources.inputs import create_literal_df


def load_returns_matrix(data_dir):
    """Load daily returns as a pandas DataFrame with one column per coin."""
    returns_pdf = connect_duckdb(data_dir).sql(get_reference_sql("coin_returns")).df()
    return returns_pdf.pivot(
        index="market_date", columns="coin_id", values="daily_return"
    )


@pytest.fixture(scope="module")
def odd_returns():
    """Build a returns matrix of edge cases.

    Includes a correlation chain with unrelated endpoints, duplicate series, short histories,
    and partly or fully constant returns.
    """
    noise = np.random.default_rng(4).normal(0, 0.03, (20, 70))
    days = np.arange(70)
    returns = {"chain-0": noise[0]}
    for i in range(1, 12):
        returns[f"chain-{i}"] = 0.9 * returns[f"chain-{i - 1}"] + 0.4 * noise[i]
    returns |= {f"copy-{i}": noise[12] for i in range(15)}
    returns |= {
        "early": np.where(days < 35, noise[13], np.nan),
        "late": np.where(days >= 35, noise[13], np.nan),
        "brief": np.where(days < 29, noise[12], np.nan),
        "frozen-early": np.where(days < 35, 0.1, noise[13]),
        "pegged": np.zeros(70),
        "moonshot": np.where(days == 69, 1e7, noise[13]),
        "😀": -noise[12],
        "～": -noise[12] + 0.1 * noise[14],
    }
    return pd.DataFrame(
        returns, index=[date(2024, 1, 1) + timedelta(int(day)) for day in days]
    )


def to_returns_df(spark, returns_pdf):
    schema = {"market_date": "date", "coin_id": "string", "daily_return": "double"}
    rows = [(*key, value) for key, value in returns_pdf.stack().dropna().items()]
    return create_literal_df(spark, schema, rows)


def correlation_matrix(returns_pdf):
    matrix = returns_pdf.corr(min_periods=30)
    return matrix.mask(np.eye(len(matrix), dtype=bool))


def expected_top_peers(returns_pdf):
    for coin, correlations in correlation_matrix(returns_pdf).items():
        ranked = sorted(
            correlations.dropna().items(),
            key=lambda peer: (-round(peer[1], 11), peer[0]),
        )
        yield from (
            (coin, rank, *peer) for rank, peer in enumerate(ranked[:5], start=1)
        )


def expected_groups(returns_pdf):
    components = {coin: {coin} for coin in returns_pdf}
    for (left, right), correlation in correlation_matrix(returns_pdf).stack().items():
        if correlation >= 0.8 and right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return [(coin, min(group), len(group)) for coin, group in components.items()]


def expected_loadings(returns_pdf):
    returns_pdf = returns_pdf.loc[
        :, (returns_pdf.count() >= 30) & (returns_pdf.nunique() > 1)
    ]
    z_scores = ((returns_pdf - returns_pdf.mean()) / returns_pdf.std(ddof=0)).fillna(0)
    loadings = (
        np.linalg.svd(z_scores.to_numpy(), full_matrices=False).U[:, 0] @ z_scores
    )
    loadings *= np.sign(loadings.sum())
    return zip(
        returns_pdf,
        returns_pdf.count().tolist(),
        loadings.tolist(),
        (loadings**2 / returns_pdf.count()).tolist(),
    )


def test_named_queries_match_reference(spark, small_folder):
    returns_pdf = load_returns_matrix(small_folder)
    assert_same_rows(
        coins.similar_coins(spark, small_folder), expected_top_peers(returns_pdf)
    )
    assert_same_rows(
        coins.comovement_groups(spark, small_folder), expected_groups(returns_pdf)
    )
    assert_same_rows(
        coins.market_factor(spark, small_folder), expected_loadings(returns_pdf)
    )


def test_similar_coins_handles_edge_cases(spark, odd_returns):
    peers_df = similarity.similar_coins(to_returns_df(spark, odd_returns), block_size=4)
    assert_same_rows(peers_df, expected_top_peers(odd_returns))


def test_comovement_groups_merge_across_tiles(spark, odd_returns):
    groups = similarity.comovement_groups(
        to_returns_df(spark, odd_returns), block_size=3
    ).collect()
    assert ("chain-11", "chain-0", 12) in groups
    assert_same_rows(groups, expected_groups(odd_returns))


def test_market_factor_handles_edge_cases(spark, odd_returns, many_partitions):
    assert_same_rows(
        similarity.market_factor(to_returns_df(spark, odd_returns)),
        expected_loadings(odd_returns),
    )


def test_approximate_search_finds_near_optimal_peers(spark, medium_folder):
    returns_pdf = load_returns_matrix(medium_folder)
    exact_correlations = correlation_matrix(returns_pdf)
    top_correlations = {row[:2]: row[3] for row in expected_top_peers(returns_pdf)}
    peers = similarity.similar_coins(
        read_returns(spark, medium_folder), block_size=24
    ).collect()
    assert {row[:2] for row in peers} == set(top_correlations)
    assert [row[3] for row in peers] == pytest.approx(
        [exact_correlations.at[row[0], row[2]] for row in peers]
    )
    assert (
        np.mean([row.correlation >= top_correlations[row[:2]] - 0.05 for row in peers])
        >= 0.9
    )


def test_coins_with_too_few_approximate_peers_fall_back_to_exact_search(
    spark, odd_returns
):
    peers_df = similarity.similar_coins(
        to_returns_df(spark, odd_returns), orders=1, block_size=4
    )
    assert_same_rows(peers_df, expected_top_peers(odd_returns))


def test_uncorrelated_coins_get_near_optimal_peers_without_comparing_all_pairs(
    spark, monkeypatch
):
    noise = np.random.default_rng(5).normal(0, 0.03, (70, 4096))
    days = [date(2024, 1, 1) + timedelta(day) for day in range(70)]
    returns_df = to_returns_df(spark, pd.DataFrame(noise, days, map(str, range(4096))))
    original_search = similarity.strongest_partners
    comparison_counts = []

    def search_spy(tiles_df, *args):
        comparison_counts.append(
            tiles_df.groupBy("tile").count().selectExpr("sum(count * count)").first()[0]
        )
        return original_search(tiles_df, *args)

    monkeypatch.setattr(similarity, "strongest_partners", search_spy)
    peers = similarity.similar_coins(returns_df, block_size=32).collect()
    sorted_correlations = -np.sort(-np.corrcoef(noise.T))
    within_tolerance = [
        row.correlation >= sorted_correlations[int(row.coin_id), row.position] - 0.05
        for row in peers
    ]
    assert len(peers) == 5 * 4096 and np.mean(within_tolerance) >= 0.97
    assert max(comparison_counts) < 0.6 * 4096**2


def test_prunes_most_tiles_between_tight_clusters(spark):
    rng = np.random.default_rng(6)
    clusters = rng.normal(size=(12, 1, 60)) + rng.normal(0, 0.2, (12, 16, 60))
    clusters[1] = 0.8 * clusters[0] + 0.6 * clusters[1]
    rows = [
        (f"{group}-{member}", list(range(60)), values.tolist(), str(group))
        for group, members in enumerate(clusters)
        for member, values in enumerate(members)
    ]
    schema = {
        "id": "string",
        "days": "array<int>",
        "values": "array<double>",
        "group": "string",
    }
    tiles = candidate_pair_tiles(
        create_literal_df(spark, schema, rows), 0.8, 30, block_size=8
    ).collect()
    assert len({row.tile for row in tiles}) == 4
    assert {row.id.partition("-")[0] for row in tiles} == {"0", "1"}
