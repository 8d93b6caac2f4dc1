"""Tests for ML models: holdout accuracy, synthetic patterns, look-ahead bias and limited data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.rows import at, make_input_df, to_epoch_ms, score, make_snapshot, make_tick
from tests.support import assert_same_rows, connect_duckdb
from tickmart.analytics.returns import daily_returns
from tickmart.analytics.ticks import clean_ticks
from tickmart.functions.times import HOUR_MS
from tickmart.learning import anomalies, forecasts, regimes, segments
from tickmart.models.staging import stage_markets, stage_sentiment
from tickmart.plans import coins, ticks
from tickmart.plans.catalog import get_reference_sql
from tickmart.plans.inputs import read_markets, read_sentiment

FIRST_DAY = date(2024, 1, 1)


def collect_to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def make_staged_snapshots(spark, returns_by_coin):
    """Build staged market snapshots from each coin's daily log returns."""
    rows = [
        make_snapshot(coin, FIRST_DAY + timedelta(day), price)
        for coin, log_returns in returns_by_coin.items()
        for day, price in enumerate(np.exp(np.cumsum(log_returns)).tolist())
    ]
    return stage_markets(make_input_df(spark, "raw_markets", rows))


def test_volume_forecast_beats_previous_day_baseline(spark, small_folder):
    forecast = coins.forecast_volume(spark, small_folder)
    examples = (
        connect_duckdb(small_folder)
        .sql(get_reference_sql("volume_examples"))
        .fetchall()
    )
    assert_same_rows(forecast.drop("predicted_volume"), examples)
    log_volumes = np.log(collect_to_pandas(forecast).filter(like="volume"))
    mse = (log_volumes.sub(log_volumes.actual_volume, axis=0) ** 2).mean()
    assert mse.predicted_volume < 0.9 * mse.previous_volume
    reported_mse = forecasts.evaluate_volume_forecast(forecast)
    assert reported_mse == pytest.approx((mse.predicted_volume, mse.previous_volume))


def test_large_move_classifier_auc_beats_chance(spark, small_folder):
    predictions = coins.predict_large_moves(spark, small_folder)
    examples = (
        connect_duckdb(small_folder).sql(get_reference_sql("move_examples")).fetchall()
    )
    assert_same_rows(predictions.drop("probability"), examples)
    pdf = collect_to_pandas(predictions)
    n_positive = pdf.large_move.sum()
    rank_sum = pdf.probability.rank()[pdf.large_move].sum()
    assert pdf.probability.between(0, 1).all()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(pdf) - n_positive)
    ) > 0.58


def test_forecasts_have_no_look_ahead_bias(spark, odd_folder):
    split_date = date(2024, 1, 18)
    is_target_day = col("market_date") == date(2024, 1, 20)
    markets = read_markets(spark, odd_folder)
    scores = read_sentiment(spark, odd_folder)
    perturbed_markets = markets.withColumns(
        {
            name: expr(f"IF(market_date >= '2024-01-20' AND {name} > 0, 7, {name})")
            for name in ("total_volume_usd", "current_price_usd")
        }
    )

    def get_predictions(snapshots):
        volumes = forecasts.forecast_volume(snapshots, split_date).where(is_target_day)
        moves = forecasts.predict_large_moves(
            daily_returns(snapshots), scores, split_date
        ).where(is_target_day)
        return {
            (row.coin_id, len(row)): row[-1]
            for row in volumes.collect() + moves.collect()
        }

    original_predictions = get_predictions(markets)
    assert original_predictions and all(
        0 < value < np.inf for value in original_predictions.values()
    )
    assert get_predictions(perturbed_markets) == pytest.approx(original_predictions)


def test_forecasts_train_on_short_history(spark):
    markets = make_staged_snapshots(spark, {"new": [0.2] * 6})
    markets = markets.withColumn(
        "total_volume_usd", expr("bigint(pow(2, day(market_date)))")
    )
    scores = stage_sentiment(make_input_df(spark, "raw_sentiment", []))
    split_date = FIRST_DAY + timedelta(5)
    assert forecasts.forecast_volume(
        markets, split_date
    ).first().predicted_volume == pytest.approx(64)
    moves = forecasts.predict_large_moves(daily_returns(markets), scores, split_date)
    assert moves.first().probability == pytest.approx(5 / 6, abs=0.01)


def test_forecasts_fall_back_without_training_data(spark, caplog):
    markets = make_staged_snapshots(spark, {"new": [0, 0.2, 0]})
    scores = stage_sentiment(make_input_df(spark, "raw_sentiment", []))
    volumes = forecasts.forecast_volume(markets, FIRST_DAY)
    moves = forecasts.predict_large_moves(daily_returns(markets), scores, FIRST_DAY)
    assert [row.predicted_volume for row in volumes.collect()] == [5000, 5000]
    assert_same_rows(
        moves.select("large_move", "probability"), [(True, 1 / 3), (False, 0.5)]
    )
    assert caplog.text.count("to learn from") == 2


def test_clusters_have_lower_inertia_than_market_cap_quintiles(spark, small_folder):
    clusters = coins.cluster_coins(spark, small_folder)
    profiles = (
        connect_duckdb(small_folder).sql(get_reference_sql("coin_profiles")).fetchall()
    )
    assert_same_rows(clusters.drop("cluster_id"), profiles)
    pdf = collect_to_pandas(clusters).sort_values("log_cap")
    points = pdf[["log_cap", "log_volume", "volatility"]].to_numpy()
    points = points / points.std(axis=0)

    def inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert set(pdf.cluster_id) == set(range(5))
    assert inertia(points[pdf.cluster_id == n] for n in range(5)) < inertia(
        np.array_split(points, 5)
    )


def test_identical_coins_leave_no_cluster_empty(spark):
    markets = make_staged_snapshots(spark, {f"coin-{i}": [0.0] * 12 for i in range(12)})
    sizes = (
        collect_to_pandas(segments.cluster_coins(markets))
        .cluster_id.value_counts()
        .sort_index()
    )
    assert sizes.tolist() == [3, 3, 2, 2, 2]


def test_empty_clusters_are_repopulated(spark):
    markets = make_staged_snapshots(spark, {str(i): [0.0] * 12 for i in range(10)})
    markets = markets.withColumn(
        "market_cap_usd", expr("IF(coin_id < '5', 1L, 1000000L)")
    )
    clusters = collect_to_pandas(segments.cluster_coins(markets))
    assert set(clusters.cluster_id) == set(range(5))
    assert (clusters.groupby("cluster_id").log_cap.nunique() == 1).all()


@pytest.mark.parametrize("signal", ["volume", "sentiment"])
def test_detects_turbulence_from_auxiliary_signal_when_price_signal_is_weak(
    spark, signal
):
    is_turbulent = np.tile(np.repeat([False, True], [60, 30]), 4)
    deviations = np.where(is_turbulent, 20, 1) * (-1) ** np.arange(len(is_turbulent))
    prices = np.exp(
        np.cumsum(np.where(is_turbulent, 0.011, 0.01) * np.sign(deviations))
    )
    days = [FIRST_DAY + timedelta(day) for day in range(len(is_turbulent))]

    def detect_turbulence(volumes, scores):
        rows = [
            make_snapshot("coin", *observation[:2], total_volume_usd=observation[2])
            for observation in zip(days, prices, volumes)
        ]
        sentiment = stage_sentiment(
            make_input_df(spark, "raw_sentiment", map(score, days, scores))
        )
        regimes_df = regimes.volatility_regimes(
            stage_markets(make_input_df(spark, "raw_markets", rows)), sentiment
        )
        return (
            collect_to_pandas(regimes_df).sort_values("market_date").regime.to_numpy()
            == "turbulent"
        )

    varying = (50 + deviations).tolist()
    constant = [50] * len(days)
    assert not detect_turbulence(constant, constant).any()
    predicted = (
        detect_turbulence(varying, constant)
        if signal == "volume"
        else detect_turbulence(constant, varying)
    )
    assert (predicted == is_turbulent).mean() > 0.95


def test_detects_synthetic_turbulent_regimes(spark):
    rng = np.random.default_rng(2)
    is_turbulent = np.repeat([False, True, False, True, False], [40, 25, 45, 20, 20])
    returns = {
        f"coin-{n}": rng.normal(0, np.where(is_turbulent, 0.04, 0.01) * n)
        for n in range(1, 6)
    }
    markets = make_staged_snapshots(
        spark, returns | {"pegged": [0.0] * 40, "new": [0.0]}
    )
    scores = stage_sentiment(
        make_input_df(spark, "raw_sentiment", [score(FIRST_DAY, 20)])
    )
    daily_regimes = collect_to_pandas(
        regimes.volatility_regimes(markets, scores)
    ).sort_values("market_date")
    for coin, history in daily_regimes.groupby("coin_id"):
        predicted = history.regime == "turbulent"
        assert (predicted == (is_turbulent if coin in returns else False)).mean() > 0.9
        assert (
            history.phase_no.tolist()
            == (predicted != predicted.shift()).cumsum().tolist()
        )


def test_every_snapshot_is_assigned_a_regime(spark, folder):
    daily_regimes = coins.volatility_regimes(spark, folder).collect()
    staged_keys = (
        connect_duckdb(folder)
        .sql(get_reference_sql("stage_markets"))
        .select("coin_id, market_date")
    )
    assert_same_rows([row[:2] for row in daily_regimes], staged_keys.fetchall())
    assert all(0 <= row.turbulent_probability <= 1 for row in daily_regimes)


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = np.random.default_rng(6)
    start_ms = to_epoch_ms("2024-05-01")
    anomalies_by_hour = {
        50: "volume surge",
        90: "price range",
        130: "one-sided buying",
        206: "long silence",
    }
    rows = [
        make_tick(
            "BTCUSDT",
            hour * 100 + i,
            start_ms + hour * HOUR_MS + i,
            1000.0 if (hour, i) == (90, 7) else rng.normal(100, 0.2),
            rng.lognormal() * (40 if hour == 50 else 1) * (4 if hour % 24 == 14 else 1),
            is_buyer_maker=hour != 130 and bool(rng.integers(2)),
        )
        for hour in [*range(200), *range(206, 480)]
        for i in range(80)
    ]
    scored_hours = anomalies.unusual_trading_hours(
        clean_ticks(make_input_df(spark, "raw_trades", rows))
    )
    detected_df = scored_hours.where("is_unusual OR position <= 3").select(
        "hour_start", "reason", "is_unusual"
    )
    expected = [
        (at(start_ms + hour * HOUR_MS), reason, True)
        for hour, reason in anomalies_by_hour.items()
    ]
    assert_same_rows(detected_df, expected)


def test_flags_outlier_hour_for_new_pair(spark):
    rows = [
        make_tick("NEW", hour, hour * HOUR_MS, 1.0, 1e6 if hour == 3 else 1.0)
        for hour in range(6)
    ]
    scored_hours = anomalies.unusual_trading_hours(
        clean_ticks(make_input_df(spark, "raw_trades", rows))
    )
    assert_same_rows(
        scored_hours.where("is_unusual").select("hour_start"), [[at(3 * HOUR_MS)]]
    )


def test_every_traded_hour_has_an_anomaly_score(spark, folder):
    scored_hours = ticks.unusual_trading_hours(spark, folder).collect()
    traded_hours = (
        connect_duckdb(folder).sql(get_reference_sql("taker_flow")).fetchall()
    )
    assert_same_rows(
        [row[:3] for row in scored_hours], [row[:3] for row in traded_hours]
    )
    assert all(0 <= row.anomaly_score < np.inf for row in scored_hours)
