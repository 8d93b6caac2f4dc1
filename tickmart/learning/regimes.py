"""Per-coin volatility regime detection with a two-state hidden Markov model (HMM).

Each day has three signals: the changes in log price, log volume and sentiment score. Each is
modelled as a zero-mean Gaussian whose variance depends on the hidden state. Spark computes and
scales the signals and groups them by coin; tasks then fit batches of coins with Baum-Welch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    inline_outer,
    lag,
    log,
    log1p,
    pandas_udf,
    sort_array,
    struct,
    try_divide,
)

from tickmart.analytics.returns import (
    coin_date_window,
    adjacent_day_value,
    with_daily_return,
)
from tickmart.functions.numbers import finite_or_null

_SIGNALS = ("price_change", "volume_change", "mood_change")

# Priors: the calm and turbulent variances of the three scaled signals, the state transition
# probabilities, and the strength of each prior in days of pseudo-observations.
_PRIOR_VARIANCES = np.array([[0.5, 0.9, 1.0], [2.5, 1.2, 1.0]])
_PRIOR_TRANSITIONS = np.array([[0.95, 0.05], [0.15, 0.85]])
_PRIOR_VARIANCE_DAYS = np.array([4.0, 20.0, 40.0])
_PRIOR_TRANSITION_DAYS = 20.0
_INITIAL_STATE_PROBS = np.array([0.75, 0.25])
# A fit has converged once an iteration changes no state posterior by more than this.
_CONVERGENCE_TOLERANCE = 1e-6
_COINS_PER_FIT = 512


def volatility_regimes(
    staged_markets: DataFrame, staged_sentiment: DataFrame
) -> DataFrame:
    """Label every snapshot day of every coin ``calm`` or ``turbulent``, and number the phases.

    Labels use the coin's full history, including later days, so they are retrospective and are not
    forecasts. A day with a missing return, volume or score is classified by the remaining signals.
    """
    day_struct = struct("market_date", "daily_return", *_SIGNALS)
    histories = (
        _normalized_squared_changes(staged_markets, staged_sentiment)
        .groupBy("coin_id")
        .agg(sort_array(collect_list(day_struct)).alias("day"))
    )
    fit_udf = pandas_udf(_turbulent_probabilities, "array<double>")
    daily_df = (
        histories.withColumn(
            "turbulent_probability", fit_udf(*(f"day.{name}" for name in _SIGNALS))
        )
        .select("coin_id", inline_outer(arrays_zip("day", "turbulent_probability")))
        .select(
            "coin_id", "day.market_date", "day.daily_return", "turbulent_probability"
        )
        .withColumn(
            "regime", expr("IF(turbulent_probability > 0.5, 'turbulent', 'calm')")
        )
    )
    regime_changed = ~col("regime").eqNullSafe(lag("regime").over(coin_date_window()))
    return (
        daily_df.withColumn("switched", regime_changed)
        .withColumn(
            "phase_no", count_if("switched").over(coin_date_window()).cast("int")
        )
        .drop("switched")
    )


def _normalized_squared_changes(
    staged_markets: DataFrame, staged_sentiment: DataFrame
) -> DataFrame:
    """Divide each squared signal by its per-coin mean; null if it is missing or always zero."""
    # Small enough to broadcast: at most one row per calendar day.
    scores = staged_sentiment.selectExpr(
        "score_date AS market_date", "double(score) AS score"
    )
    daily_df = (
        with_daily_return(staged_markets)
        .join(broadcast(scores), "market_date", "left")
        .withColumn("log_volume", log("total_volume_usd"))
    )
    squared_df = daily_df.withColumns(
        {
            "price_change": finite_or_null(log1p("daily_return") ** 2),
            "volume_change": (col("log_volume") - adjacent_day_value("log_volume", -1))
            ** 2,
            "mood_change": (col("score") - adjacent_day_value("score", -1)) ** 2,
        }
    )
    coin_window = Window.partitionBy("coin_id")
    scaled = {name: try_divide(name, avg(name).over(coin_window)) for name in _SIGNALS}
    return squared_df.withColumns(scaled)


def _turbulent_probabilities(
    price: pd.Series, volume: pd.Series, mood: pd.Series
) -> pd.Series:
    histories = [
        np.column_stack(signals).astype(float) for signals in zip(price, volume, mood)
    ]
    probabilities = []
    for start in range(0, len(histories), _COINS_PER_FIT):
        probabilities.extend(_fit_hmms(histories[start : start + _COINS_PER_FIT]))
    return pd.Series(probabilities, dtype=object)


def _fit_hmms(histories: list[np.ndarray]) -> list[np.ndarray]:
    """Fit one HMM per history to convergence. Axes: d day, c coin, s and t state, k signal."""
    lengths = np.array([len(history) for history in histories])
    squares = np.full((lengths.max(), len(histories), len(_SIGNALS)), np.nan)
    for coin, history in enumerate(histories):
        squares[: len(history), coin] = history
    observed_mask = 1.0 * ~np.isnan(squares)
    squares = np.nan_to_num(squares)
    transition_mask = 1.0 * (np.arange(1, lengths.max())[:, None] < lengths)
    variances = np.tile(_PRIOR_VARIANCES, (len(histories), 1, 1))
    transitions = np.tile(_PRIOR_TRANSITIONS, (len(histories), 1, 1))
    posteriors = np.zeros((*squares.shape[:2], 2))
    active = np.arange(len(histories))
    while len(active):
        inputs = (
            squares[:, active],
            observed_mask[:, active],
            transition_mask[:, active],
        )
        new_posteriors, *new_params = _baum_welch_step(
            *inputs, variances[active], transitions[active]
        )
        delta = np.abs(new_posteriors - posteriors[:, active]).max(axis=2)
        delta[1:] *= transition_mask[:, active]
        posteriors[:, active], (variances[active], transitions[active]) = (
            new_posteriors,
            new_params,
        )
        active = active[delta.max(axis=0) > _CONVERGENCE_TOLERANCE]
    turbulent_state = variances[:, :, 0].argmax(axis=1)
    return [
        posteriors[:length, coin, turbulent_state[coin]]
        for coin, length in enumerate(lengths)
    ]


def _baum_welch_step(
    squares: np.ndarray,
    observed_mask: np.ndarray,
    transition_mask: np.ndarray,
    variances: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one Baum-Welch step; return state posteriors and updated variances and transitions."""
    deviance = np.einsum("dck,csk->dcs", squares, 1 / variances)
    deviance += np.einsum("dck,csk->dcs", observed_mask, np.log(variances))
    likelihood = np.exp((deviance.min(axis=2, keepdims=True) - deviance) / 2)
    posteriors, pair_posteriors = _forward_backward(likelihood, transitions)
    variances = (
        np.einsum("dcs,dck->csk", posteriors, squares)
        + _PRIOR_VARIANCE_DAYS * _PRIOR_VARIANCES
    ) / (np.einsum("dcs,dck->csk", posteriors, observed_mask) + _PRIOR_VARIANCE_DAYS)
    counts = np.einsum("dcst,dc->cst", pair_posteriors, transition_mask)
    return (
        posteriors,
        variances,
        _normalize_weights(counts + _PRIOR_TRANSITION_DAYS * _PRIOR_TRANSITIONS),
    )


def _forward_backward(
    likelihood: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posteriors of each day's state and of each transition between consecutive days."""
    forward = np.empty_like(likelihood)
    backward = np.ones_like(likelihood)
    forward[0] = _normalize_weights(_INITIAL_STATE_PROBS * likelihood[0])
    for day in range(1, len(likelihood)):
        predicted = np.einsum("cs,cst->ct", forward[day - 1], transitions)
        forward[day] = _normalize_weights(predicted * likelihood[day])
    for day in range(len(likelihood) - 1, 0, -1):
        evidence = likelihood[day] * backward[day]
        backward[day - 1] = _normalize_weights(
            np.einsum("cst,ct->cs", transitions, evidence)
        )
    joint = np.einsum(
        "dcs,cst,dct->dcst", forward[:-1], transitions, (likelihood * backward)[1:]
    )
    return _normalize_weights(forward * backward), joint / joint.sum(
        axis=(2, 3), keepdims=True
    )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
