"""Next-day forecasts of volume and large price moves, each fitted once across all coins.

Both models train on the days before a split date and are evaluated on the days on or after it.
All features are derived from earlier days or from the calendar.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    exp,
    explode,
    greatest,
    lag,
    least,
    lit,
    zeroifnull,
)

from tickmart.analytics.returns import coin_date_window, adjacent_day_value
from tickmart.functions.times import day_of_week
from tickmart.session import checkpoint

log = logging.getLogger(__name__)

LARGE_MOVE_THRESHOLD = 0.05
NEUTRAL_SCORE = 50

_RIDGE_PENALTY = 1e-3
# Prior strength in pseudo-examples. Shrinks coefficients toward zero to stabilize short histories.
_PRIOR_EXAMPLES = 5
# Clipping bounds for the predicted log change and a single return, so that outliers stay finite.
_MAX_LOG_CHANGE = 40.0
_MAX_RETURN = 0.5


def forecast_volume(staged_markets: DataFrame, split_date: date) -> DataFrame:
    """Predict each coin's volume from ``split_date`` on, for days that follow a day with volume.

    A linear regression predicts the log change in volume from the day of the week and the previous
    day's deviation from the coin's rolling and expanding means. The test error is logged alongside
    that of a naive baseline, the previous day's volume. With no training data, this logs a warning
    and falls back to the baseline.
    """
    log_volume = F.log("actual_volume")
    prev_log_volume = lag(log_volume).over(coin_date_window())
    weekday = day_of_week("market_date")
    features = {
        f"pull_{index}": avg(log_volume).over(_preceding_rows_window(lookback))
        - prev_log_volume
        for index, lookback in enumerate((2, 7, 28, None))
    } | {f"day_{day}": (weekday == day).cast("double") for day in range(1, 7)}
    daily_df = (
        staged_markets.where(col("total_volume_usd") > 0)
        .select(
            "coin_id", "market_date", col("total_volume_usd").alias("actual_volume")
        )
        .withColumn("previous_volume", adjacent_day_value("actual_volume", -1))
        .withColumns({"label": log_volume - prev_log_volume, **features})
    )
    train_df, test_df = _train_test_split(
        daily_df.where(col("previous_volume").isNotNull()), features, split_date
    )
    if n_train := train_df.count():
        regression = LinearRegression(
            solver="normal", regParam=_regularization_strength(n_train)
        )
        scored = regression.fit(train_df).transform(test_df)
    else:
        log.warning(
            "no volume before %s to learn from; repeating yesterday's", split_date
        )
        scored = test_df.withColumn("prediction", lit(0.0))
    log_change = _clip(col("prediction"), _MAX_LOG_CHANGE)
    forecast = scored.select(
        *("coin_id", "market_date", "actual_volume", "previous_volume"),
        (col("previous_volume") * exp(log_change)).alias("predicted_volume"),
    )
    log.info(
        "volume forecast: squared log error %s, baseline %s",
        *evaluate_volume_forecast(forecast),
    )
    return forecast


def evaluate_volume_forecast(forecast: DataFrame) -> tuple[float | None, float | None]:
    """Return the mean squared log error of the forecast and of the previous-day baseline."""
    errors = [
        avg(F.log(col(name) / col("actual_volume")) ** 2)
        for name in ("predicted_volume", "previous_volume")
    ]
    return tuple(forecast.agg(*errors).first())


def predict_large_moves(
    returns: DataFrame, staged_sentiment: DataFrame, split_date: date
) -> DataFrame:
    """Predict the probability that each absolute daily return from ``split_date`` on exceeds 5%.

    A logistic regression uses the coin's historical rate of large moves, its recent and all-time
    mean absolute returns, and the previous day's sentiment. The test ROC AUC is logged. With no
    training data, this logs a warning and falls back to the historical rate.
    """
    abs_return = F.abs(_clip(col("daily_return"), _MAX_RETURN))

    def log_mean_abs_return(lookback: int | None) -> Column:
        """Return the log mean, with one pseudo-observation at the threshold for empty histories."""
        window = _preceding_rows_window(lookback)
        total = zeroifnull(F.sum(abs_return).over(window)) + LARGE_MOVE_THRESHOLD
        return F.log(total / (count("*").over(window) + 1))

    history = _preceding_rows_window(None)
    historical_rate = (count_if("large_move").over(history) + 1) / (
        count("*").over(history) + 3
    )
    sentiment = _clip(zeroifnull(col("score") / NEUTRAL_SCORE - 1), 1.0)
    features = {
        "past_odds": F.log(historical_rate / (1 - historical_rate)),
        **{
            f"size_{index}": log_mean_abs_return(lookback)
            for index, lookback in enumerate((1, 5, None))
        },
        "mood": sentiment,
        "mood_strength": F.abs(sentiment),
    }
    # Small enough to broadcast: at most one row per calendar day.
    scores = staged_sentiment.select(
        date_add("score_date", 1).alias("market_date"), "score"
    )
    examples = (
        returns.join(broadcast(scores), "market_date", "left")
        .withColumn("large_move", F.abs("daily_return") > LARGE_MOVE_THRESHOLD)
        .withColumns(
            {"label": col("large_move").cast("double"), "past_share": historical_rate}
        )
        .withColumns(features)
    )
    train_df, test_df = _train_test_split(examples, features, split_date)
    if n_train := train_df.count():
        # Add a mean-feature example per class, so the fit stays finite if only one class occurs.
        mean_features = train_df.agg(Summarizer.mean(col("features")).alias("features"))
        synthetic_df = mean_features.withColumn("label", explode(lit([0.0, 1.0])))
        regression = LogisticRegression(
            regParam=_regularization_strength(n_train), tol=1e-4
        )
        model = regression.fit(
            train_df.select(synthetic_df.columns).union(synthetic_df)
        )
        positive_prob = vector_to_array(col("probability"))[1]
        scored = model.transform(test_df).withColumn("probability", positive_prob)
    else:
        log.warning(
            "no return before %s to learn from; using each coin's past share",
            split_date,
        )
        scored = test_df.withColumn("probability", col("past_share"))
    predictions = scored.select("coin_id", "market_date", "large_move", "probability")
    log.info("large moves: area under the ROC curve %s", area_under_roc(predictions))
    return predictions


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of ``probability`` for large moves, or None unless both classes occur."""
    if predictions.select("large_move").distinct().count() < 2:
        return None
    labelled = predictions.withColumn("label", col("large_move").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )


def _regularization_strength(n_examples: int) -> float:
    return _RIDGE_PENALTY + _PRIOR_EXAMPLES / n_examples


def _preceding_rows_window(lookback: int | None) -> WindowSpec:
    return coin_date_window().rowsBetween(
        -lookback if lookback else Window.unboundedPreceding, -1
    )


def _clip(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))


def _train_test_split(
    examples: DataFrame, features: Mapping[str, Column], split_date: date
) -> tuple[DataFrame, DataFrame]:
    """Add a ``features`` vector and split into rows before ``split_date`` and on or after it."""
    assembled_df = checkpoint(examples).withColumn(
        "features", array_to_vector(array(*features))
    )
    is_train = col("market_date") < split_date
    return assembled_df.where(is_train), assembled_df.where(~is_train)
