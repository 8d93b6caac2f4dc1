"""Lineage of the nine models, from the raw tables to the marts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper

from tickmart.dates import DateRange, calendar_through
from tickmart.functions.keys import upper_is_in
from tickmart.models import marts, metrics, staging
from tickmart.operators.selection import collect_distinct_if_small, semi_join
from tickmart.session import checkpoint, run_concurrently
from tickmart.sources.inputs import create_literal_df

LAYERS = {
    "staging": ("stage_trades", "stage_markets", "stage_sentiment"),
    "intermediate": ("daily_ohlcv", "coin_daily_metrics"),
    "marts": ("dim_coin", "dim_date", "dim_sentiment", "fact_trades"),
}
LAYER_BY_MODEL = {model: layer for layer, names in LAYERS.items() for model in names}

_MAX_NAMED_PAIRS = 50


@dataclass(eq=False)
class Models:
    """Expose each model as a lazy DataFrame over the given raw tables. Nothing is persisted."""

    raw_trades: DataFrame
    raw_markets: DataFrame
    raw_sentiment: DataFrame
    pair_coins: DataFrame
    calendar: DateRange = field(default_factory=calendar_through)
    built_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    @property
    def spark(self) -> SparkSession:
        return self.raw_markets.sparkSession

    @cached_property
    def stage_trades(self) -> DataFrame:
        return staging.stage_trades(self.raw_trades)

    @cached_property
    def stage_markets(self) -> DataFrame:
        return staging.stage_markets(self.raw_markets)

    @cached_property
    def stage_sentiment(self) -> DataFrame:
        return staging.stage_sentiment(self.raw_sentiment)

    @cached_property
    def daily_ohlcv(self) -> DataFrame:
        return metrics.daily_ohlcv(self.stage_trades)

    @cached_property
    def coin_days(self) -> DataFrame:
        return metrics.coin_days(self.stage_markets, self.daily_ohlcv, self.pair_coins)

    @cached_property
    def coin_daily_metrics(self) -> DataFrame:
        return metrics.rolling_average(self.coin_days)

    @cached_property
    def dim_coin(self) -> DataFrame:
        return marts.dim_coin(self.stage_markets)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark, self.calendar)

    @cached_property
    def dim_sentiment(self) -> DataFrame:
        return marts.dim_sentiment(self.stage_sentiment)

    @cached_property
    def fact_trades(self) -> DataFrame:
        return self.facts_from(self.coin_days)

    @cached_property
    def fact_days(self) -> DataFrame:
        """Fact rows identified by their natural key, ``coin_id`` and ``market_date``."""
        return self.coin_daily_metrics.where(self.calendar.contains("market_date"))

    def facts_from(self, coin_days: DataFrame) -> DataFrame:
        """Build the fact rows for the given coin-days."""
        daily_metrics = metrics.rolling_average(coin_days)
        return marts.fact_trades(
            daily_metrics, self.dim_sentiment, self.calendar, self.built_at
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return all nine models keyed by name, in build order."""
        return {
            name: getattr(self, name) for names in LAYERS.values() for name in names
        }

    def pinned(self) -> Models:
        """Return a copy with snapshots and bars checkpointed, for jobs that read many models."""
        models = replace(self)
        tasks = [
            partial(checkpoint, df) for df in (self.stage_markets, self.daily_ohlcv)
        ]
        models.stage_markets, models.daily_ohlcv = run_concurrently(self.spark, tasks)
        return models

    def pinned_for_marts(self) -> Models:
        """Return a copy with ``coin_days`` checkpointed, for jobs that read only the marts.

        The marts do not use bars for unmapped pairs, so those bars are computed only on demand.
        """
        models = replace(self)
        ticks = self.raw_trades.withColumn("pair", upper("symbol"))
        mapped_ticks = semi_join(
            ticks, self.pair_coins.select(col("symbol").alias("pair"))
        )
        bars = checkpoint(metrics.daily_ohlcv(staging.stage_trades(mapped_ticks)))
        models.coin_days = checkpoint(
            metrics.coin_days(self.stage_markets, bars, self.pair_coins)
        )
        models.dim_coin = marts.dim_coin(models.coin_days)
        return models

    def for_tickers(self, tickers: Sequence[str]) -> Models:
        """Return a copy restricted to coins that have ever used one of the given tickers.

        A filter on the coin dimension cannot be pushed down through hashed keys. Filtering the
        inputs skips other coins' snapshots and ticks without changing the selected coins' rows.
        A short list of pairs becomes a filter on the tick scan; otherwise the join with the
        pair mapping does the filtering.
        """
        ticker_matches = self.raw_markets.where(upper("symbol").isin(*tickers))
        snapshots = checkpoint(
            semi_join(self.raw_markets, ticker_matches.select("coin_id"))
        )
        pairs = self.pair_coins.join(
            snapshots.select("coin_id").distinct(), "coin_id", "semi"
        )
        ticks = self.raw_trades
        pair_rows = collect_distinct_if_small(pairs, _MAX_NAMED_PAIRS)
        if pair_rows is not None:
            pairs = create_literal_df(self.spark, dict(pairs.dtypes), pair_rows)
            ticks = ticks.where(
                upper_is_in("symbol", {pair.symbol for pair in pair_rows} - {None})
            )
        return replace(self, raw_trades=ticks, raw_markets=snapshots, pair_coins=pairs)

    def since_latest_day(self) -> Models:
        """Return a copy restricted to snapshots on or after the last calendar date with a price.

        This avoids staging the full history while preserving that date's market caps and the
        latest names of its coins.
        """
        in_calendar = self.calendar.contains("market_date")
        snapshots = staging.filter_valid_snapshots(self.raw_markets).where(in_calendar)
        max_date = snapshots.agg(F.max("market_date").cast("string")).first()[0]
        return replace(
            self, raw_markets=self.raw_markets.where(col("ingested_date") >= max_date)
        )
