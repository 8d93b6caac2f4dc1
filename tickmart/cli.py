"""Command line: one subcommand per job, for a scheduler or a person to call.

The exit status is 1 if a date or a data check failed, after all other work has been done.
"""

from __future__ import annotations

import argparse
import logging
import signal
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence, upper

from tickmart.dates import DateRange, utc_today
from tickmart.feeds.failures import reject_bad_responses
from tickmart.functions.keys import pair_folder
from tickmart.jobs import (
    archive,
    build,
    daily,
    imports,
    rebuild,
    refresh,
    release,
    repair,
    ticks,
)
from tickmart.jobs.warehouse import Outcome, Warehouse
from tickmart.models import dashboard
from tickmart.models.lineage import LAYERS
from tickmart.plans.catalog import named_queries
from tickmart.session import build_session
from tickmart.sources.captures import read_landed_trades
from tickmart.sources.inputs import (
    create_literal_df,
    read_pair_coins,
    read_responses,
    read_table,
    stream_table,
)
from tickmart.streaming.bars import DailyBars, MinuteBars
from tickmart.streaming.bursts import TradeBursts
from tickmart.streaming.job import FLUSH_INTERVAL_SECONDS, StreamJob
from tickmart.streaming.landing import MarketSnapshots, TradeLanding
from tickmart.streaming.monitors import FeedHealth, LatestPrices, PriceAlerts

_MAX_DISPLAY_ROWS = 60

_STREAM_JOBS: dict[str, Callable[[Commands], StreamJob]] = {
    TradeLanding.name: lambda run: TradeLanding(run.warehouse, run.options.pairs),
    MarketSnapshots.name: lambda run: MarketSnapshots(run.warehouse),
    DailyBars.name: lambda run: DailyBars(run.warehouse),
    MinuteBars.name: lambda run: MinuteBars(run.warehouse),
    TradeBursts.name: lambda run: TradeBursts(run.warehouse),
    FeedHealth.name: lambda run: FeedHealth(run.warehouse),
    LatestPrices.name: lambda run: LatestPrices(run.warehouse, run.pair_coins),
    PriceAlerts.name: lambda run: PriceAlerts(
        run.warehouse, run.pair_coins, run.warehouse.raw["markets"].read
    ),
}

_STAR_SCHEMA_TABLES = ("fact_trades", "dim_coin", "dim_date")
_CHARTS = {
    "price_over_time": (dashboard.price_over_time, _STAR_SCHEMA_TABLES),
    "sentiment_over_time": (dashboard.sentiment_over_time, ("dim_sentiment",)),
    "volume_by_coin": (dashboard.volume_by_coin, _STAR_SCHEMA_TABLES),
    "price_vs_rolling_avg": (dashboard.price_vs_rolling_avg, _STAR_SCHEMA_TABLES),
    "market_cap_share": (dashboard.market_cap_share, ("fact_trades", "dim_coin")),
}


@dataclass(eq=False)
class Commands:
    """The subcommands. Each method's docstring is its help text."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.options.warehouse.rstrip("/"), self.options.name
        )

    @cached_property
    def pair_coins(self) -> DataFrame:
        return read_pair_coins(self.spark, self.options.data)

    def import_raw(self) -> Outcome:
        """Append one of the data folder's raw tables to the warehouse's."""
        source = self.options.source
        rows = self.spark.read.parquet(f"{self.options.data}/raw_{source}.parquet")
        count = rebuild.bulk_load(self.warehouse, source, rows)
        return Outcome(rows, [] if count else [f"raw_{source} has no rows"])

    def import_files(self) -> Outcome:
        """Load another collector's daily folders, whatever their column types."""
        wanted = (
            self.options.source,
            self.options.folder.rstrip("/"),
            self.options.dates,
        )
        return imports.import_daily_files(self.warehouse, *wanted)

    def land(self) -> Outcome:
        """Land a daily feed from its captured responses."""
        source = self.options.source
        responses = read_responses(self.spark, self.options.data, source)[source]
        return daily.land_new_dates(
            self.warehouse, source, responses, self.options.dates
        )

    def load(self) -> Outcome:
        """Load the landed days of a daily feed into its raw table."""
        return daily.load_new_dates(
            self.warehouse, self.options.source, self.options.dates
        )

    def daily(self) -> Outcome:
        """Land and load both daily feeds."""
        responses = read_responses(self.spark, self.options.data)
        return daily.daily_ingest_run(self.warehouse, responses, self.options.dates)

    def quarantine_responses(self) -> Outcome:
        """Set aside the requests to the daily feeds that gave no data."""
        rejects = reject_bad_responses(
            *read_responses(self.spark, self.options.data).values()
        )
        return Outcome(self.warehouse.set_aside("failed_responses", rejects, run="all"))

    def backfill_sentiment(self) -> Outcome:
        """Fill days without a score from the histories in later responses."""
        return Outcome(
            daily.sentiment_backfill(self.warehouse, self._input("sentiment_responses"))
        )

    def load_new_trades(self) -> Outcome:
        """Load the landed ticks that the raw table lacks."""
        return Outcome(
            ticks.load_new_trades(self.warehouse, self._landed_ticks()).appended
        )

    def load_ticks(self) -> Outcome:
        """The scheduled load: the new ticks of the configured pairs, by default for today."""
        self.options.dates = self.options.dates or DateRange.single(utc_today())
        pairs = self._asked_pairs() if self.options.pairs else self.pair_coins
        landed = self._landed_ticks(pairs)
        return Outcome(
            ticks.tick_load_run(self.warehouse, landed, pairs, self.options.dates)
        )

    def repair_gaps(self) -> Outcome:
        """Refill missing trade ids from the captured stream."""
        return Outcome(
            repair.repair_trade_gaps(self.warehouse, self._input("trade_messages"))
        )

    def archive(self) -> Outcome:
        """Compact old hourly folders of flushed ticks into one folder per date."""
        zone = archive.TieredLanding(self.warehouse)
        zone.archive_old(self.options.today or utc_today(), self.options.age_days)
        return Outcome(zone.contents())

    def load_trade_days(self) -> Outcome:
        """Load whole landed pair-days that the raw table lacks."""
        wanted = self.options.pairs, self.options.dates
        return Outcome(
            ticks.load_trade_days(self.warehouse, self._landed_ticks(), *wanted)
        )

    def compact(self) -> Outcome:
        """Merge the small files of some days of raw ticks."""
        return Outcome(ticks.compact_trade_days(self.warehouse, self.options.dates))

    def merge_ticks(self) -> Outcome:
        """Upsert landed ticks into the table of current ticks."""
        if self.options.start:
            ticks.initialize_current_ticks(
                self.warehouse, self.warehouse.raw["trades"].read()
            )
        return Outcome(ticks.merge_keep_last(self.warehouse, self._landed_ticks()))

    def rebucket(self) -> Outcome:
        """Refile the data folder's landed_trades by the hour in which they traded."""
        return Outcome(
            ticks.rebucket_landing(self.warehouse, self._input("landed_trades"))
        )

    def build(self) -> Outcome:
        """Publish the models in full, and check them."""
        models = self.warehouse.models(self.pair_coins, self.options.today)
        return build.build_marts(
            self.warehouse, models, self.options.layer or list(LAYERS)
        )

    def republish(self) -> Outcome:
        """Publish the models in full, and report what readers saw and what changed."""
        return Outcome(
            release.republish_marts(self.warehouse, self.pair_coins, self.options.today)
        )

    def refresh(self) -> Outcome:
        """Update the marts for the days that loads have changed."""
        return Outcome(
            refresh.refresh_marts(self.warehouse, self.pair_coins, self.options.today)
        )

    def check(self) -> Outcome:
        """Run the data checks without building."""
        return build.check_warehouse(
            self.warehouse, self.warehouse.models(self.pair_coins)
        )

    def rebuild(self) -> Outcome:
        """Run every stage, from the captured feeds to the checked marts."""
        messages = stream_table(self.spark, self.options.data, "trade_messages")
        responses = read_responses(self.spark, self.options.data)
        return rebuild.feeds_to_fact(
            self.warehouse, messages, responses, self.pair_coins, self.options.today
        )

    def stream(self) -> Outcome:
        """Run a streaming job until it is interrupted, then flush once more."""
        job = _STREAM_JOBS[self.options.job](self)
        source = stream_table(
            self.spark, self.options.data, job.source, self.options.files
        )
        if self.options.once:
            return Outcome(job.drain(source))
        stop = Event()
        for number in (signal.SIGINT, signal.SIGTERM):
            signal.signal(number, lambda *_: stop.set())
        return Outcome(job.run(source, stop, self.options.flush_seconds))

    def chart(self) -> Outcome:
        """Query the stored marts for a dashboard chart."""
        query, tables = _CHARTS[self.options.chart]
        return Outcome(query(*(self.warehouse.marts[name].read() for name in tables)))

    def query(self) -> Outcome:
        """Run a named query on the data folder."""
        return Outcome(
            named_queries()[self.options.query](self.spark, self.options.data)
        )

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.options.data, name)

    def _asked_pairs(self) -> DataFrame:
        return create_literal_df(
            self.spark, {"symbol": "string"}, [[p] for p in self.options.pairs]
        )

    def _landed_ticks(self, pairs: DataFrame | None = None) -> DataFrame:
        """The ticks of the asked dates and pairs. No other landing folder is opened."""
        dates = self.options.dates
        landing = self.warehouse.landing["trades"]
        if pairs is None and self.options.pairs:
            pairs = self._asked_pairs()
        if self.options.collector:
            landed = read_landed_trades(self.spark, self.options.collector)
        elif self.options.external:
            landed = self._input("landed_trades")
        elif pairs is not None:
            folders = pairs.select(pair_folder("symbol").alias("pair"))
            if dates:
                days = sequence(lit(dates.first), lit(dates.last))
                folders = folders.withColumn("dt", explode(days))
            landed = landing.read_folders(folders)
        else:
            landed = (
                landing.read_folders(dates.spine(self.spark, "dt"))
                if dates
                else landing.read()
            )
        if self.options.pairs:
            landed = landed.where(upper("symbol").isin(self.options.pairs))
        return landed.where(dates.contains("dt")) if dates else landed


def _date_range(text: str) -> DateRange:
    first, _, last = text.partition("..")
    dates = DateRange(date.fromisoformat(first), date.fromisoformat(last or first))
    if dates.last < dates.first:
        raise argparse.ArgumentTypeError("the range ends before it starts")
    return dates


def _pair_list(text: str) -> list[str]:
    return [pair.strip().upper() for pair in text.split(",") if pair.strip()]


def _build_parser() -> argparse.ArgumentParser:
    def argument(name: str, **settings: object) -> tuple[str, dict]:
        return name, settings

    feed = argument("source", choices=list(daily.DAILY_FEEDS))
    dates = argument(
        "--dates", type=_date_range, help="DAY or FIRST..LAST (default: all)"
    )
    today = argument(
        "--today", type=date.fromisoformat, help="last calendar day (default: today)"
    )
    pairs = argument(
        "--pairs", type=_pair_list, help="comma-separated pairs (default: all)"
    )
    landed = [
        dates,
        pairs,
        argument(
            "--external",
            action="store_true",
            help="take the ticks from DATA/landed_trades",
        ),
        argument(
            "--collector",
            metavar="ROOT",
            help="take them from a collector's hourly files",
        ),
    ]
    start = argument(
        "--start", action="store_true", help="first fill it from the raw table"
    )
    layer = argument(
        "--layer", action="append", choices=list(LAYERS), help="(default: all)"
    )
    streaming = [
        argument("job", choices=list(_STREAM_JOBS)),
        argument("--flush-seconds", type=int, default=FLUSH_INTERVAL_SECONDS),
        argument("--files", type=int, help="most input files per batch"),
        argument(
            "--pairs",
            type=_pair_list,
            help="pairs that trade_landing keeps (default: all)",
        ),
        argument("--once", action="store_true", help="flush the backlog and stop"),
    ]
    arguments = {
        Commands.import_raw: [
            argument("source", choices=["trades", *daily.DAILY_FEEDS])
        ],
        Commands.import_files: [
            feed,
            argument("folder", help="holds folders dt=DATE"),
            dates,
        ],
        Commands.land: [feed, dates],
        Commands.load: [feed, dates],
        Commands.daily: [dates],
        Commands.quarantine_responses: [],
        Commands.backfill_sentiment: [],
        Commands.load_new_trades: landed,
        Commands.load_ticks: landed,
        Commands.load_trade_days: landed,
        Commands.repair_gaps: [],
        Commands.archive: [
            today,
            argument("--age-days", type=int, default=archive.ARCHIVE_AGE_DAYS),
        ],
        Commands.compact: [
            argument("dates", type=_date_range, help="DAY or FIRST..LAST")
        ],
        Commands.merge_ticks: [start, *landed],
        Commands.rebucket: [],
        Commands.build: [layer, today],
        Commands.republish: [today],
        Commands.refresh: [today],
        Commands.check: [],
        Commands.rebuild: [today],
        Commands.stream: streaming,
        Commands.chart: [argument("chart", choices=list(_CHARTS))],
        Commands.query: [
            argument("query", choices=sorted(named_queries()), metavar="NAME")
        ],
    }

    parser = argparse.ArgumentParser(prog="tickmart", description=__doc__)
    parser.add_argument("--data", default="data", help="folder of the input tables")
    parser.add_argument(
        "--warehouse", help="root folder on shared storage; only query needs none"
    )
    parser.add_argument(
        "--name", default="tickmart", help="prefix of its catalog schemas"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, specs in arguments.items():
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, settings in specs:
            subparser.add_argument(name, **settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand, show or write its result, and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.warehouse is None and options.command is not Commands.query:
        parser.error("the command needs --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickmart").setLevel(logging.INFO)
    outcome = options.command(Commands(spark or build_session(options.master), options))
    if options.output:
        outcome.report.write.parquet(options.output)
    else:
        outcome.report.show(_MAX_DISPLAY_ROWS)
    return 1 if outcome.failures else 0
