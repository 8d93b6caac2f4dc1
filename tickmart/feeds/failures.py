"""Detection of failed responses from the daily feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, exists, lit, when

from tickmart.feeds.markets import scan_market_payloads
from tickmart.feeds.sentiment import scan_sentiment_payloads
from tickmart.functions.times import epoch_date
from tickmart.session import checkpoint
from tickmart.sources.schemas import MARKET_RESPONSES


def reject_bad_responses(
    market_responses: DataFrame, sentiment_responses: DataFrame
) -> DataFrame:
    """Return failed responses with a reason and whether another attempt ``recovered`` the data.

    A sentiment response also fails if its history has no record for the run date. That feed is
    not paginated, so its ``page_no`` is 0.
    """
    markets = scan_market_payloads(market_responses).withColumn(
        "source", lit("markets")
    )
    has_run_date = exists(
        "records", lambda item: epoch_date(item.time_ms) == col("run_date")
    )
    sentiment = scan_sentiment_payloads(sentiment_responses).withColumns(
        {
            "source": lit("sentiment"),
            "page_no": lit(0),
            "reason": coalesce(
                "reason", when(~has_run_date, "no record for the run date")
            ),
        }
    )
    columns = ["source", *MARKET_RESPONSES, "reason"]
    is_failed = col("reason").isNotNull()
    validation_results = markets.select(columns).union(sentiment.select(columns))
    # Both sides of the join below read these results; checkpoint so each body is parsed only once.
    attempts = checkpoint(
        validation_results.withColumn("body", when(is_failed, col("body")))
    )
    request_keys = ["source", "run_date", "page_no"]
    recovery_status = attempts.groupBy(request_keys).agg(
        bool_or(~is_failed).alias("recovered")
    )
    return (
        attempts.where(is_failed)
        .join(recovery_status, request_keys)
        .select(*columns, "recovered")
    )
