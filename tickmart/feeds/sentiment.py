"""Parse the sentiment feed. Each response contains a history of daily scores, newest first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tickmart.feeds.responses import transport_error_reason
from tickmart.functions import payloads
from tickmart.functions.times import SECOND_MS, epoch_date, epoch_to_iso, to_iso
from tickmart.operators.selection import (
    with_pushdown_barrier,
    earliest_per_key,
    latest_per_key,
)
from tickmart.sources.schemas import RAW_SENTIMENT

# Read records as strings and parse them individually so a malformed one does not affect the rest.
_ENVELOPE_SCHEMA = "struct<data array<string>, metadata struct<error string>>"
_RECORD_SCHEMA = "value variant, value_classification variant, timestamp variant"


def scan_sentiment_payloads(responses: DataFrame) -> DataFrame:
    """Add each response's valid ``records`` and a rejection ``reason`` (null if usable).

    A response that reports an error is rejected even if it contains data.
    """
    documents = payloads.with_parsed_json(responses, "body", _ENVELOPE_SCHEMA)
    history = col("document.data")
    error = col("document.metadata.error")
    # Exclude string-encoded objects: a real object appears verbatim in the array's JSON text,
    # whereas a string-encoded one has escaped quotes.
    documents = with_pushdown_barrier(
        documents, array_text=from_json("body", "data string")["data"]
    )
    objects = transform(
        history, lambda text: when(col("array_text").contains(text), text)
    )
    parsed = transform(objects, lambda text: from_json(text, _RECORD_SCHEMA))
    records = F.filter(transform(parsed, _parse_record), _is_complete)
    reason = (
        transport_error_reason()
        .when(error != "", concat(lit("feed error: "), error))
        .when(history.isNull(), "body has no data array")
    )
    validated = with_pushdown_barrier(documents, records=records, reason=reason)
    return validated.drop("document", "is_json", "array_text")


def normalize_sentiment(responses: DataFrame) -> DataFrame:
    """Return one raw row per valid record in each usable response, without deduplicating dates."""
    return _explode_records(responses).select("response_id", "position", *RAW_SENTIMENT)


def sentiment_for_dates(responses: DataFrame) -> DataFrame:
    """Return, for each run date, the first score for that date in that run date's responses."""
    run_date_records = _explode_records(responses).where(
        col("score_date") == col("run_date").cast("string")
    )
    earliest = earliest_per_key(
        run_date_records, ["run_date"], ["fetched_at", "response_id", "position"]
    )
    return earliest.select(*RAW_SENTIMENT)


def get_latest_scores(responses: DataFrame) -> DataFrame:
    """Return each score date's first record from the latest response that contains the date."""
    records = _explode_records(responses).withColumn("nearness", -col("position"))
    latest = latest_per_key(
        records, ["score_date"], ["fetched_at", "response_id", "nearness"]
    )
    return latest.select(*RAW_SENTIMENT)


def _explode_records(responses: DataFrame) -> DataFrame:
    valid_responses = scan_sentiment_payloads(responses).where(col("reason").isNull())
    return valid_responses.select(
        "response_id", "run_date", "fetched_at", inline("records")
    ).withColumns(
        {
            "score_date": epoch_date("time_ms").cast("string"),
            "timestamp_utc": epoch_to_iso("time_ms"),
            "ingested_at": to_iso("fetched_at"),
        }
    )


def _parse_record(record: Column, position: Column) -> Column:
    def get_string(key: str) -> Column:
        return payloads.as_string(record[key])

    def parse_unsigned_int(key: str, max_digits: int) -> Column:
        return when(
            get_string(key).rlike(rf"^\d{{1,{max_digits}}}\z"),
            get_string(key).try_cast("bigint"),
        )

    return struct(
        position.alias("position"),
        parse_unsigned_int("value", 9).cast("int").alias("score"),
        get_string("value_classification").alias("classification"),
        (parse_unsigned_int("timestamp", 11) * SECOND_MS).alias("time_ms"),
    )


def _is_complete(record: Column) -> Column:
    return (
        record.score.isNotNull()
        & record.classification.isNotNull()
        & record.time_ms.isNotNull()
    )
