"""Validation of captured HTTP responses with JSON bodies, shared by both daily feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

HTTP_OK = 200


def transport_error_reason() -> Column:
    """Return an extensible ``when`` chain that labels timeouts, HTTP errors and invalid JSON."""
    status = col("http_status")
    return (
        when(status.isNull(), "request timed out")
        .when(status != HTTP_OK, concat(lit("HTTP status "), status))
        .when(~col("is_json"), "body is not valid JSON")
    )
