"""Strict, case-sensitive parsing of JSON payloads.

``from_json`` is strict about bigint, double and boolean fields, returning null on a type mismatch,
but it coerces any value into a string or decimal field. Where that matters, declare the field as a
variant and extract it with these helpers. Variants are several times slower than typed fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

from tickmart.functions.columns import ColumnOrName, as_column
from tickmart.functions.numbers import BIGINT_LIMIT, finite_or_null

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def with_parsed_json(df: DataFrame, json_col: str, sql_type: str) -> DataFrame:
    """Parse ``json_col`` as ``sql_type`` into ``document`` and add an ``is_json`` validity flag.

    Spark ignores content after the first value and tolerates some syntax errors in the fields it
    converts. To catch both, the text is wrapped twice: as a field value that is parsed, and as
    array content that is skipped. Each wrapper ends with a sentinel, the text's hash, that must be
    read back intact. Only valid JSON passes both checks.
    """
    sentinel = xxhash64(json_col)

    def parse_with_sentinel(prefix: str, suffix: str, schema: str) -> Column:
        wrapped = concat(
            lit(prefix), json_col, lit(suffix + ',"seal":'), sentinel, lit("}")
        )
        return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)

    parse_exprs = {
        "parsed": parse_with_sentinel(
            '{"document":', "", f"document {sql_type}, seal bigint"
        ),
        "skipped": parse_with_sentinel('{"document":[', "]", "seal bigint"),
    }
    is_json = col("parsed.seal").eqNullSafe(sentinel) & col("skipped.seal").eqNullSafe(
        sentinel
    )
    parsed = df.withColumns(parse_exprs)
    return parsed.select(*df.columns, "parsed.document", is_json.alias("is_json"))


def is_string(value: ColumnOrName) -> Column:
    """Check whether a variant is a non-null JSON string."""
    return schema_of_variant(value).eqNullSafe("STRING")


def as_string(value: ColumnOrName) -> Column:
    """Extract a JSON string from a variant, or return null for any other type."""
    return when(is_string(value), as_column(value).try_cast("string"))


def as_whole_number(value: ColumnOrName, sql_type: str) -> Column:
    """Truncate a numeric variant to ``sql_type``. Return null if non-numeric or out of range."""
    variant_type = schema_of_variant(value)
    value = as_column(value)
    is_double_below_limit = (variant_type == "DOUBLE") & (
        value.try_cast("double") < BIGINT_LIMIT
    )
    return when(
        variant_type.rlike("^(BIGINT|DECIMAL)") | is_double_below_limit,
        value.try_cast(sql_type),
    )


def as_amount(text: ColumnOrName) -> Column:
    """Parse a string field as a double if it held a finite decimal (quoted or not), else null."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
