"""Define data quality checks on named models and run them together.

Each model is scanned once, regardless of how many checks it has. Each check flags its candidate
violations, and a single aggregation counts them per check and value. Uniqueness checks on integer
columns group by the numeric value and cast only failing values to strings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tickmart.sources.inputs import create_literal_df

NOT_NULL, UNIQUE = "not_null", "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
ROW_COUNT = "row_count"

_LABELS_SCHEMA = {
    "check_no": "int",
    "model": "string",
    "column_name": "string",
    "check_name": "string",
}
_CANDIDATE_TYPE = "struct<check_no: int, number: bigint, text: string>"


@dataclass(frozen=True)
class Check:
    """A data quality rule on a model's columns. Create it with one of the ``check_`` functions."""

    name: str
    model: str
    columns: tuple[str, ...]
    accepted: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None

    def value(self) -> Column:
        """Return the checked value as a string, or null if any checked column is null."""
        if self.name in (NOT_NULL, ROW_COUNT):
            return lit(None).cast("string")
        if len(self.columns) == 1:
            return col(self.columns[0]).cast("string")
        all_not_null = expr(
            " AND ".join(f"`{name}` IS NOT NULL" for name in self.columns)
        )
        return when(all_not_null, to_json(struct(*self.columns)))

    def may_fail(self) -> Column:
        """Return a predicate matching the rows that could violate this check."""
        if self.name == ROW_COUNT:
            return lit(True)
        if self.name == NOT_NULL:
            return col(self.columns[0]).isNull()
        if self.name == ACCEPTED_VALUES:
            return ~self.value().isin(*self.accepted)
        return self.value().isNotNull()


def check_not_null(model: str, column: str) -> Check:
    """Create a check that counts one failure per row in which the column is null."""
    return Check(NOT_NULL, model, (column,))


def check_unique(model: str, *columns: str) -> Check:
    """Create a check that counts one failure per duplicated non-null value or composite key."""
    return Check(UNIQUE, model, columns)


def check_accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    """Create a check that counts one failure per distinct non-null value not in ``values``."""
    return Check(ACCEPTED_VALUES, model, (column,), accepted=tuple(values))


def check_relationships(
    model: str, column: str, parent_model: str, parent_column: str
) -> Check:
    """Create a check that counts one failure per row whose non-null key is not in the parent."""
    return Check(RELATIONSHIPS, model, (column,), parent=(parent_model, parent_column))


def count_rows(model: str) -> Check:
    """Create a pseudo-check that "fails" every row, to count rows without an extra scan."""
    return Check(ROW_COUNT, model, ())


def quality_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each value that fails a check, with its row count."""
    violations_df = _find_violations(models, checks)
    labelled_df = violations_df.join(
        broadcast(_build_check_labels(violations_df, checks)), "check_no"
    )
    return labelled_df.select(
        "model", "column_name", "check_name", "value", "row_count"
    )


def quality_report(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its failure count. All checks run even if some fail."""
    counts_df = (
        _find_violations(models, checks)
        .groupBy("check_no")
        .agg(F.sum("row_count").alias("rows"), count("*").alias("values"))
    )
    is_row_level = col("check_name").isin(NOT_NULL, RELATIONSHIPS, ROW_COUNT)
    failure_count = zeroifnull(when(is_row_level, col("rows")).otherwise(col("values")))
    return (
        _build_check_labels(counts_df, checks)
        .join(broadcast(counts_df), "check_no", "left")
        .select("model", "column_name", "check_name", failure_count.alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def _build_check_labels(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    rows = [
        (idx, check.model, ", ".join(check.columns), check.name)
        for idx, check in enumerate(checks)
    ]
    return create_literal_df(df.sparkSession, _LABELS_SCHEMA, rows)


def _find_violations(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return ``check_no``, ``value`` and ``row_count`` for each failing value."""
    model_names = dict.fromkeys(check.model for check in checks)
    candidates_df = reduce(
        DataFrame.union,
        (_find_candidate_violations(models[m], m, checks) for m in model_names),
    )
    unique_check_indices = [
        idx for idx, check in enumerate(checks) if check.name == UNIQUE
    ]
    violations_df = (
        candidates_df.groupBy("check_no", "number", "text")
        .agg(count("*").alias("row_count"))
        .where(~col("check_no").isin(unique_check_indices) | (col("row_count") > 1))
        .selectExpr("check_no", "coalesce(text, string(number)) AS value", "row_count")
    )
    parent_key_dfs = [
        models[check.parent[0]].select(
            lit(idx).alias("check_no"),
            col(check.parent[1]).cast("string").alias("value"),
        )
        for idx, check in enumerate(checks)
        if check.parent
    ]
    if not parent_key_dfs:
        return violations_df
    return violations_df.join(
        reduce(DataFrame.union, parent_key_dfs), ["check_no", "value"], "anti"
    )


def _find_candidate_violations(
    df: DataFrame, model: str, checks: Sequence[Check]
) -> DataFrame:
    """Return ``check_no`` and the value (``number`` or ``text``) for each check a row may fail."""
    integer_columns = {
        (name,) for name, sql_type in df.dtypes if sql_type in ("int", "bigint")
    }
    model_checks = {
        idx: check for idx, check in enumerate(checks) if check.model == model
    }

    def build_candidate(idx: int, check: Check) -> Column:
        if check.name == UNIQUE and check.columns in integer_columns:
            number = col(check.columns[0])
            text = lit(None)
            may_fail = number.isNotNull()
        else:
            number = lit(None)
            text = check.value()
            may_fail = check.may_fail()
        return when(may_fail, struct(lit(idx), number, text).cast(_CANDIDATE_TYPE))

    candidates = {
        idx: build_candidate(idx, check) for idx, check in model_checks.items()
    }
    # Nulls are rare, so skip building the not-null candidates for rows that have no nulls.
    null_conditions = [
        check.may_fail() for check in model_checks.values() if check.name == NOT_NULL
    ]
    default_candidates = array(
        *(
            candidates[idx]
            for idx, check in model_checks.items()
            if check.name != NOT_NULL
        )
    )
    row_candidates = when(
        reduce(or_, null_conditions, lit(False)), array(*candidates.values())
    ).otherwise(default_candidates)
    exploded_df = df.select(explode_outer(row_candidates).alias("mark"))
    return exploded_df.select("mark.*").where(col("check_no").isNotNull())
