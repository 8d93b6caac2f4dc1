"""Rebuild a live warehouse and report reader-visible row counts and changed rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from tickmart.functions.numbers import finite_or_null
from tickmart.jobs.build import materialize_models
from tickmart.jobs.warehouse import Warehouse
from tickmart.models.lineage import LAYER_BY_MODEL
from tickmart.session import run_concurrently
from tickmart.sources.inputs import create_literal_df

# Relative tolerance: well above rounding error from summation order, well below real changes.
_TOLERANCE = 1e-9
_REPORT_SCHEMA = {"model": "string", "layer": "string"} | dict.fromkeys(
    ("rows_before", "rows_during", "rows_after", "rows_changed"), "bigint"
)


def republish_marts(
    warehouse: Warehouse,
    pair_coins: DataFrame,
    today: date | None = None,
    load_new_data: Callable[[], object] | None = None,
) -> DataFrame:
    """Run ``load_new_data``, rebuild all models, and return one report row per model.

    A separate session counts each published model's rows before the load, while the new marts are
    staged but unpublished, and after publishing. A count is null if the model is not in the
    catalog. For a mart, ``rows_changed`` counts the keys present in both releases whose rows
    differ, ignoring ``loaded_at``.
    """
    rows_before = _count_published_rows(warehouse)
    rows_during = {}
    rows_changed = {}

    def compare_releases(staged: Mapping[str, DataFrame]) -> None:
        published = warehouse.marts
        diffs = {
            name: find_changed_keys(published[name].read(), df)
            for name, df in staged.items()
        }
        tasks = [
            lambda: rows_during.update(_count_published_rows(warehouse)),
            lambda: rows_changed.update(_count_rows(diffs)),
        ]
        run_concurrently(warehouse.spark, tasks)

    if load_new_data:
        load_new_data()
    materialize_models(
        warehouse,
        warehouse.models(pair_coins, today),
        before_publishing=compare_releases,
    )
    metrics = rows_before, rows_during, _count_published_rows(warehouse), rows_changed
    rows = [
        (*item, *(counts.get(item[0]) for counts in metrics))
        for item in LAYER_BY_MODEL.items()
    ]
    return create_literal_df(warehouse.spark, _REPORT_SCHEMA, rows)


def find_changed_keys(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the keys (first column) whose rows differ between two releases of a mart."""

    def values_match(name: str, sql_type: str) -> Column:
        old = col(f"old.{name}")
        new = col(f"new.{name}")
        if sql_type != "double":
            return old.eqNullSafe(new)
        is_close = finite_or_null(F.abs(old - new)) <= _TOLERANCE * least(
            F.abs(old), F.abs(new)
        )
        return old.eqNullSafe(new) | is_close.eqNullSafe(True)

    key = new_df.columns[0]
    is_equal = reduce(
        and_, (values_match(*c) for c in new_df.dtypes[1:] if c[0] != "loaded_at")
    )
    return (
        old_df.alias("old").join(new_df.alias("new"), key).where(~is_equal).select(key)
    )


def _count_published_rows(warehouse: Warehouse) -> dict[str, int]:
    session = warehouse.spark.newSession()
    table_names = {model: warehouse.model_name(model) for model in LAYER_BY_MODEL}
    published = filter(
        lambda model: session.catalog.tableExists(table_names[model]), table_names
    )
    return _count_rows(
        {model: session.table(table_names[model]) for model in published}
    )


def _count_rows(dataframes: Mapping[str, DataFrame]) -> dict[str, int]:
    counts = [df.select(lit(name), count("*")) for name, df in dataframes.items()]
    return dict(reduce(DataFrame.union, counts).collect()) if counts else {}
