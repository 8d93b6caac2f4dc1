"""Nightly build: fully rebuild and publish the models, then run data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, when

from tickmart.jobs.build_state import BuildState
from tickmart.jobs.warehouse import Outcome, Warehouse
from tickmart.models.lineage import LAYER_BY_MODEL, LAYERS, Models
from tickmart.models.views import VIEWS
from tickmart.quality.checks import ROW_COUNT, Check, count_rows, quality_report
from tickmart.quality.suite import WAREHOUSE_CHECKS
from tickmart.session import checkpoint, run_concurrently
from tickmart.sources.files import HadoopFileSystem
from tickmart.sources.inputs import create_literal_df
from tickmart.sources.parquet_table import create_schema
from tickmart.sources.schemas import PAIR_COINS


def build_marts(
    warehouse: Warehouse,
    models: Models,
    layers: Sequence[str] = tuple(LAYERS),
    refreshable: bool = True,
) -> Outcome:
    """Publish the given layers with ``materialize_models``, then run data quality checks.

    A failed check marks the run as failed but does not roll anything back. The report has one row
    per model, with its published row count and number of failed checks.
    """
    published = materialize_models(
        warehouse, models, layers, refreshable, pin=Models.pinned
    )
    checks_and_counts = [
        *_get_checks_for_models(published),
        *map(count_rows, published),
    ]
    results = checkpoint(quality_report(published, checks_and_counts))
    is_row_count = col("check_name") == ROW_COUNT
    model_stats = results.groupBy("model").agg(
        F.sum(when(is_row_count, col("failures"))).alias("row_count"),
        count_if(~is_row_count & ~col("passed")).alias("failed_checks"),
    )
    metadata_rows = [
        (model, layer, "view" if model in VIEWS else "table")
        for model, layer in LAYER_BY_MODEL.items()
    ]
    metadata = create_literal_df(
        warehouse.spark,
        dict.fromkeys(("model", "layer", "kind"), "string"),
        metadata_rows,
    )
    return Outcome(
        metadata.join(model_stats, "model"),
        _record_check_results(warehouse, results).failures,
    )


def materialize_models(
    warehouse: Warehouse,
    models: Models,
    layers: Sequence[str] = tuple(LAYERS),
    refreshable: bool = True,
    before_publishing: Callable[[Mapping[str, DataFrame]], None] | None = None,
    pin: Callable[[Models], Models] = Models.pinned_for_marts,
) -> dict[str, DataFrame]:
    """Publish the models in the given layers and return their DataFrames, keyed by name.

    Staging and intermediate models become persistent views over the raw tables. All marts are first
    staged alongside the published versions and passed to ``before_publishing``. A failure up to
    that point does not affect readers. The marts are then swapped in, dimensions before the fact
    table so that its foreign keys always resolve.

    Set ``refreshable`` to false if the raw tables are not partitioned by day. ``pin`` computes the
    marts' shared inputs once; use ``Models.pinned`` if the caller also reads all bars.
    """
    model_names = [model for model, layer in LAYER_BY_MODEL.items() if layer in layers]
    if views := [name for name in model_names if name in VIEWS]:
        _publish_views(warehouse, models.pair_coins, through=views[-1])
    if "marts" not in layers:
        return {
            name: warehouse.spark.table(warehouse.model_name(name))
            for name in model_names
        }

    pinned_models = pin(models)
    state = BuildState(warehouse)
    marts = {name: warehouse.mart(name) for name in LAYERS["marts"]}
    write_tasks = [
        partial(mart.write_aside, getattr(pinned_models, name))
        for name, mart in marts.items()
    ]
    staged_marts = dict(zip(marts, run_concurrently(warehouse.spark, write_tasks)))
    if before_publishing:
        before_publishing(staged_marts)
    state.forget()
    for mart in marts.values():
        mart.publish()
    if refreshable:
        state.record(pinned_models)
    # Reuse the bars computed for the marts, since querying their views would rescan all ticks.
    intermediates = {
        name: getattr(pinned_models, name) for name in LAYERS["intermediate"]
    }
    return {
        name: (
            intermediates[name]
            if name in intermediates
            else warehouse.spark.table(warehouse.model_name(name))
        )
        for name in model_names
    }


def run_checks(warehouse: Warehouse, models: Mapping[str, DataFrame]) -> Outcome:
    """Run every declared check on the given models, store the results and log the run."""
    return _record_check_results(
        warehouse, checkpoint(quality_report(models, _get_checks_for_models(models)))
    )


def check_warehouse(warehouse: Warehouse, models: Models) -> Outcome:
    """Run all checks on the stored marts and their upstream ``models``."""
    stored_marts = {name: table.read() for name, table in warehouse.marts.items()}
    return run_checks(warehouse, models.pinned().by_name() | stored_marts)


def _publish_views(warehouse: Warehouse, pair_coins: DataFrame, through: str) -> None:
    """Create or replace the views in build order, up to and including ``through``."""
    spark = warehouse.spark
    raw_schema = warehouse.schema_name("raw")
    warehouse.ensure_raw_tables()
    mapping_table = warehouse.table("raw/pair_coins", PAIR_COINS)
    stored_mapping = mapping_table.read()
    if (
        not stored_mapping.exceptAll(pair_coins)
        .union(pair_coins.exceptAll(stored_mapping))
        .isEmpty()
    ):
        mapping_table.overwrite(pair_coins)
    mapping_table.register(raw_schema, "pair_coins")
    tables = {name: f"{raw_schema}.{name}" for name in (*warehouse.raw, "pair_coins")}
    for model, statement in VIEWS.items():
        location = HadoopFileSystem(spark, warehouse.root).absolute(warehouse.root)
        create_schema(spark, warehouse.schema_name(LAYER_BY_MODEL[model]), location)
        tables[model] = warehouse.model_name(model)
        ddl_command = "ALTER" if spark.catalog.tableExists(tables[model]) else "CREATE"
        spark.sql(
            f"{ddl_command} VIEW {tables[model]} AS {statement.format_map(tables)}"
        )
        if model == through:
            return


def _get_checks_for_models(models: Mapping[str, DataFrame]) -> list[Check]:
    return [check for check in WAREHOUSE_CHECKS if check.model in models]


def _record_check_results(warehouse: Warehouse, results: DataFrame) -> Outcome:
    """Store the check results and log the run."""
    report = results.where(col("check_name") != ROW_COUNT)
    timestamped = report.withColumn("checked_at", current_timestamp())
    warehouse.table("state/check_results", dict(timestamped.dtypes)).append(timestamped)
    failures = [
        f"{check.model}.{check.column_name} fails {check.check_name} ({check.failures})"
        for check in sorted(report.where("NOT passed").collect())
    ]
    return warehouse.finish_run("checks", report, failures)
