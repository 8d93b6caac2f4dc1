"""Import daily files written by an external collector, handling schema drift between dates."""

from __future__ import annotations

import logging
from collections import defaultdict
from datetime import date
from functools import partial, reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import StructType

from tickmart.dates import DateRange
from tickmart.functions.numbers import BIGINT_LIMIT
from tickmart.functions.times import parse_date
from tickmart.jobs.daily import DAILY_FEEDS
from tickmart.jobs.warehouse import Outcome, Warehouse
from tickmart.session import run_concurrently
from tickmart.sources.files import HadoopFileSystem
from tickmart.sources.inputs import create_literal_df
from tickmart.sources.schemas import INPUT_TABLES, Schema

log = logging.getLogger(__name__)

_INTEGER_TYPES = ("int", "bigint")
_FILE_TYPES_SCHEMA = {
    "load_date": "date",
    "column_name": "string",
    "file_type": "string",
}


def import_daily_files(
    warehouse: Warehouse, source: str, base_path: str, dates: DateRange | None = None
) -> Outcome:
    """Load a feed's ``dt=DATE`` partitions for ``dates`` (default: all), cast to the raw schema.

    Each partition is read with its own schema. Dates already in the raw table are skipped. A date
    is rejected if its files cannot be read together, lack a column, require a lossy cast or contain
    a row for another date. Rejected dates do not block the rest, which are each loaded atomically.

    The report has one row per date and integer column, with the column's source type and its
    current row count, null count, minimum and maximum in the raw table.
    """
    spark = warehouse.spark
    raw = warehouse.raw[source]
    target_schema = INPUT_TABLES[f"raw_{source}"]
    date_col = DAILY_FEEDS[source].date_text
    schemas = _infer_schemas_by_date(spark, base_path, dates)
    days = create_literal_df(spark, {"dt": "date"}, [[day] for day in schemas])

    def read_raw_partitions() -> DataFrame:
        return raw.read_folders(days).withColumn("load_date", parse_date(date_col))

    raw.recover()
    # Each collect below returns at most one row per date.
    existing_dates = {
        row.load_date
        for row in read_raw_partitions().select("load_date").distinct().collect()
    }
    paths_by_schema, rejected_dates = defaultdict(list), set()
    for day in schemas.keys() - existing_dates:
        if set(target_schema) <= set(schemas[day].names):
            paths_by_schema[schemas[day]].append(f"{base_path}/dt={day}")
        else:
            rejected_dates.add(day)
    if paths_by_schema:
        dfs = (
            _read_and_cast(target_schema, spark, base_path, *group)
            for group in paths_by_schema.items()
        )
        df = reduce(DataFrame.union, dfs)
        invalid_rows = df.where(
            col("altered") | ~col("dt").eqNullSafe(parse_date(date_col))
        )
        rejected_dates |= {
            row.dt for row in invalid_rows.select("dt").distinct().collect()
        }
        rows_to_load = df.where(~col("dt").isin(sorted(rejected_dates)))
        with warehouse.loading(source, rows_to_load):
            raw.append_whole(rows_to_load)

    integer_cols = [
        name for name, sql_type in target_schema.items() if sql_type in _INTEGER_TYPES
    ]
    report = _build_import_report(read_raw_partitions(), schemas, integer_cols).select(
        lit(source).alias("source"), "*"
    )
    failures = [
        f"the {source} files of {day} do not fit the raw table"
        for day in sorted(rejected_dates)
    ]
    return warehouse.finish_run(f"import {source}", report, failures)


def _infer_schemas_by_date(
    spark: SparkSession, base_path: str, dates: DateRange | None
) -> dict[date, StructType]:
    """Infer each date's merged schema, which is empty if its files are unreadable or conflict."""

    def infer_schema(day: date) -> StructType:
        try:
            return (
                spark.read.option("mergeSchema", True)
                .parquet(f"{base_path}/dt={day}")
                .schema
            )
        except (PySparkException, Py4JJavaError):
            return StructType()

    days = []
    for path in HadoopFileSystem(spark, base_path).matching(
        f"{base_path}/dt=????-??-??"
    ):
        try:
            days.append(date.fromisoformat(path.rpartition("=")[2]))
        except ValueError:
            log.warning("%s names no real date and is left out", path)
    days = [day for day in days if dates is None or dates.first <= day <= dates.last]
    return dict(
        zip(days, run_concurrently(spark, [partial(infer_schema, day) for day in days]))
    )


def _read_and_cast(
    target_schema: Schema,
    spark: SparkSession,
    base_path: str,
    source_schema: StructType,
    paths: list[str],
) -> DataFrame:
    """Read and cast to ``target_schema``, adding ``dt`` and an ``altered`` flag for lossy casts."""
    read_schema = StructType(
        [field for field in source_schema if field.name != "dt"]
    ).add("dt", "date")
    df = spark.read.schema(read_schema).option("basePath", base_path).parquet(*paths)

    def is_lossy_cast(name: str) -> Column:
        value = col(name)
        source_type = source_schema[name].dataType
        fails_round_trip = (
            ~value.try_cast(target_schema[name]).try_cast(source_type).eqNullSafe(value)
        )
        if target_schema[name] == "bigint" and source_type.simpleString() in (
            "float",
            "double",
        ):
            return fails_round_trip | (value >= BIGINT_LIMIT).eqNullSafe(True)
        return fails_round_trip

    casts = (
        col(name).try_cast(sql_type).alias(name)
        for name, sql_type in target_schema.items()
    )
    return df.select(
        *casts, "dt", reduce(or_, map(is_lossy_cast, target_schema)).alias("altered")
    )


def _build_import_report(
    df: DataFrame, schemas: dict[date, StructType], columns: list[str]
) -> DataFrame:
    file_type_rows = [
        (
            day,
            name,
            schema[name].dataType.simpleString() if name in schema.names else None,
        )
        for day, schema in schemas.items()
        for name in columns
    ]
    unpivoted = df.unpivot("load_date", columns, "column_name", "value")
    column_stats = unpivoted.groupBy("load_date", "column_name").agg(
        count("*").alias("rows_loaded"),
        count_if(isnull("value")).alias("null_count"),
        F.min("value").cast("bigint").alias("min_value"),
        F.max("value").cast("bigint").alias("max_value"),
    )
    file_types = create_literal_df(df.sparkSession, _FILE_TYPES_SCHEMA, file_type_rows)
    joined = file_types.join(column_stats, ["load_date", "column_name"], "left")
    return joined.fillna(0, ["rows_loaded", "null_count"])
