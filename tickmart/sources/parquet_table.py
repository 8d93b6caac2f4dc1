"""Parquet tables with a declared schema and crash-recoverable writes.

Spark's writer tolerates executor loss, but its job commit moves files one by one. If the whole
application crashes during the commit, an append is left incomplete, and a partition that was being
rewritten from its own rows is lost. Such writes leave a complete staged copy, which ``recover``
uses to finish them. Rows are written once and published by renaming. A table supports only one
writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr

from tickmart.operators.selection import collect_distinct_if_small
from tickmart.session import MIN_PARTITION_SIZE_SETTING, cached, temporary_setting
from tickmart.sources.files import HadoopFileSystem
from tickmart.sources.inputs import create_literal_df
from tickmart.sources.schemas import Schema, to_ddl

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_UNMANAGED_PARTITIONS_SETTING = ("spark.sql.hive.manageFilesourcePartitions", "false")


@dataclass(eq=False)
class ParquetTable:
    """A Parquet table at ``path``, optionally partitioned into ``key=value`` directories.

    Attributes:
        schema: all columns, including the partition columns.
        partition_by: the partition columns. Their values must be dates, numbers or plain words.
        derived: expressions for columns that are computed on every write.
        sort_by: the sort order within each file, which lets scans skip row groups.
        required: a non-nullable column. Must be set to use ``replace``.
        most_named_folders: the maximum number of partitions to read directly by path, without
            listing the others. Above this limit, the whole table is filtered with a semi join.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()
    derived: Mapping[str, Column] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    required: str | None = None
    most_named_folders: int = 10_000

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self._scan([self.path]) if self.exists() else self._no_rows()

    def read_folders(self, partitions: DataFrame) -> DataFrame:
        """Read the given partitions, identified by some or all of the partition columns."""
        existing_df = self._stored_in(partitions)
        return self._no_rows() if existing_df is None else existing_df

    def append(self, df: DataFrame) -> None:
        """Append rows non-atomically. On a rerun, the caller must determine what is missing."""
        self._write(self._conform(df), "append")

    def append_whole(
        self, df: DataFrame, *other_appends: tuple[ParquetTable, DataFrame]
    ) -> None:
        """Append rows so that, after ``recover``, either all or none of them are committed.

        ``other_appends`` join the same commit. Their tables must be in the same parent directory.
        """

        def write_staged(staging_dir: str) -> None:
            for table, new_df in [(self, df), *other_appends]:
                table_dir = f"{staging_dir}/{table.path.rpartition('/')[2]}"
                table._write(table._conform(new_df), "append", folder=table_dir)

        with self._files.staged(
            self._staging_area, "append", write_staged
        ) as staging_dir:
            self._move_in(staging_dir)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must not read from this table."""
        self.recover()
        self._write(self._conform(df), "overwrite", "static")

    def overwrite_folders(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which must not read from this table."""
        self._write(self._conform(df), "overwrite")

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions present in ``df`` with ``merge_fn(existing_df, df)``."""
        df = self._conform(df)
        self._rewrite(df, lambda existing_df: merge_fn(existing_df, df))

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same partition values and key."""
        merge_keys = list(dict.fromkeys([*self.partition_by, *key_cols]))

        def upsert_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return filter_by_keys(existing_df, new_df.select(merge_keys), "anti").union(
                new_df
            )

        self.merge(df, upsert_rows)

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete all existing rows that match a row of ``keys_df`` and insert ``df``.

        ``keys_df`` must include the partition columns and may have others. Dynamic overwrite skips
        partitions with no rows, so an emptied one gets a null placeholder row that reads ignore.
        """
        if self.required is None:
            raise ValueError(
                f"{self.path} needs a required column to tell filler rows apart"
            )
        df, partition_cols = self._conform(df), list(self.partition_by)

        def replace_rows(existing_df: DataFrame) -> DataFrame:
            merged_df = filter_by_keys(existing_df, keys_df, "anti").union(df)
            empty_partitions = keys_df.select(partition_cols).subtract(
                merged_df.select(partition_cols).distinct()
            )
            return merged_df.unionByName(empty_partitions, allowMissingColumns=True)

        with cached(df):
            self._rewrite(keys_df, replace_rows)

    def compact(self, partitions: DataFrame, drop_repeats: bool = False) -> None:
        """Compact partitions into as few files as their size allows, optionally deduplicating."""
        self._rewrite(partitions, lambda df: df.distinct() if drop_repeats else df)

    def recover(self) -> None:
        """Complete any staged writes left by an interrupted run."""
        fs = self._files
        for staging_dir in fs.unfinished(f"{self._staging_area}/append_*"):
            self._move_in(staging_dir)
        for staging_dir in fs.unfinished(f"{self._staging_area}/overwrite_*"):
            self._write(self._reader(staging_dir).parquet(staging_dir), "overwrite")
        # Spark's dynamic overwrite stages partitions here, then renames them one by one.
        for staging_dir in fs.unfinished(f"{self.path}/.spark-staging-*", "_SUCCESS"):
            if pending_paths := fs.matching(
                staging_dir + "/*=*" * len(self.partition_by)
            ):
                self._write(
                    self._reader(staging_dir)
                    .parquet(*pending_paths)
                    .select(*self.schema),
                    "overwrite",
                )

    def exists(self) -> bool:
        """Return whether the table has been written or registered."""
        return self._files.exists(self.path)

    def register(
        self, database: str, name: str, partitions: DataFrame | None = None
    ) -> None:
        """Create the schema and table in the catalog if absent, and register the partitions.

        For an existing catalog table, passing ``partitions`` adds only those and skips the listing.
        Register partitions before writing to them, so a crash cannot leave their rows unregistered.
        """
        table = f"`{database}`.`{name}`"
        is_new = self._create(database, name)
        if self.partition_by and (
            partition_paths := self._folders_to_announce(partitions, is_new)
        ):
            specs = {
                f"PARTITION ({self._partition_spec(path)})" for path in partition_paths
            }
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")
        self.spark.catalog.refreshTable(table)

    def take_name(self, database: str, name: str) -> None:
        """Atomically point a new or existing catalog entry at this table, so no lookup fails.

        Partitions are not tracked in the catalog, as each would have to be relocated. An entry is
        dropped first only if its columns differ or it tracks partitions. No files are deleted.
        """
        spark = self.spark
        table = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(table):
            details = dict(
                row[:2] for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
            )
            schema_matches = dict(spark.table(table).dtypes) == dict(self.schema)
            if not schema_matches or "Partition Provider" in details:
                spark.sql(f"DROP TABLE {table}")
        with temporary_setting(spark, *_UNMANAGED_PARTITIONS_SETTING):
            is_new = self._create(database, name)
        if not is_new:
            location = _quote_sql_string(self._files.absolute(self.path))
            spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")

    def _create(self, database: str, name: str) -> bool:
        """Create the directory, schema and catalog entry. Return whether the entry is new."""
        if not self.exists():
            self._files.make_folder(self.path)
        location = self._files.absolute(self.path)
        table = f"`{database}`.`{name}`"
        create_schema(self.spark, database, location.rpartition("/")[0])
        if self.spark.catalog.tableExists(table):
            return False
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({to_ddl(self.schema)}) "
            f"USING parquet {partition_clause} LOCATION {_quote_sql_string(location)}"
        )
        return True

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    @property
    def _staging_area(self) -> str:
        return f"{self.path}.staged"

    def _conform(self, df: DataFrame) -> DataFrame:
        casts = [
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in self.schema.items()
        ]
        return df.withColumns(dict(self.derived)).selectExpr(*casts)

    def _no_rows(self) -> DataFrame:
        return create_literal_df(self.spark, self.schema)

    def _reader(self, base_path: str) -> DataFrameReader:
        reader = self.spark.read.schema(to_ddl(self.schema))
        return reader.option("basePath", base_path) if self.partition_by else reader

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        df = self._reader(self.path).parquet(*paths).select(*self.schema)
        return df.where(col(self.required).isNotNull()) if self.required else df

    def _stored_in(self, partitions: DataFrame) -> DataFrame | None:
        """Read the given partitions, or return None if it is known that none of them exist."""
        if not self.exists():
            return None
        if not self.partition_by:
            return self.read()
        keys_df = partitions.select(
            [name for name in self.partition_by if name in partitions.columns]
        )
        keys = collect_distinct_if_small(keys_df, self.most_named_folders)
        if keys is None:
            return filter_by_keys(self.read(), keys_df.distinct(), "semi")
        partition_paths = self._files.with_matches(
            [self._folder(key.asDict()) for key in keys]
        )
        return self._scan(partition_paths) if partition_paths else None

    def _folder(self, partition_values: Mapping[str, object]) -> str:
        spec = (
            (column, partition_values.get(column, "*")) for column in self.partition_by
        )
        segments = (
            f"{column}={HIVE_DEFAULT_PARTITION if value is None else value}"
            for column, value in spec
        )
        return "/".join([self.path, *segments])

    def _folders_to_announce(
        self, partitions: DataFrame | None, is_new: bool
    ) -> list[str]:
        existing_paths = (
            self._files.matching(self._folder({}))
            if is_new or partitions is None
            else []
        )
        keys = (
            []
            if partitions is None
            else partitions.select(*self.partition_by).distinct().collect()
        )
        return existing_paths + [self._folder(key.asDict()) for key in keys]

    def _partition_spec(self, folder: str) -> str:
        spec = (
            segment.split("=")
            for segment in folder.split("/")[-len(self.partition_by) :]
        )
        return ", ".join(
            f"{column} = {'NULL' if value == HIVE_DEFAULT_PARTITION else _quote_sql_string(value)}"
            for column, value in spec
        )

    def _rewrite(
        self, partitions: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.recover()
        existing_df = self._stored_in(partitions)
        df = transform(self._no_rows() if existing_df is None else existing_df).select(
            *self.schema
        )
        if existing_df is None:
            self._write(df, "append")
        elif self.partition_by:
            self._write(df, "overwrite")
        else:
            # Spark truncates an unpartitioned table before reading it, so stage a copy first.
            with self._files.staged(
                self._staging_area, "overwrite", df.write.parquet
            ) as staging_dir:
                self._write(self._reader(staging_dir).parquet(staging_dir), "overwrite")

    def _move_in(self, staging_dir: str) -> None:
        parent_dir = self.path.rpartition("/")[0]
        self._files.move_data_files(
            staging_dir, parent_dir, depth=len(self.partition_by) + 1
        )
        self.spark.catalog.refreshByPath(self.path)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str = "dynamic",
        folder: str | None = None,
    ) -> None:
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        # Use only the first two levels, so a single task creates the parent of deeper partitions.
        df = df.hint("rebalance", *self.partition_by[:2])
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        # Use a random attempt ID, or the commit would also publish files left by a crashed run.
        writer = writer.option(_ATTEMPT_OPTION, secrets.randbits(31)).option(
            _SUCCESS_MARKER_OPTION, True
        )
        if not self.partition_by:
            writer.parquet(folder or self.path)
            return
        with temporary_setting(df.sparkSession, *MIN_PARTITION_SIZE_SETTING):
            writer.partitionBy(*self.partition_by).parquet(folder or self.path)


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION {_quote_sql_string(location)}"
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on all columns of ``keys_df``."""
    condition = expr(
        " AND ".join(f"rows.`{name}` <=> keys.`{name}`" for name in keys_df.columns)
    )
    return df.alias("rows").join(keys_df.alias("keys"), condition, how)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
