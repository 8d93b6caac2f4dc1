"""Parquet table optimized for many small partitions, such as one per symbol and hour.

On a mounted file system, Spark's writer spawns a ``chmod`` process for every directory, file and
checksum file, and its commit and file listing visit every partition from a single machine. This
overhead dominates for small partitions. This module instead distributes the partitions across
tasks, which write, commit, list and read them with Arrow. The output is plain Parquet in
Hive-style ``key=value`` directories, so any reader can open it.
"""

from __future__ import annotations

import errno
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    split,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmart.session import MIN_PARTITION_SIZE_SETTING, checkpoint, temporary_setting
from tickmart.sources.inputs import create_literal_df
from tickmart.sources.parquet_table import (
    HIVE_DEFAULT_PARTITION,
    ParquetTable,
    filter_by_keys,
)

_BATCH_ROWS = 10_000
_BATCH_FILES = 500
_TASK_BYTES = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 16 << 10


class SmallPartitionTable(ParquetTable):
    """A partitioned table that runs per-partition file operations in Spark tasks.

    Overwriting existing files always uses Spark's native writer. On non-mounted storage, such as
    HDFS or an object store, all operations fall back to the native reader and writer.
    """

    def read(self) -> DataFrame:
        """Read all rows. Later filters do not prune partitions; use ``read_folders`` for that."""
        return self.read_files().drop("file")

    def read_files(
        self, file_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the selected files, adding a ``file`` column with the table-relative path.

        ``file_filter`` filters a DataFrame on ``file`` and the partition columns.
        """
        if self.exists() and not self._mounted(self.path):
            relative_path = substring_index(
                "_metadata.file_path", "/", -len(self.partition_by) - 1
            )
            return file_filter(super().read().withColumn("file", relative_path)).select(
                *self.schema, "file"
            )
        df = (
            self._rows_of(file_filter(self._files_in(self.spark.range(1))))
            if self.exists()
            else None
        )
        return self._no_rows().withColumn("file", lit("")) if df is None else df

    def overwrite_folders(self, df: DataFrame) -> None:
        if not self._mounted(self.path):
            super().overwrite_folders(df)
            return
        df = self._conform(df)
        if self.exists():
            existing_partitions = self._files_in(df).select(*self.partition_by)
            if not existing_partitions.isEmpty():
                self._write(
                    filter_by_keys(df, existing_partitions, "semi"), "overwrite"
                )
                df = filter_by_keys(df, existing_partitions, "anti")
        self._write(df, "append")

    def _stored_in(self, partitions: DataFrame) -> DataFrame | None:
        if not (self.exists() and self._mounted(self.path)):
            return super()._stored_in(partitions)
        df = self._rows_of(self._files_in(partitions))
        return None if df is None else df.drop("file")

    def _mounted(self, path: str) -> str | None:
        """Return the local file system path, or None if it is only accessible through Hadoop."""
        scheme, _, local_path = self._files.absolute(path).partition(":")
        return local_path if scheme == "file" else None

    @property
    def _stored_columns(self) -> list[str]:
        return [name for name in self.schema if name not in self.partition_by]

    def _folder_name(self, df: DataFrame) -> Column:
        """Build each row's Hive-style partition path, using ``*`` for missing partition columns."""
        segments = []
        for name in self.partition_by:
            value = col(name).cast("string") if name in df.columns else lit("*")
            segments.append(
                concat(lit(f"{name}="), coalesce(value, lit(HIVE_DEFAULT_PARTITION)))
            )
        return concat_ws("/", *segments).alias("folder")

    def _files_in(self, partitions: DataFrame) -> DataFrame:
        """List the partitions' current files, with ``file``, ``bytes`` and partition columns."""
        root = self._mounted(self.path)
        num_tasks = self.spark.sparkContext.defaultParallelism
        paths = (
            partitions.select(self._folder_name(partitions))
            .repartition(num_tasks, "folder")
            .distinct()
        )
        for _ in range(len(set(self.partition_by) - set(partitions.columns)) - 1):
            paths = paths.mapInArrow(
                partial(_list_partition_level, root), "folder string"
            )
            paths = paths.repartition(num_tasks, "folder")
        files = paths.mapInArrow(
            partial(_list_files, root), "file string, bytes bigint"
        )
        path_parts = split("file", "[=/]")
        return checkpoint(files).withColumns(
            {
                name: nullif(
                    path_parts[2 * depth + 1], lit(HIVE_DEFAULT_PARTITION)
                ).cast(self.schema[name])
                for depth, name in enumerate(self.partition_by)
            }
        )

    def _rows_of(self, files: DataFrame) -> DataFrame | None:
        """Read the listed files, or return None if there are none."""
        cost_bytes = files.agg(F.sum(col("bytes") + _FILE_OPEN_COST_BYTES)).first()[0]
        if cost_bytes is None:
            return None
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = min(
            cost_bytes // _FILE_OPEN_COST_BYTES,
            cores * (cost_bytes // (cores * _TASK_BYTES) + 1),
        )
        files = files.select("file", *self.partition_by).repartition(num_tasks, "file")
        data_schema = self._no_rows().select(self._stored_columns).schema
        read_fn = partial(
            _read_files, self._mounted(self.path), to_arrow_schema(data_schema)
        )
        df = files.mapInArrow(read_fn, StructType([*data_schema, *files.schema]))
        df = df.select(*self.schema, "file")
        return df.where(col(self.required).isNotNull()) if self.required else df

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str = "dynamic",
        folder: str | None = None,
    ) -> None:
        target = self._mounted(folder or self.path)
        if mode != "append" or not target:
            super()._write(df, mode, overwrite_mode, folder)
            return
        sorted_df = (
            df.hint("rebalance", *self.partition_by[:2])
            .sortWithinPartitions(*self.partition_by, *self.sort_by)
            .select(self._folder_name(df), *self._stored_columns)
        )
        successful_attempts = []

        def write_to_staging(staged: str) -> None:
            # Spark returns one attempt per task, so output from other attempts is never committed.
            write_fn = partial(_write_partitions, self._mounted(staged))
            with temporary_setting(df.sparkSession, *MIN_PARTITION_SIZE_SETTING):
                successful_attempts.extend(
                    sorted_df.mapInArrow(write_fn, "attempt string").collect()
                )

        with self._files.staged(self._staging_area, "folders", write_to_staging):
            self._files.make_folder(folder or self.path)
            if successful_attempts:
                attempts_df = create_literal_df(
                    self.spark, {"attempt": "string"}, successful_attempts
                )
                attempts_df.foreach(partial(_publish, target))


def _write_partitions(
    staged: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per partition to a new task attempt directory, and yield that directory.

    Input rows must be sorted by partition.
    """

    def split_by_partition() -> Iterator[tuple[tuple[str, pa.Schema], pa.RecordBatch]]:
        for batch in batches:
            encoded_paths = pc.run_end_encode(batch.column(0))
            data = batch.remove_column(0)
            run_ends = encoded_paths.run_ends.to_pylist()
            schema = data.schema
            for partition_path, start, end in zip(
                encoded_paths.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield (partition_path, schema), data.slice(start, end - start)

    attempt_id = uuid.uuid4()
    attempt_dir = f"{staged}/{attempt_id}"
    for (partition_path, schema), slices in groupby(
        split_by_partition(), itemgetter(0)
    ):
        os.makedirs(f"{attempt_dir}/{partition_path}")
        with (
            pa.OSFile(
                f"{attempt_dir}/{partition_path}/part-00000-{attempt_id}.snappy.parquet",
                "wb",
            ) as file,
            pa.BufferedOutputStream(file, _FILE_OPEN_COST_BYTES) as sink,
            pq.ParquetWriter(
                sink, schema, store_schema=False, write_page_checksum=True
            ) as writer,
        ):
            for _, data in slices:
                writer.write_batch(data)
    if os.path.exists(attempt_dir):
        yield pa.record_batch({"attempt": [attempt_dir]})


def _publish(target: str, finished: Row) -> None:
    for name in os.listdir(finished.attempt):
        _move_staged_files(f"{finished.attempt}/{name}", f"{target}/{name}")


def _move_staged_files(source: str, target: str) -> None:
    """Move a staged file or directory, merging with existing ones. Safe for concurrent tasks."""
    if not os.path.isdir(target):
        try:
            os.rename(source, target)
            return
        except OSError as error:
            lost_race = error.errno in (errno.ENOTEMPTY, errno.EEXIST, errno.ENOENT)
            if not (lost_race and os.path.exists(target)):
                raise
    for name in _list_visible_entries(source):
        _move_staged_files(f"{source}/{name}", f"{target}/{name}")
    with suppress(FileNotFoundError):
        os.rmdir(source)


def _list_visible_entries(folder: str) -> list[str]:
    """List a directory if it exists, skipping marker and checksum files as Spark does."""
    try:
        return [name for name in os.listdir(folder) if not name.startswith(("_", "."))]
    except FileNotFoundError:
        return []


def _expand_wildcard(root: str, pattern: str) -> list[str]:
    """Expand the first ``*`` in the pattern to each existing partition value."""
    prefix, wildcard, suffix = pattern.partition("*")
    if not wildcard:
        return [pattern]
    parent, slash, key = prefix.rpartition("/")
    names = _list_visible_entries(f"{root}/{parent}")
    return [f"{parent}{slash}{name}{suffix}" for name in names if name.startswith(key)]


def _list_partition_level(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pattern in batch.column(0).to_pylist():
            if paths := _expand_wildcard(root, pattern):
                yield pa.record_batch({"folder": paths})


def _list_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = [
            f"{partition_path}/{name}"
            for pattern in batch.column(0).to_pylist()
            for partition_path in _expand_wildcard(root, pattern)
            for name in _list_visible_entries(f"{root}/{partition_path}")
            if not name.endswith("._COPYING_")
        ]
        if files:
            sizes = pa.array([os.path.getsize(f"{root}/{file}") for file in files])
            yield pa.record_batch({"file": files, "bytes": sizes}).filter(
                pc.greater(sizes, 0)
            )


def _read_files(
    root: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the listed files, appending each file's metadata columns to its rows."""

    def concat_with_metadata(
        files: pa.RecordBatch, buffer: list[tuple[int, pa.RecordBatch]]
    ) -> pa.RecordBatch:
        file_indices, data_batches = zip(*buffer)
        metadata = files.take(
            np.repeat(file_indices, [len(batch) for batch in data_batches])
        )
        columns = pa.concat_batches(data_batches).columns + metadata.columns
        return pa.record_batch(columns, names=schema.names + metadata.schema.names)

    for files in batches:
        buffer, row_count = [], 0
        for file_index, file in enumerate(files.column("file").to_pylist()):
            for batch in _read_file(f"{root}/{file}", schema):
                buffer.append((file_index, batch))
                row_count += len(batch)
                if row_count >= _BATCH_ROWS or len(buffer) == _BATCH_FILES:
                    yield concat_with_metadata(files, buffer)
                    buffer, row_count = [], 0
        if buffer:
            yield concat_with_metadata(files, buffer)


def _read_file(path: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Read a Parquet file. As in Spark, names are case-insensitive and missing columns are null."""
    with pa.OSFile(path) as source:
        parquet_file = pq.ParquetFile(source, page_checksum_verification=True)
        for batch in parquet_file.iter_batches(_BATCH_ROWS, use_threads=False):
            if batch.schema != schema:
                columns_by_name = dict(
                    zip(map(str.lower, batch.schema.names), batch.columns)
                )
                columns = [
                    columns_by_name.get(name.lower(), pa.nulls(len(batch)))
                    for name in schema.names
                ]
                batch = pa.record_batch(columns, names=schema.names).cast(schema)
            yield batch
