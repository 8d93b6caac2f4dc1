"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tickmart.session import MAX_THREADS, unique_name

_READY, _DONE = "_READY", "_DONE"


class HadoopFileSystem:
    """Wrapper for the Hadoop file system of ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Qualify ``path`` with its scheme and, if it is relative, the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted absolute paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or ()
        return sorted(status.getPath().toString() for status in statuses)

    def with_matches(self, patterns: Sequence[str]) -> list[str]:
        """Return the glob patterns that match at least one path, checking them concurrently."""
        with ThreadPoolExecutor(MAX_THREADS) as pool:
            results = pool.map(
                lambda glob: bool(self._system.globStatus(self._path(glob))), patterns
            )
            return [
                pattern for pattern, has_match in zip(patterns, results) if has_match
            ]

    def mark(self, path: str) -> None:
        """Create an empty marker file, an atomic operation on every storage system."""
        self._system.createNewFile(self._path(path))

    def move_data_files(self, source: str, target: str, depth: int) -> None:
        """Move Parquet files up to ``depth`` levels deep to ``target``, keeping relative paths."""
        source = self.absolute(source)
        patterns = [f"{source}{'/*' * levels}/*.parquet" for levels in range(depth + 1)]

        def move_file(file: str) -> None:
            destination = self._path(target + file.removeprefix(source))
            self._system.mkdirs(destination.getParent())
            if not self._system.rename(self._path(file), destination):
                raise OSError(f"could not move {file} to {target}")

        with ThreadPoolExecutor(MAX_THREADS) as pool:
            list(
                pool.map(
                    move_file,
                    [file for glob in patterns for file in self.matching(glob)],
                )
            )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    @contextmanager
    def staged(
        self, staging_root: str, label: str, write_fn: Callable[[str], None]
    ) -> Iterator[str]:
        """Yield a new directory under ``staging_root`` after populating it with ``write_fn``.

        It is deleted if the block succeeds. Otherwise, ``unfinished`` yields it to a later run.
        """
        staging_dir = f"{staging_root}/{unique_name(label)}"
        write_fn(staging_dir)
        ready_marker = self._path(f"{staging_dir}/{_READY}")
        self._system.createNewFile(ready_marker)
        yield staging_dir
        # Delete the marker first so that a partially deleted copy is never treated as complete.
        self._system.delete(ready_marker, False)
        self._system.delete(self._path(staging_dir), True)

    def unfinished(self, dir_pattern: str, marker: str = _READY) -> Iterator[str]:
        """Yield fully staged directories from interrupted runs, marking each done once handled."""
        for marker_path in self.matching(f"{dir_pattern}/{marker}"):
            staging_dir = marker_path.rpartition("/")[0]
            if not self.exists(f"{staging_dir}/{_DONE}"):
                yield staging_dir
                self.mark(f"{staging_dir}/{_DONE}")
