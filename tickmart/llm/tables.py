"""Read corpus tables from a data folder and resolve storage locations for derived outputs."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tickmart.session import get_checkpoint_dir, unique_name


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the table ``NAME.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path on shared storage."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(prefix)}"


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to an Arrow file system and path."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:/{quote(rest, safe='/:@')}"
    )
