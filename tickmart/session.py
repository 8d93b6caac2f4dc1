"""Spark session setup, checkpointing, caching and concurrent execution."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_THREADS = 16

# Without this, a small cached shuffle result would stay spread over all shuffle partitions.
_COALESCE_CACHED_PARTITIONS_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
    "true",
)
# Opening a small file costs more than writing it, so avoid coalescing small writes into one task.
MIN_PARTITION_SIZE_SETTING = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "1k",
)

_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tickmart").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            # Recording the Python call site of every column slows down plan construction.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the Spark context if unset.

    On a cluster, ``spark.checkpoint.dir`` must point to shared storage that survives executor
    loss. Only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder on shared storage"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(label: str) -> str:
    """Generate a unique name that is valid for both a directory and a catalog schema."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` on shared storage and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    with temporary_setting(frame.sparkSession, *_COALESCE_CACHED_PARTITIONS_SETTING):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a SQL setting. The last thread to exit restores the original value."""
    session_key = spark, key
    with _settings_lock:
        if not _setting_ref_counts[session_key]:
            _original_settings[session_key] = spark.conf.get(key)
            spark.conf.set(key, value)
        _setting_ref_counts[session_key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts[session_key] -= 1
            if not _setting_ref_counts[session_key]:
                del _setting_ref_counts[session_key]
                spark.conf.set(key, _original_settings.pop(session_key))


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently, waiting for all of them before raising the first error.

    Settings that a step may override are applied throughout, so no plan depends on thread timing.
    """
    with (
        temporary_setting(spark, *_COALESCE_CACHED_PARTITIONS_SETTING),
        temporary_setting(spark, *MIN_PARTITION_SIZE_SETTING),
        ThreadPoolExecutor(MAX_THREADS) as pool,
    ):
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
