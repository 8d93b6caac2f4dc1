"""Run NumPy over DataFrame batches with bounded memory, and collect size-limited results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickmart.functions.columns import ColumnOrName, as_column
from tickmart.session import unique_name

# Processing a slice takes about twenty times its size in memory.
BYTES_PER_SLICE = 3 << 20

# Per-row overhead added to the text size, so that slices of short texts are bounded too.
_BYTES_PER_ROW = 256


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def deterministic_uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def split_by_cost(costs: np.ndarray, max_cost: float) -> Iterator[slice]:
    """Split rows into slices of similar cost, each over ``max_cost`` by at most its last row."""
    if not len(costs):
        return
    cumulative_costs = np.cumsum(costs, dtype=np.float64)
    total = max(cumulative_costs[-1], 1.0)
    slice_ids = (cumulative_costs - costs) // (total / np.ceil(total / max_cost))
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(costs)]
    ):
        yield slice(int(start), int(stop))


def split_by_bytes(
    texts: pa.Array, max_bytes: int = BYTES_PER_SLICE
) -> Iterator[slice]:
    """Split non-null texts into slices of about ``max_bytes``, keeping each text intact."""
    return split_by_cost(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, max_bytes)


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield texts in size-bounded slices, releasing unused Arrow memory to the OS after each."""
    for batch in batches:
        for row_slice in split_by_bytes(batch):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names."""
    temp_col = unique_name("_fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_text_columns(
    df: DataFrame,
    text: ColumnOrName,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` yields for each slice of texts in a task.

    Only the text column is sent to Python workers, with nulls replaced by empty strings.
    """
    struct_type = StructType.fromDDL(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(iter_text_slices(batches)):
            yield pa.StructArray.from_arrays(list(columns), names=struct_type.names)

    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    text_udf = arrow_udf(process_batches, struct_type).asNondeterministic()
    return with_struct_fields(df, text_udf(text_or_empty(text)))


def sum_over_batches(
    df: DataFrame,
    shape: tuple[int, ...],
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Sum the fixed-shape arrays ``batch_fn`` returns per batch, collecting only the total."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        ).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect model data to the driver, raising ValueError if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"there are more than {max_rows} {description}")
    return table
