"""Vector helpers shared by the embedding operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit


def as_doubles(vector_col: str) -> Column:
    """Cast a vector column to double precision."""
    return col(vector_col).cast("array<double>")


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and has no null, infinite or NaN components."""
    all_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(all_finite, lit(False))
