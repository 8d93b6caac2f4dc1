"""Array column expressions that run in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    expr,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-null elements, such as a running sum or maximum.

    Uses stride doubling (Hillis-Steele). A fold would be quadratic, as appending copies the array.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, index: coalesce(combine(get(acc, index - stride), x), x)
        )

    def run_scan(initial: Column) -> Column:
        last_step = log2(greatest(size(initial), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), initial, scan_step)

    return let(values, run_scan)


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def numbers(values: Iterable[float]) -> Column:
    """Build an array literal from finite doubles."""
    literals = ", ".join(f"{float(value)!r}D" for value in values)
    return expr(f"CAST(array({literals}) AS array<double>)")
