"""Numeric helpers that handle dirty input safely."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    covar_pop,
    lit,
    nullif,
    percentile_approx,
    signum,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tickmart.functions.columns import ColumnOrName, as_column

# Smallest double above the bigint range. Spark's cast clamps it to max bigint instead of failing.
BIGINT_LIMIT = 2.0**63

# Limits the quantile sketch's relative rank error to 1/10,000.
_QUANTILE_ACCURACY = 10_000


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is positive and finite, using comparisons that push down to Parquet."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers with full 64-bit precision, truncating toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def exact_sum(value: ColumnOrName) -> Column:
    """Sum a bigint column as a decimal to avoid overflow."""
    return F.sum(as_column(value).cast("decimal(20,0)"))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def approx_quantiles(
    value: ColumnOrName, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return one aliased aggregate per quantile, all estimated from the same mergeable sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def regression_slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Return a group's least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    covariance = when(has_multiple_values(y), covar_pop(y, x)).otherwise(0.0)
    return when(has_multiple_values(x), try_divide(covariance, var_pop(x)))


def correlation(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Return a group's Pearson correlation, or null (not an error) if either input is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    corr = when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(y, x), stddev_product),
    )
    return when(F.abs(corr) > 1, signum(corr)).otherwise(corr)


def percent_of_total(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal place, or null if the total is 0.

    Both inputs must be integers. Ties round away from zero and are detected exactly because the
    rounding uses integer arithmetic.
    """
    part = as_column(part).cast("decimal(20,0)")
    total = nullif(as_column(total), lit(0))
    numerator = F.abs(part) * 2000 + F.abs(total)
    denominator = F.abs(total) * 2
    tenths = ((numerator - numerator % denominator) / denominator).cast("decimal(30,0)")
    return (
        when((part < 0) == (total < 0), tenths).otherwise(-tenths).cast("double") / 10
    )
