"""Exact monetary arithmetic, ratios and threshold-based labels."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    try_divide,
    when,
    xxhash64,
)

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(18,2)"

# 2**14 HyperLogLog registers give a standard error below 1% using at most 8 KB per group.
SKETCH_PRECISION = 14


def to_money(value: Column | str, money_type: str = AMOUNT_TYPE) -> Column:
    """Round `value` half up to two decimal places, treating null as 0."""
    return coalesce(value, lit(0)).cast(money_type)


def money_sum(value: Column | str) -> Column:
    """Return the exact aggregate sum to two decimal places, or 0 if there are no non-null values."""
    return to_money(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, or 0 if `previous` is null or not positive."""
    pct_change = (current - previous).cast("double") / previous.cast("double") * 100
    return when(previous > 0, pct_change).otherwise(0.0)


def label_by_threshold(
    predicate: Callable[[Any], Column], thresholds: Mapping[str, Any], default: str
) -> Column:
    """Return the first label in `thresholds` whose threshold satisfies `predicate`, or `default` if none does."""
    return coalesce(
        *(when(predicate(threshold), label) for label, threshold in thresholds.items()),
        lit(default)
    )


def estimate_distinct(*columns: str, precision: int = SKETCH_PRECISION) -> Column:
    """Estimate the distinct count over `columns` with a HyperLogLog aggregate, counting null as a value."""
    # xxhash64 skips nulls, so add null flags to distinguish (null, x) from (x, null).
    key = xxhash64(*columns, *(isnull(column) for column in columns))
    return hll_sketch_estimate(hll_sketch_agg(key, precision))
