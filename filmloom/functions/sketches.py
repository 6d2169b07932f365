"""Approximate distinct counts using fixed-size, mergeable sketches.

A theta sketch retains the smallest input hashes. It is exact up to its capacity, has a
standard error of 0.8% beyond that, and is unaffected by row order or duplicates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from filmloom.functions import ColumnLike, to_column

_SIZE_LOG2 = 14


def build_distinct_sketch(value: ColumnLike) -> Column:
    """Aggregate non-null values of any type into a theta sketch."""
    value = to_column(value)
    return theta_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SIZE_LOG2)


def merge_sketches(sketch: ColumnLike) -> Column:
    """Aggregate theta sketches into their union."""
    return theta_union_agg(sketch, _SIZE_LOG2)


def distinct_estimate(sketch: ColumnLike) -> Column:
    """Estimate the distinct count from a theta sketch."""
    return theta_sketch_estimate(sketch)
