"""Null-safe change detection between two versions of a row, each stored as a struct."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, when

# Floating-point means depend on summation order, which is nondeterministic on a cluster.
MEAN_TOLERANCE = 1e-9


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(lambda left, right: left & right, conditions)


def means_are_close(old: Column, new: Column) -> Column:
    """Check if two means are equal within the relative tolerance ``MEAN_TOLERANCE``."""
    within_tolerance = F.abs(new - old) <= MEAN_TOLERANCE * F.abs(old)
    return coalesce(old.eqNullSafe(new) | within_tolerance, lit(False))


def concat_flags(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, in the given order."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in flags.items()]
    )


def changed_field_names(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of changed fields, or an empty string if none changed."""
    return concat_flags({name: ~old[name].eqNullSafe(new[name]) for name in fields})
