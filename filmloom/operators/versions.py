"""SCD Type 2 operators that convert table snapshots into versions with validity intervals.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null ``valid_to``
marks an open version. Key comparisons are null-safe, and by default a version stays open when its
key disappears from the source.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    element_at,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from filmloom.functions.changes import all_of, means_are_close

# Version end time in epoch microseconds. Open versions use ``MAX_MICROS`` as a sentinel.
MAX_MICROS = 2**63 - 1
END_MICROS = f"coalesce(unix_micros(valid_to), {MAX_MICROS}L)"


@dataclass(frozen=True)
class TrackingSpec:
    """The business key and the tracked columns whose changes create a new version."""

    key: str
    exact: tuple[str, ...] = ()
    means: tuple[str, ...] = ()

    def unchanged(self, old: Column, new: Column) -> Column:
        """Check that two structs are equal on ``exact`` and within tolerance on ``means``."""
        return all_of(
            [old[name].eqNullSafe(new[name]) for name in self.exact]
            + [means_are_close(old[name], new[name]) for name in self.means]
        )


def is_valid_at(as_of: Column, version: Column | None = None) -> Column:
    """Check whether the row, or the ``version`` struct if given, is valid at ``as_of``."""
    start, end = (
        col(name) if version is None else version[name]
        for name in ("valid_from", "valid_to")
    )
    return (start <= as_of) & (end.isNull() | (end > as_of))


def open_versions(current: DataFrame, run_at: datetime) -> DataFrame:
    """Add validity columns that make each row an open version starting at ``run_at``."""
    return current.withColumns(
        {"valid_from": lit(run_at), "valid_to": lit(None).cast("timestamp")}
    )


def close_outdated_versions(
    history: DataFrame,
    current: DataFrame,
    tracking: TrackingSpec,
    run_at: datetime,
    close_vanished: bool = False,
) -> DataFrame:
    """Close open versions that differ from their key's ``current`` row and return the history.

    With ``close_vanished``, versions whose key is missing from ``current`` are also closed and
    flagged as ``removed``.
    """
    row = struct(tracking.key, *tracking.exact, *tracking.means)
    new_row = col("_current")
    join_condition = col(tracking.key).eqNullSafe(new_row[tracking.key])
    open_df = history.filter("valid_to IS NULL")
    closed_df = history.filter("valid_to IS NOT NULL")
    joined_df = open_df.join(
        current.select(row.alias("_current")), join_condition, "left"
    )
    is_stale = when(new_row.isNull(), close_vanished).otherwise(
        ~tracking.unchanged(row, new_row)
    )
    updated_df = joined_df.withColumn("valid_to", when(is_stale, lit(run_at)))
    if close_vanished:
        updated_df = updated_df.withColumn("removed", new_row.isNull())
    return updated_df.drop("_current").unionByName(closed_df)


def filter_unversioned(
    current: DataFrame, versions: DataFrame, tracking: TrackingSpec
) -> DataFrame:
    """Return the rows of ``current`` whose key does not appear in ``versions``."""
    keys = versions.select(col(tracking.key).alias("_known")).distinct()
    return current.join(keys, col(tracking.key).eqNullSafe(col("_known")), "left_anti")


def build_versions_from_runs(snapshots: DataFrame, tracking: TrackingSpec) -> DataFrame:
    """Build the version history for many runs in one pass instead of one merge per run.

    ``snapshots`` has one row per key and run, with the run time as ``valid_from``, so each key's
    collected list is bounded by the number of runs. Each row is compared with the version open at
    that time rather than the previous run, so gradual drift below the tolerance still accumulates.
    """
    value_cols = [
        name for name in snapshots.columns if name not in (tracking.key, "valid_from")
    ]
    runs_by_key = snapshots.groupBy(tracking.key).agg(
        sort_array(collect_list(struct("valid_from", *value_cols))).alias("runs")
    )

    def append_if_changed(versions: Column, run: Column) -> Column:
        is_unchanged = tracking.unchanged(element_at(versions, -1), run)
        return when(is_unchanged, versions).otherwise(concat(versions, array(run)))

    versions_by_key = runs_by_key.select(
        tracking.key,
        aggregate("runs", F.slice("runs", 1, 1), append_if_changed).alias("versions"),
    )
    versions = transform(
        "versions",
        lambda version, index: version.withField(
            "valid_to", get("versions", index + 1)["valid_from"]
        ),
    )
    exploded = versions_by_key.select(tracking.key, inline(versions))
    return exploded.select(tracking.key, *value_cols, "valid_from", "valid_to")
