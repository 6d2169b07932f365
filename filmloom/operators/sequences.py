"""Per-key time series operators that avoid sorting a hot key in a single task.

Regular keys use one shuffle and a plain window. Hot keys are split into time slices with roughly
equal row counts, and each slice is processed independently. Only the few rows at slice boundaries
are then reconciled in a second window over the key.
"""

from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from filmloom.frames import Transform, get_shuffle_partitions, union_all
from filmloom.operators.skew import route_by_skew, sample_rows

_SLICES_PER_TASK = 4


def with_lag_and_lead(
    df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    deduplicate: Transform,
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's ``value_cols``, and ``next_time``, per key.

    Each is null if there is no such row. ``deduplicate`` must return one row per key and timestamp.
    """

    def build_lag_lead(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(key, *partition_cols).orderBy(time_col)
        return {
            "previous": lag(struct(*value_cols)).over(window),
            "next_time": lead(time_col).over(window),
        }

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        sliced = _with_time_slices(
            deduplicate(hot_df), time_col, like=hot_df
        ).withColumns(build_lag_lead("_slice"))
        cross_slice_cols = {
            name: coalesce(name, expr) for name, expr in build_lag_lead("_lane").items()
        }
        reconciled = _with_window_partition(
            sliced, "previous IS NULL OR next_time IS NULL"
        ).withColumns(cross_slice_cols)
        return reconciled.drop("_slice", "_lane")

    def process_regular_keys(regular_df: DataFrame) -> DataFrame:
        return deduplicate(regular_df.repartition(key)).withColumns(build_lag_lead())

    return route_by_skew(df, key, process_regular_keys, process_hot_keys)


def change_points(
    df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    deduplicate: Transform,
    census: DataFrame | None = None,
) -> DataFrame:
    """Keep each key's first row and every row whose ``value_cols`` differ from the previous row.

    Adds ``next_time``, the timestamp of the key's next change, or null for the last one.
    ``deduplicate`` must return one row per key and timestamp.
    """

    def detect_changes(
        subset: DataFrame, *partition_cols: str, may_repeat: str = "true"
    ) -> DataFrame:
        window = Window.partitionBy(key, *partition_cols).orderBy(time_col)
        state = struct(*value_cols)
        is_unchanged = F.expr(may_repeat) & state.eqNullSafe(lag(state).over(window))
        changes = (
            subset.withColumn("_repeats", is_unchanged)
            .filter("NOT _repeats")
            .drop("_repeats")
        )
        return changes.withColumn("next_time", lead(time_col).over(window))

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(key, "_slice").orderBy(time_col)
        )
        sliced = detect_changes(
            _with_time_slices(deduplicate(hot_df), time_col, like=hot_df), "_slice"
        )
        sliced = sliced.withColumn("_number", row_number).withColumnRenamed(
            "next_time", "_next"
        )
        # A slice's first row is dropped if it repeats the previous slice's last state, so the
        # second row is also a boundary row.
        partitioned = _with_window_partition(sliced, "_number <= 2 OR _next IS NULL")
        reconciled = detect_changes(partitioned, "_lane", may_repeat="_number = 1")
        result = reconciled.withColumn("next_time", coalesce("_next", "next_time"))
        return result.drop("_slice", "_lane", "_number", "_next")

    def process_regular_keys(regular_df: DataFrame) -> DataFrame:
        return detect_changes(deduplicate(regular_df.repartition(key)))

    return route_by_skew(df, key, process_regular_keys, process_hot_keys, census)


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add the key's latest non-null value of each ``states`` column as of each event's time.

    States at the exact event time are included. Events and states are sorted together within each
    slice and forward-filled, starting from a seed row that holds the state from earlier slices.
    """
    value_cols = [name for name in states.columns if name not in (key, time_col)]
    combined = union_all([events.withColumn("_is_event", lit(True)), states])
    combined = _with_time_slices(combined, time_col, like=combined)
    end_states = combined.groupBy(key, "_slice").agg(
        *[
            F.expr(f"max_by({name}, nvl2({name}, {time_col}, NULL)) AS {name}")
            for name in value_cols
        ]
    )
    prior_slices = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = end_states.withColumns(
        {name: last(name, True).over(prior_slices) for name in value_cols}
    )
    fill_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(asc_nulls_first(time_col), asc_nulls_first("_is_event"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_values = {name: last(name, True).over(fill_window) for name in value_cols}
    filled = union_all([combined, seed_rows]).withColumns(latest_values)
    return filled.filter("_is_event").drop("_is_event", "_slice")


def _with_time_slices(df: DataFrame, time_col: str, like: DataFrame) -> DataFrame:
    """Bucket rows into a time ``_slice``, split at quantiles of the timestamps in ``like``."""
    micros = unix_micros(time_col).cast("double").alias("_micros")
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(df)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    quantiles = sample_rows(like.select(micros)).approxQuantile(
        "_micros", probabilities, 0.25 / num_slices
    )
    splits = [-inf, *sorted({0.0, *quantiles}), inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_micros", outputCol="_slice")
    return bucketizer.transform(df.select("*", micros)).drop("_micros")


def _with_window_partition(df: DataFrame, is_boundary: str) -> DataFrame:
    """Add ``_lane``: null for boundary rows, so they share a window partition, else ``_slice``."""
    return df.withColumn("_lane", when(~F.expr(is_boundary), col("_slice")))
