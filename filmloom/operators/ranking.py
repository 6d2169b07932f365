"""Ranking operators: deduplication by key, top-k per group and distributed row numbering."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from filmloom.frames import alias_columns
from filmloom.storage.scratch import materialize


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key; nulls rank lowest.

    ``totals`` are additional per-key aggregates. Partial aggregation runs before the shuffle, so
    each task emits only one row for a hot key.
    """
    return _select_per_key(F.max, rows, key, order, totals)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key; see ``latest_per_key``."""
    return _select_per_key(F.min, rows, key, order, totals)


def one_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping an arbitrary row. Rows sharing a key are assumed identical.

    On wide rows this is twice as fast as ``dropDuplicates``, and it likewise removes duplicates
    before the shuffle.
    """
    return top_k(rows, [col(key[-1])], 1, per=key).drop("place")


def top_k(
    rows: DataFrame, order: Sequence[Column], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, overall or per group, with a 1-based ``place``.

    Each task emits only its local top ``k`` rows per group, because Spark pushes the limit and the
    row number filter below the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    if per:
        return rows.withColumn("place", row_number).filter(col("place") <= k)
    return rows.orderBy(*order).limit(k).withColumn("place", row_number)


def with_rank(rows: DataFrame, per: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add a 0-based ``rank`` within each group, for groups too large for a single task.

    Range partitioning splits a group across consecutive partitions. Each task numbers its rows,
    offset by the group's row count in earlier partitions. The ``per`` columns must not be null.
    """
    partitioned = rows.repartitionByRange(*per, *order).sortWithinPartitions(
        *per, *order
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    numbered = materialize(partitioned.withColumns(position_cols))
    partition_stats = numbered.groupBy(*per, "_slice").agg(
        F.min("_position").alias("_start"), count("*").alias("_size")
    )
    rows_before = F.sum("_size").over(Window.partitionBy(*per).orderBy("_slice")) - col(
        "_size"
    )
    offsets = partition_stats.select(
        *per, "_slice", (rows_before - col("_start")).alias("_offset")
    )
    joined = numbered.join(offsets, [*per, "_slice"])
    return joined.selectExpr(*rows.columns, "_position + _offset AS rank")


def _select_per_key(
    agg_func: Callable,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    totals: dict,
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in key and name not in totals
    ]
    selected_row = agg_func(struct(*dict.fromkeys([*order, *value_cols])))
    aggregated = rows.groupBy(*key).agg(*alias_columns(_chosen=selected_row, **totals))
    return aggregated.selectExpr(
        *key, *[f"_chosen.{name}" for name in value_cols], *totals
    )
