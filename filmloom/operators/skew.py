"""Data skew handling: detect hot keys and route them through a separate plan.

Aggregations tolerate skew because partial aggregation runs before the shuffle. Windows and joins
do not: they send all rows for a key to one task. Avoiding that requires extra shuffles, so it is
only done for hot keys, which are detected by sampling. The sample determines which plan processes
a row, but never affects the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql.functions import broadcast, desc, expr

from filmloom.frames import (
    Transform,
    is_tiny,
    alias_columns,
    get_shuffle_partitions,
    union_all,
)

SAMPLE_SHARE = 0.01

# A key is hot if its load exceeds both MIN_HOT_ROWS and MIN_HOT_TASKS times the average task load.
MIN_HOT_ROWS = 20_000
MIN_HOT_TASKS = 1


def sample_rows(rows: DataFrame) -> DataFrame:
    """Return a fixed-seed sample for estimating the data distribution."""
    return rows.sample(SAMPLE_SHARE, seed=0)


def find_hot_keys(
    inputs: Sequence[DataFrame], key: Sequence[str], paired: bool = False
) -> list[Row]:
    """Return each hot ``key`` with its ``hash``, estimated ``rows`` per input and ``load``.

    The load is the sum of the row counts, or their product if the inputs are ``paired`` in a join.
    There cannot be more hot keys than shuffle partitions, which bounds the size of the result.
    """
    if all(is_tiny(df) for df in inputs):
        return []
    keys = union_all(
        sample_rows(df).selectExpr(*key, f"{n} _input") for n, df in enumerate(inputs)
    )
    counts = [
        f"greatest(count_if(_input = {n}) / {SAMPLE_SHARE}D, 1)"
        for n in range(len(inputs))
    ]
    loads = keys.groupBy(*key).agg(
        expr(f"array({', '.join(counts)}) AS _rows"),
        expr(f"{(' * ' if paired else ' + ').join(counts)} AS _load"),
    )
    observation = Observation()
    num_partitions = get_shuffle_partitions(loads)
    candidates = loads.observe(observation, expr("sum(_load) AS load")).filter(
        f"_load > {MIN_HOT_ROWS}"
    )
    key_sql = ", ".join(key)
    key_stats = candidates.selectExpr(
        f"struct({key_sql}) AS key",
        f"xxhash64({key_sql}) AS hash",
        "_rows AS rows",
        "_load AS load",
    )
    top_keys = key_stats.orderBy(desc("load")).take(num_partitions)
    return [
        row
        for row in top_keys
        if row.load > MIN_HOT_TASKS * observation.get["load"] / num_partitions
    ]


def route_by_skew(
    rows: DataFrame,
    key: str,
    regular_func: Transform,
    hot_func: Transform,
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply ``hot_func`` to rows with hot keys and ``regular_func`` to the rest, then union them.

    If ``rows`` is expensive to compute, pass ``census``: a cheaper DataFrame with a similar key
    distribution, used to detect hot keys.
    """
    hot_keys = find_hot_keys([rows if census is None else census], [key])
    if not hot_keys:
        return regular_func(rows)
    # Comparing hashes avoids literals of the key's type and also handles null keys.
    hashes = ", ".join(f"{row.hash}L" for row in hot_keys)
    is_hot = expr(f"xxhash64({key}) IN ({hashes})")
    return regular_func(rows.filter(~is_hot)).unionByName(hot_func(rows.filter(is_hot)))


def prune_hot_keys(
    rows: DataFrame, key: str, prune: Transform, census: DataFrame | None = None
) -> DataFrame:
    """Apply ``prune`` to hot keys only, to drop rows that a downstream window would discard."""
    return route_by_skew(rows, key, lambda df: df, prune, census)


def with_key_totals(rows: DataFrame, key: str, **totals: Column) -> DataFrame:
    """Add the per-key aggregates ``totals`` to every row. The key must not be null."""

    def aggregate_with_window(regular_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(key)
        return regular_df.withColumns(
            {name: agg.over(window) for name, agg in totals.items()}
        )

    def aggregate_with_broadcast_join(hot_df: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per hot key, and ``find_hot_keys`` bounds their number.
        return hot_df.join(
            broadcast(hot_df.groupBy(key).agg(*alias_columns(**totals))), key
        )

    return route_by_skew(
        rows, key, aggregate_with_window, aggregate_with_broadcast_join
    )
