"""Skew-aware equi-joins that salt hot keys to distribute them across tasks."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from filmloom import schemas
from filmloom.frames import fits_broadcast, create_local_df, get_shuffle_partitions
from filmloom.operators import skew

_SHARD_PLAN_SCHEMA = schemas.struct(_shards=schemas.LONG, _cut_left=schemas.BOOLEAN)


def spread_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    left_id: Sequence[str],
    right_id: Sequence[str] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware inner or left join, equivalent to ``left.join(right, key, how)``.

    Spark broadcasts the right side if it is small enough. Otherwise each hot key's larger side is
    salted into shards by a hash of the row ID, and its smaller side is replicated to every shard.
    Adaptive query execution cannot do this when a side is an aggregate, or for the right side of a
    left join. Omit ``right_id`` if the right side has only a few rows per key.

    If ``left`` is expensive to compute, pass ``census``: a cheaper DataFrame with a similar key
    distribution, used to detect hot keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"spread_join supports inner and left joins, not {how!r}")
    key = list(key)
    skew_inputs = [left if census is None else census]
    if right_id:
        skew_inputs.append(right.dropna(subset=key))
    hot_keys = (
        []
        if fits_broadcast(right)
        else skew.find_hot_keys(skew_inputs, key, paired=True)
    )
    if not hot_keys:
        return left.join(right, key, how)

    shard_load = sum(row.load for row in hot_keys) / (4 * get_shuffle_partitions(left))
    plan_rows = [
        (*row.key, ceil(row.load / shard_load), row.rows[0] >= row.rows[-1])
        for row in hot_keys
    ]
    plan_schema = schemas.combine(
        schemas.pick(skew_inputs[0].schema, *key), _SHARD_PLAN_SCHEMA
    )
    shard_plan = broadcast(create_local_df(left.sparkSession, plan_rows, plan_schema))

    def add_salt(
        df: DataFrame, row_id: Sequence[str], is_split_side: Column
    ) -> DataFrame:
        row_hash = xxhash64(*row_id)
        num_shards = coalesce("_shards", lit(1))
        shard = explode(
            # Null join keys never match, so these rows can go to any shard.
            when(expr(" OR ".join(f"{name} IS NULL" for name in key)), array(row_hash))
            .when(is_split_side, array(pmod(row_hash, num_shards)))
            .otherwise(sequence(lit(0), num_shards - 1))
        )
        return (
            df.join(shard_plan, key, "left").withColumn("_shard", shard).drop("_shards")
        )

    salted_left = add_salt(left, left_id, col("_cut_left"))
    salted_right = add_salt(right, right_id or key, ~col("_cut_left")).drop("_cut_left")
    joined = salted_left.join(
        salted_right.withColumn("_matched", lit(True)), [*key, "_shard"], how
    )
    # Drop unmatched replicas: a replicated left row has matches, but not always in every shard.
    result = joined.filter(coalesce("_matched", "_cut_left", lit(True)))
    return result.drop("_shard", "_cut_left", "_matched")


def prefilter_by_keys(
    stored: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter ``stored`` for a join, keeping at least the rows whose key is in ``lookup``.

    A small key set is broadcast as a semi-join filter to avoid shuffling a large table. In all
    other cases the table is returned unfiltered.
    """
    keys = lookup.select(*key)
    if fits_broadcast(stored) or not fits_broadcast(keys):
        return stored
    return stored.join(keys, list(key), "left_semi")
