"""Set-based merges of batches into stored rows. Each input must have unique, non-null keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from filmloom.frames import union_all
from filmloom.operators.joins import prefilter_by_keys
from filmloom.operators.ranking import latest_per_key


def upsert(
    stored: DataFrame, batches: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Upsert batches in order: insert new keys, fully replace matched rows and keep the rest."""
    if not batches:
        return stored
    changes = union_all(
        batch.withColumn("_batch", lit(n)) for n, batch in enumerate(batches)
    )
    # Group by a copy of the key so that Spark 4.1 does not plan the union below as partitioned by
    # the key. That partitioning may not hold at runtime.
    keyed = changes.withColumn("_key", struct(*key))
    latest = latest_per_key(keyed, ["_key"], ["_batch"]) if len(batches) > 1 else keyed
    unchanged = stored.join(changes, list(key), "left_anti")
    return unchanged.unionByName(latest.drop("_batch", "_key")).select(*stored.columns)


def with_stored(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``stored``, a struct of the matching stored row's ``columns``, or null for a new key."""
    existing = stored.select(*key, struct(*columns).alias("stored"))
    return batch.join(prefilter_by_keys(existing, batch, key), list(key), "left")


def merge_action(old: Column, new: Column) -> Column:
    """Classify the change from struct ``old`` to ``new`` as insert, update or unchanged."""
    return (
        when(old.isNull(), "insert").when(old == new, "unchanged").otherwise("update")
    )


def with_merge_action(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add an ``action`` column describing the effect of upserting each batch row."""
    value_cols = [name for name in batch.columns if name not in key]
    action = merge_action(col("stored"), struct(*value_cols))
    return (
        with_stored(batch, stored, key, value_cols)
        .withColumn("action", action)
        .drop("stored")
    )
