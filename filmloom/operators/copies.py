"""Deduplication of wide rows that avoids shuffling rows whose key is already unique."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from filmloom.frames import fits_broadcast
from filmloom.operators.ranking import one_per_key
from filmloom.storage.scratch import materialize


def deduplicate_by_key(
    df: DataFrame, key: str, seen_keys: DataFrame | None = None
) -> DataFrame:
    """Return one row per non-null key, excluding ``seen_keys``, which must be unique.

    Only the key column is shuffled to find duplicates. If the duplicate keys are small enough to
    broadcast, all other rows pass through without a shuffle.
    """
    keys = df.selectExpr(key, "false AS _is_seen")
    if seen_keys is not None:
        keys = keys.union(seen_keys.selectExpr(key, "true"))
    counts = keys.groupBy(key).agg(
        expr("count(*) AS _rows"), expr("any(_is_seen) AS _is_seen")
    )
    duplicate_keys = materialize(counts.filter("_rows > 1").drop("_rows"))
    if not fits_broadcast(duplicate_keys):
        flagged = one_per_key(df, [key]).join(
            duplicate_keys.filter("_is_seen"), key, "left"
        )
        return flagged.filter("_is_seen IS NULL").select(*df.columns)
    duplicate_rows = df.join(
        broadcast(duplicate_keys.filter("NOT _is_seen")), key, "left_semi"
    )
    unique_rows = df.join(broadcast(duplicate_keys), key, "left_anti")
    return unique_rows.unionByName(one_per_key(duplicate_rows, [key])).select(
        *df.columns
    )
