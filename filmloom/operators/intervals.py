"""Point-in-time joins of events to a version history that may have gaps, overlaps or duplicates.

When versions overlap, the latest ``valid_from`` takes precedence. Once that version expires, an
earlier one that is still valid applies again. A range join would compare each event with every
version of its key. Here the cost stays linear, even for a key that is hot on both sides.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    struct,
    when,
)

from filmloom.frames import fits_broadcast, measured, get_shuffle_partitions, union_all
from filmloom.operators.joins import spread_join
from filmloom.operators.ranking import one_per_key, top_k
from filmloom.operators.sequences import as_of_join, with_lag_and_lead
from filmloom.operators.skew import prune_hot_keys
from filmloom.operators.versions import is_valid_at
from filmloom.storage.scratch import materialize

# Keys with at most this many versions have them collected into a single array.
SHORT_HISTORY_THRESHOLD = 128

# 2**_TIME_BITS microseconds since the epoch is an upper bound for all timestamps.
_TIME_BITS = 58


def with_covering_version(
    events: DataFrame,
    history: DataFrame,
    key: str,
    time: str,
    event_id: str,
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add ``version``, a struct of the version valid at the event time, or null if there is none.

    ``census`` is a cheaper DataFrame approximating the events' keys; see ``spread_join``.
    """
    value_cols = [name for name in history.columns if name not in (key, "valid_from")]
    non_empty = history.filter("valid_to IS NULL OR valid_to > valid_from")
    versions = non_empty.select(
        key, "valid_from", struct("valid_from", *value_cols).alias("version")
    )
    # Deduplicate hot keys so that many duplicates of one version do not count as a long history.
    pruned = prune_hot_keys(
        versions, key, partial(one_per_key, key=[key, "valid_from"])
    )
    latest = top_k(pruned, [desc("valid_from")], short_history_threshold + 1, per=[key])
    is_long = count("*") > short_history_threshold
    version_arrays = latest.groupBy(key).agg(
        is_long.alias("_is_long"),
        when(~is_long, collect_list("version")).alias("_versions"),
    )
    version_arrays, metrics = measured(
        materialize, version_arrays, long_histories=count_if("_is_long")
    )

    joined = spread_join(
        events, version_arrays, [key], "left", left_id=[event_id], census=census
    )
    covering = array_max(
        F.filter("_versions", lambda version: is_valid_at(col(time), version))
    )
    enriched = joined.select(*events.columns, covering.alias("version"), "_is_long")
    if not metrics["long_histories"]:
        return enriched.drop("_is_long")

    long_keys = materialize(version_arrays.filter("_is_long").select(key))
    long_histories = spread_join(versions, long_keys, [key], left_id=["valid_from"])
    unresolved = materialize(events.join(long_keys, key, "left_semi"))
    resolved = enriched.filter("_is_long IS NOT TRUE").drop("_is_long")
    return resolved.unionByName(
        _search_long_histories(unresolved, long_histories, key, time)
    )


def _search_long_histories(
    events: DataFrame, versions: DataFrame, key: str, time: str
) -> DataFrame:
    """Match each event to the most recently started version, with a fallback if it has expired.

    The fallback can only be a version that overlaps its successor, which is rare. It only needs to
    be recomputed at times when a version ends without the next one starting.
    """
    deduplicate = partial(one_per_key, key=[key, "valid_from"])
    sequenced = with_lag_and_lead(
        materialize(versions), key, "valid_from", ["valid_from"], deduplicate
    )
    sequenced = materialize(sequenced.select(key, "version", "next_time"))
    overlapping = sequenced.filter(is_valid_at(col("next_time"), col("version"))).drop(
        "next_time"
    )
    end_times = sequenced.selectExpr(
        key, f"nullif(version.valid_to, next_time) AS {time}"
    )
    lookup_times = materialize(end_times.dropna().distinct())
    fallbacks = materialize(
        _find_covering_versions(overlapping, lookup_times, key, time)
    )
    states = [
        sequenced.selectExpr(
            key, f"version.valid_from AS {time}", "version AS _newest"
        ),
        fallbacks.selectExpr(key, time, "struct(version) AS _fallback"),
    ]
    latest = col("_newest")
    version = when(is_valid_at(col(time), latest), latest).otherwise(
        col("_fallback.version")
    )
    joined = as_of_join(events, union_all(states), key, time)
    return joined.select(*events.columns, version.alias("version"))


def _find_covering_versions(
    versions: DataFrame, lookup_times: DataFrame, key: str, time: str
) -> DataFrame:
    """Return the ``version`` valid at each lookup time, or null if there is none.

    Implements a segment tree as an equi-join. Each interval is split into aligned cells of 2^level
    microseconds, at most two per level, and each timestamp falls into one cell per level.
    """

    def explode_levels(df: DataFrame) -> DataFrame:
        levels = f"explode(sequence(0, {_TIME_BITS})) AS level"
        return df.repartition(get_shuffle_partitions(df)).selectExpr("*", levels)

    ranges = explode_levels(versions).selectExpr(
        "*",
        "-shiftright(-unix_micros(version.valid_from), level) AS low",
        f"shiftright(coalesce(unix_micros(version.valid_to), {2**_TIME_BITS}L), level) AS high",
    )
    boundary_cells = (
        "explode(array(if(low & 1 = 1, low, NULL), if(high & 1 = 1, high - 1, NULL)))"
    )
    cells = (
        ranges.filter("low < high")
        .withColumn("cell", expr(boundary_cells))
        .filter("cell IS NOT NULL")
    )
    probes = explode_levels(lookup_times).selectExpr(
        "*", f"shiftright(unix_micros({time}), level) cell"
    )
    join_keys = [key, "level", "cell"]
    if fits_broadcast(lookup_times, times=_TIME_BITS):
        cells = cells.join(broadcast(probes), join_keys, "left_semi")
    latest_per_cell = materialize(
        cells.groupBy(*join_keys).agg(F.max("version").alias("version"))
    )
    matches = spread_join(probes, latest_per_cell, join_keys, "left", left_id=[time])
    return matches.groupBy(key, time).agg(F.max("version").alias("version"))
