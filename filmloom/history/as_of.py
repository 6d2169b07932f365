"""Point-in-time queries on the movie history.

If a corrupt history has overlapping versions of a movie, the latest ``valid_from`` takes priority.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_or, col, count, desc, expr, lit, unix_micros

from filmloom.functions.dates import date_array, micros_between
from filmloom.models.staging import TOP_N, popularity_order
from filmloom.operators.intervals import with_covering_version
from filmloom.operators.ranking import latest_per_key, top_k
from filmloom.operators.skew import prune_hot_keys
from filmloom.operators.versions import is_valid_at
from filmloom.sources.polls import distinct_polls

_TIMESTAMPS_PER_MASK = 62


def get_catalogue_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each movie's version as of ``timestamp``, omitting movies with no valid version."""
    return latest_per_key(
        history.filter(is_valid_at(lit(timestamp))), ["movie_id"], ["valid_from"]
    )


@dataclass(frozen=True)
class AsOfTimestamps:
    """Timestamps, in ascending order, at which to query a history in a single pass.

    The timestamps a version covers are encoded as one bitmask (``mask``) per ``block`` of
    timestamps, so a version is shuffled once per block rather than once per timestamp.
    """

    times: Sequence[datetime]

    def visible_versions(self, history: DataFrame, *columns: str) -> DataFrame:
        """Return each version's ``columns`` with a ``block`` and ``mask`` of when it is visible."""
        mask_exprs = [
            " + ".join(
                f"if(valid_from <= {ts_sql} AND (valid_to <= {ts_sql}) IS NOT TRUE, {1 << bit}L, 0L)"
                for bit, ts_sql in enumerate(
                    f"TIMESTAMP_LTZ '{ts.isoformat()}'" for ts in block
                )
            )
            for block in batched(self.times, _TIMESTAMPS_PER_MASK)
        ]
        explode_expr = f"posexplode(array({', '.join(mask_exprs)})) AS (block, mask)"
        versions = history.selectExpr(
            "movie_id", "valid_from", *columns, explode_expr
        ).filter("mask != 0")
        # A block has under 2,000 possible masks, which bounds the window partition for a hot key.
        keep_latest = partial(
            latest_per_key, key=["movie_id", "block", "mask"], order=["valid_from"]
        )
        candidates = prune_hot_keys(versions, "movie_id", keep_latest, census=history)
        newer_window = (
            Window.partitionBy("movie_id", "block")
            .orderBy(desc("valid_from"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_hidden_mask = candidates.withColumn(
            "hidden", bit_or("mask").over(newer_window)
        )
        visible = with_hidden_mask.withColumn(
            "mask", expr("mask & ~coalesce(hidden, 0)")
        )
        return visible.filter("mask != 0").select("movie_id", "block", "mask", *columns)

    def each(self, df: DataFrame) -> DataFrame:
        """Explode masks to one row per timestamp, adding ``moment_no`` and UTC ``moment_date``."""
        max_bit = min(len(self.times), _TIMESTAMPS_PER_MASK) - 1
        exploded = df.withColumn("bit", expr(f"explode(sequence(0, {max_bit}))"))
        ts_index = expr(f"block * {_TIMESTAMPS_PER_MASK} + bit")
        dates = date_array([ts.astimezone(UTC).date() for ts in self.times])
        return exploded.filter("bit_get(mask, bit) = 1").withColumns(
            {"moment_no": ts_index, "moment_date": dates[ts_index]}
        )


def compute_language_trend(history: DataFrame, timestamps: AsOfTimestamps) -> DataFrame:
    """Compute movie count and mean popularity per language at each timestamp."""
    visible = timestamps.visible_versions(history, "original_language", "popularity")
    return (
        timestamps.each(visible)
        .groupBy("moment_date", "original_language")
        .agg(count("*").alias("movie_count"), avg("popularity").alias("avg_popularity"))
    )


def compute_top_list_tenure(
    history: DataFrame, weeks: AsOfTimestamps, top_n: int = TOP_N
) -> DataFrame:
    """Compute weeks listed, best rank, first and last week, and longest streak per top-N movie."""
    visible = weeks.visible_versions(history, "popularity").filter(
        "popularity IS NOT NULL"
    )
    candidates = weeks.each(
        top_k(visible, popularity_order(), top_n, per=["block", "mask"])
    )
    weekly_top = top_k(candidates, popularity_order(), top_n, per=["moment_no"])
    row_number = F.row_number().over(
        Window.partitionBy("movie_id").orderBy("moment_no")
    )
    with_streaks = weekly_top.withColumn(
        "streak", col("moment_no") - row_number
    ).withColumn(
        "streak_length", count("*").over(Window.partitionBy("movie_id", "streak"))
    )
    return with_streaks.groupBy("movie_id").agg(
        expr("int(count(*)) AS weeks_listed"),
        expr("min(place) AS best_place"),
        expr("min(moment_date) AS first_week"),
        expr("max(moment_date) AS last_week"),
        expr("int(max(streak_length)) AS longest_streak"),
    )


def compute_staleness(polls: DataFrame, history: DataFrame) -> DataFrame:
    """Join each poll to the version valid at poll time, adding its age and stored popularity."""
    events = distinct_polls(polls, "id", "polled_at", "popularity")
    # Polls are recent, so most versions expired before the earliest poll and can be pruned.
    min_poll_micros = polls.agg(F.min(unix_micros("polled_at"))).first()[0] or 0
    pruned_history = history.filter(
        f"valid_to IS NULL OR valid_to > timestamp_micros({min_poll_micros})"
    )
    joined = with_covering_version(
        events.withColumnRenamed("id", "movie_id"),
        pruned_history.select("movie_id", "valid_from", "valid_to", "popularity"),
        key="movie_id",
        time="polled_at",
        event_id="poll_id",
        census=polls.withColumnRenamed("id", "movie_id"),
    )
    return joined.withColumn(
        "age", micros_between("version.valid_from", "polled_at")
    ).selectExpr(
        "poll_id",
        "movie_id",
        "polled_at",
        "version.valid_from",
        "age DIV 1000000 AS age_seconds",
        "version.popularity AS stored_popularity",
        "popularity AS polled_popularity",
    )
