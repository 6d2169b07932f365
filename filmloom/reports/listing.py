"""Reports on polls of the now-playing listing.

Polls are aggregated to one row per movie and day or week before any window function runs, so
window partition size is bounded by the date range, regardless of how often a movie was polled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    floor,
    lag,
    lit,
    percentile_approx,
    unix_date,
)

from filmloom.frames import alias_columns, union_all
from filmloom.functions.dates import utc_date, week_start
from filmloom.functions.numbers import positive
from filmloom.functions.sketches import (
    distinct_estimate,
    build_distinct_sketch,
    merge_sketches,
)
from filmloom.models.staging import TOP_N
from filmloom.operators.ranking import latest_per_key, top_k
from filmloom.operators.skew import route_by_skew
from filmloom.sources.polls import (
    POLL_ORDER,
    distinct_polls,
    filter_polls_with_popularity,
    filter_movie_polls,
)

# Session gap: a movie absent for longer than this is considered to have left the listing.
MAX_ABSENCE_DAYS = 7

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_LISTING_KEY = ("movie_id", "region_code")


def sessionize_listings(polls: DataFrame) -> DataFrame:
    """Group polls into continuous listing sessions per movie and region.

    Every step is keyed by movie, so all but the hot keys need only one shuffle.
    """
    value_cols = alias_columns(
        day=utc_date("polled_at"), popularity=positive("popularity")
    )
    projected = filter_movie_polls(polls).select("poll_id", *_LISTING_KEY, *value_cols)
    return route_by_skew(
        projected,
        "movie_id",
        lambda df: _sessionize(df.repartition("movie_id")),
        _sessionize,
    )


def rank_weekly_gainers(polls: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each week's top movies by week-over-week gain in closing popularity."""
    week = week_start("polled_at").alias("week_start")
    projected = filter_polls_with_popularity(polls).select(
        "movie_id", week, "popularity", *POLL_ORDER
    )
    weekly_latest = latest_per_key(projected, ["movie_id", "week_start"], POLL_ORDER)
    movie_window = Window.partitionBy("movie_id").orderBy(unix_date("week_start"))
    previous_popularity = F.max("popularity").over(movie_window.rangeBetween(-7, -7))
    compared = weekly_latest.withColumn("previous_popularity", previous_popularity)
    gainers = compared.selectExpr(
        "*", "popularity - previous_popularity AS gain"
    ).filter("gain > 0")
    return top_k(
        gainers, [desc("gain"), asc("movie_id")], top_n, per=["week_start"]
    ).select(
        "week_start", "place", "movie_id", "popularity", "previous_popularity", "gain"
    )


def estimate_distinct_movies(polls: DataFrame) -> DataFrame:
    """Count rows and estimate distinct movies per week and language, per week, and overall.

    The polls are scanned once. Rollups merge the sketches built at the finest grain.
    """
    group_cols = ["week_start", "original_language"]
    weekly_polls = filter_movie_polls(polls).withColumn(
        "week_start", week_start("polled_at")
    )
    sketches = weekly_polls.groupBy(*group_cols).agg(
        count("*").alias("rows"), build_distinct_sketch("movie_id").alias("movies")
    )
    return union_all(
        sketches.groupBy(*keys).agg(
            lit(level).alias("level"),
            expr("coalesce(sum(rows), 0) AS row_count"),
            distinct_estimate(merge_sketches("movies")).alias("movie_estimate"),
        )
        for level, keys in {
            "week_language": group_cols,
            "week": group_cols[:1],
            "all": [],
        }.items()
    ).select("level", *group_cols, "row_count", "movie_estimate")


def compute_popularity_quantiles(polls: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Compute the approximate median and tail quantiles of popularity for each known genre."""
    deduplicated = distinct_polls(
        polls.filter("popularity > 0"), "genre_ids", "popularity"
    )
    exploded = deduplicated.selectExpr(
        "explode(array_distinct(genre_ids)) AS code", "popularity"
    )
    quantiles = percentile_approx(
        "popularity", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = exploded.groupBy(col("code").cast("long").alias("genre_code")).agg(
        count("*").alias("poll_count"), quantiles.alias("quantiles")
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    known_genres = summary.join(genre_names, "genre_code")
    return known_genres.selectExpr(
        "genre_code", "genre_name", "poll_count", *quantile_exprs
    )


def _sessionize(polls: DataFrame) -> DataFrame:
    """Sessionize polls, pre-aggregating into date buckets too short to contain a session gap."""
    bucket_days = MAX_ABSENCE_DAYS + 1
    bucket_id = floor(unix_date("day") / bucket_days)
    buckets = (
        polls.distinct()
        .groupBy(*_LISTING_KEY, bucket_id)
        .agg(
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr(
                f"bit_count(bit_or(shiftleft(1L, pmod(unix_date(day), {bucket_days})))) AS days"
            ),
            expr("count(*) AS polls"),
            expr("max(popularity) AS peak"),
        )
    )
    window = Window.partitionBy(*_LISTING_KEY).orderBy("first_day")
    is_new_session = (
        datediff("first_day", lag("last_day").over(window)) > MAX_ABSENCE_DAYS
    )
    with_session_id = buckets.withColumn("returns", is_new_session).withColumn(
        "stint", count_if("returns").over(window)
    )
    sessions = with_session_id.groupBy(*_LISTING_KEY, "stint").agg(
        expr("min(first_day) AS first_day"),
        expr("max(last_day) AS last_day"),
        expr("int(sum(days)) AS days_seen"),
        expr("sum(polls) AS poll_count"),
        expr("max(peak) AS peak_popularity"),
    )
    return sessions.drop("stint")
