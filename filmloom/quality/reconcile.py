"""Reconciliation reports for missed loads, imputation bias, and title join fan-out and coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, datediff, expr, when

from filmloom.frames import collect_distinct_dates
from filmloom.functions.dates import RELEASE_WINDOW_DAYS, date_array, readable_date
from filmloom.loads.cleaning import FILL_RANGES
from filmloom.models.staging import Staging
from filmloom.models.totals import aggregate_movie_totals
from filmloom.sources.polls import latest_polls


def measure_imputation_effect(polls: DataFrame) -> DataFrame:
    """Compute the observed mean and expected mean after imputation per language and measure."""
    stack_args = ", ".join(
        f"'{name}', if({name} > 0, double({name}), NULL), {(1 + upper) / 2}D"
        for name, upper in FILL_RANGES.items()
    )
    unpivoted = latest_polls(polls, "original_language", *FILL_RANGES).selectExpr(
        "original_language",
        f"stack({len(FILL_RANGES)}, {stack_args}) AS (measure, value, mean_fill)",
    )
    return unpivoted.groupBy("original_language", "measure").agg(
        expr("count(*) AS movie_count"),
        expr("count_if(value IS NULL) AS filled_count"),
        expr("avg(value) AS observed_mean"),
        expr("avg(coalesce(value, mean_fill)) AS expected_mean"),
    )


def find_unloaded_movies(
    polls: DataFrame, stored_movies: DataFrame, batches: DataFrame
) -> DataFrame:
    """Find listed movies that are neither stored nor in any batch, with a ``reason`` for each."""
    listed = latest_polls(
        polls, "title", "release_date", first_polled_at=F.min("polled_at")
    )
    loaded_ids = (
        stored_movies.select("movie_id").union(batches.select("movie_id")).distinct()
    )
    unloaded = listed.join(loaded_ids, "movie_id", "left_anti")
    release = col("release_date")
    load_dates = date_array(collect_distinct_dates(batches, "load_date"))
    next_load = array_min(F.filter(load_dates, lambda day: day >= release))
    reason = (
        when(release.isNull(), "no_date")
        .when(next_load.isNull(), "not_due")
        .when(datediff(next_load, release) > RELEASE_WINDOW_DAYS, "no_load")
        .otherwise("not_delivered")
    )
    parsed = unloaded.withColumn("release_date", readable_date("release_date"))
    return parsed.select(
        "movie_id", "title", release, "first_polled_at", reason.alias("reason")
    )


def measure_join_fan_out(staging: Staging) -> DataFrame:
    """Find the titles that fan out in the title join and count the extra rows they produce."""
    movies = staging.movies.groupBy("title").agg(
        count("*").alias("movie_count"), F.max("popularity").alias("max_popularity")
    )
    return movies.join(
        staging.title_matches().filter("matches > 1"), "title"
    ).selectExpr(
        "title",
        "movie_count",
        "matches AS title_count",
        "movie_count * matches AS staging_rows",
        "movie_count * (matches - 1) AS extra_rows",
        "max_popularity",
    )


def measure_join_coverage(staging: Staging) -> DataFrame:
    """Count movies with zero, one or multiple title matches per language and release year."""
    group_cols = ("original_language", "release_year")
    matches = staging.title_matches(genre_texts=count("genres"))
    movies = aggregate_movie_totals(staging.movies, "title", *group_cols).join(
        matches, "title", "left"
    )
    conditions = {
        "movie_count": "true",
        "unmatched": "matches IS NULL",
        "single_match": "matches = 1",
        "multi_match": "matches > 1",
        "with_genres": "genre_texts > 0",
    }
    coverage = movies.groupBy(*group_cols).agg(
        *[
            expr(f"sum(if({cond}, row_count, 0)) AS {name}")
            for name, cond in conditions.items()
        ],
        expr("sum(row_count * coalesce(matches, 1)) AS staging_rows"),
    )
    return coverage.selectExpr(
        "*", "(movie_count - unmatched) / movie_count AS match_rate"
    )
