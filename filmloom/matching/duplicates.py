"""Detect duplicate movies that the API lists under different ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lower,
)

from filmloom.functions.genres import distinct_genres
from filmloom.functions.text import match_key
from filmloom.operators.joins import spread_join
from filmloom.storage.scratch import materialize

# Records for the same film may have release dates from different markets.
MAX_DAYS_APART = 14

# Names with more distinct releases than this, such as placeholders, are too generic to match on.
MAX_RELEASES_PER_NAME = 10

_RELEASE_KEY = ["name", "traits", "release_date"]


def find_likely_duplicates(movies: DataFrame) -> DataFrame:
    """Find movies with the same distinctive name, language and genres, and close release dates.

    The models count each duplicate as a separate film. ``kept_id`` is the suggested canonical
    record: the one with the most votes, with ties broken by lowest id. Missing values never match.
    """
    match_attributes = array_append(
        distinct_genres("genre_ids"), lower("original_language")
    )
    eligible = movies.dropna(subset=["release_date", "original_language"]).filter(
        "genre_ids != ''"
    )
    keyed_movies = eligible.withColumns(
        {"name": match_key("title"), "traits": array_join(match_attributes, ",")}
    )
    keyed_movies = materialize(
        keyed_movies.select("movie_id", "title", "vote_count", *_RELEASE_KEY)
    )
    releases = (
        keyed_movies.filter("name IS NOT NULL")
        .groupBy(*_RELEASE_KEY)
        .agg(
            expr(
                "min(struct(vote_count IS NULL, -bigint(vote_count), movie_id)) AS best"
            ),
            expr("count(*) AS movies"),
        )
    )
    # Filter out generic names first to keep the window partitions small.
    name_counts = releases.groupBy("name").agg(
        count("*").alias("releases"), F.sum("movies").alias("all")
    )
    candidate_names = name_counts.filter(
        f"all > 1 AND releases <= {MAX_RELEASES_PER_NAME}"
    ).select("name")
    candidates = spread_join(
        releases,
        materialize(candidate_names),
        ["name"],
        left_id=_RELEASE_KEY,
        census=keyed_movies,
    )
    date_window = Window.partitionBy("name", "traits").orderBy("release_date")
    exceeds_gap = (
        datediff("release_date", lag("release_date").over(date_window)) > MAX_DAYS_APART
    )
    with_film_number = candidates.withColumn(
        "film", count_if(exceeds_gap).over(date_window)
    )
    film_window = Window.partitionBy("name", "traits", "film")
    groups = with_film_number.select(
        *_RELEASE_KEY,
        F.min("best").over(film_window)["movie_id"].alias("kept_id"),
        F.sum("movies").over(film_window).alias("group_size"),
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"))
    duplicates = spread_join(
        keyed_movies, duplicate_groups, _RELEASE_KEY, left_id=["movie_id"]
    )
    return duplicates.select("movie_id", "title", "kept_id", "group_size")
