"""Top-N rankings that list each movie once, regardless of how many titles it matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, posexplode_outer

from filmloom.functions.genres import distinct_genres, genre_pieces
from filmloom.models.staging import TOP_N, Staging, popularity_order
from filmloom.models.totals import with_release_year
from filmloom.operators.ranking import top_k
from filmloom.operators.skew import prune_hot_keys


def rank_distinct_movies(staging: Staging, top_n: int = TOP_N) -> DataFrame:
    """Return the most popular movies, each with the count and genres of its matching titles."""
    top_staging = staging.of_leaders(top_n)
    genres = posexplode_outer(distinct_genres("genres")).alias("position", "genre")
    title_summary = (
        top_staging.titles.select(col("primary_title").alias("title"), genres)
        .groupBy("title")
        .agg(
            expr("count_if(coalesce(position, 0) = 0) AS title_matches"),
            expr("array_join(sort_array(collect_set(genre)), ',') AS genres"),
        )
    )
    joined = top_staging.movies.join(broadcast(title_summary), "title", "left")
    return joined.fillna({"title_matches": 0, "genres": ""}).selectExpr(
        "place",
        "movie_id",
        "title AS movie_title",
        "release_date",
        "popularity",
        "title_matches",
        "genres",
    )


def rank_per_genre_and_year(staging: Staging, top_n: int = TOP_N) -> DataFrame:
    """Return the most popular movies per genre and release year."""

    def keep_top_per_title(movies: DataFrame) -> DataFrame:
        # Movies with the same title join to the same genres, so only their top N per year can rank.
        return top_k(
            movies, popularity_order(), top_n, per=["title", "release_year"]
        ).drop("place")

    movies = prune_hot_keys(
        with_release_year(staging.movies), "title", keep_top_per_title
    )
    joined = movies.join(staging.title_genres(genre_pieces("genres")), "title")
    return top_k(
        joined, popularity_order(), top_n, per=["genre", "release_year"]
    ).selectExpr(
        "genre",
        "release_year",
        "place",
        "movie_id",
        "title AS movie_title",
        "popularity",
    )
