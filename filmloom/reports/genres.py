"""Genre reports. As in the models, both sources are aggregated by title before being joined."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    concat_ws,
    explode,
    explode_outer,
    expr,
    grouping,
    lit,
    when,
)

from filmloom.frames import measured, union_all
from filmloom.functions.genres import canonical_genres, distinct_genres, genre_pieces
from filmloom.models.staging import Staging
from filmloom.models.totals import (
    roll_up_totals,
    avg_popularity,
    avg_vote_count,
    aggregate_movie_totals,
    row_count,
)
from filmloom.storage.scratch import checkpoint

_CUBE_LETTERS = {"genre": "g", "original_language": "l", "release_year": "y"}


def measure_source_agreement(staging: Staging) -> DataFrame:
    """For each genre, count the matched pairs in which both sources list it, or only one does.

    Pair counts are the product of the movie and title counts for each join key and genre.
    """
    source_dfs = [
        staging.movies.selectExpr("title", "genre_ids AS genres", "true AS is_movie"),
        staging.titles.selectExpr(
            "primary_title AS title", "genres", "false AS is_movie"
        ),
    ]
    # Append a null genre to every record, so the null group holds the total count for each title.
    genres = explode(array_append(canonical_genres("genres"), lit(None).cast("string")))
    counts = (
        union_all(source_dfs)
        .dropna()
        .withColumn("genre", genres)
        .groupBy("title", "genre")
        .agg(
            expr("count_if(is_movie) AS movies"),
            expr("count_if(NOT is_movie) AS titles"),
        )
    )
    title_window = Window.partitionBy("title")
    total_cols = {
        f"all_{side}": F.max(side).over(title_window) for side in ("movies", "titles")
    }
    with_totals = counts.withColumns(total_cols)
    matched = with_totals.filter(
        "genre IS NOT NULL AND all_movies > 0 AND all_titles > 0"
    )
    pair_counts = matched.groupBy("genre").agg(
        expr("sum(movies * titles) AS in_both"),
        expr("sum(movies * (all_titles - titles)) AS api_only"),
        expr("sum((all_movies - movies) * titles) AS dump_only"),
    )
    return pair_counts.selectExpr(
        "*", "in_both / (in_both + api_only + dump_only) AS agreement"
    )


def compute_all_movie_genre_stats(staging: Staging) -> DataFrame:
    """Compute genre statistics over all movies, counting each movie once per genre.

    A movie with no genre from its matching titles falls back to its own genres, then to null.
    """
    title_genres = staging.title_genres(canonical_genres("genres"))
    movies = aggregate_movie_totals(staging.movies, "title", "genre_ids").join(
        title_genres, "title", "left"
    )
    needs_fallback = F.col("genre").isNull()
    genres = when(needs_fallback, canonical_genres("genre_ids")).otherwise(
        array("genre")
    )
    flagged = movies.withColumn("falls_back", needs_fallback)
    by_genre = flagged.withColumn("genre", explode_outer(genres)).groupBy("genre")
    fallback_count = expr(
        "sum(if(falls_back AND genre IS NOT NULL, row_count, 0)) from_fallback"
    )
    return by_genre.agg(row_count(), fallback_count, avg_popularity(), avg_vote_count())


def build_dashboard_cube(staging: Staging) -> DataFrame:
    """Compute counts and averages by genre, language and year, with all subtotals.

    A plain cube over exploded genres would count a movie once per genre in its subtotals, so
    subtotals that exclude genre are aggregated directly from the movies.
    """
    language, year = other_dims = list(_CUBE_LETTERS)[1:]
    genres = staging.title_genres(genre_pieces("genres"))
    with_genre = aggregate_movie_totals(staging.movies, "title", *other_dims).join(
        genres, "title", "left"
    )
    base_totals = union_all(
        [
            roll_up_totals(with_genre, "genre", *other_dims).withColumn(
                "by_genre", lit(True)
            ),
            aggregate_movie_totals(staging.movies, *other_dims).withColumn(
                "by_genre", lit(False)
            ),
        ]
    )
    grouping_sets = [
        ["by_genre", "genre", *dims] for dims in ([], [language], [year], other_dims)
    ]
    is_grouped = {
        "genre": F.col("by_genre"),
        **{dim: grouping(dim) == 0 for dim in other_dims},
    }
    letters = [when(is_grouped[dim], letter) for dim, letter in _CUBE_LETTERS.items()]
    cube = base_totals.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        concat_ws("", *letters).alias("grouped_by"),
        row_count(),
        avg_popularity(),
        avg_vote_count(),
    )
    return cube.select("grouped_by", *_CUBE_LETTERS, *cube.columns[-3:])


def compute_co_occurrence(movies: DataFrame) -> DataFrame:
    """Return co-occurring genre pairs and their ``lift`` (observed over expected frequency).

    Movies are pre-aggregated by genre list, and pairs are generated only within each list.
    """
    genre_lists = aggregate_movie_totals(movies, "genre_ids").withColumn(
        "genres", distinct_genres("genre_ids")
    )
    genre_lists, metrics = measured(
        checkpoint, genre_lists.filter("size(genres) > 0"), movies=F.sum("row_count")
    )
    # Include self-pairs, which give each genre's total movie count.
    pairs = (
        genre_lists.selectExpr("*", "posexplode(genres) AS (position, genre_a)")
        .selectExpr(
            "*", "explode(slice(genres, position + 1, size(genres))) AS genre_b"
        )
        .groupBy("genre_a", "genre_b")
        .agg(row_count(), avg_popularity())
    )
    genre_count = expr("max(if(genre_a = genre_b, double(movie_count), NULL))")
    count_a, count_b = (
        genre_count.over(Window.partitionBy(col)) for col in ("genre_a", "genre_b")
    )
    count_product = count_a * count_b
    lift = F.col("movie_count") * float(metrics["movies"] or 0) / count_product
    return pairs.withColumn("lift", lift).filter("genre_a != genre_b")
