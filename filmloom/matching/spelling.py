"""Normalized and fuzzy title matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    transform,
)

from filmloom.functions.dates import year_gap
from filmloom.functions.text import match_key
from filmloom.models.totals import with_release_year
from filmloom.operators.joins import spread_join
from filmloom.operators.ranking import first_per_key
from filmloom.operators.similarity import find_similar_texts
from filmloom.storage.scratch import materialize

MAX_EDITS = 2

# Shorter titles are within a few edits of too many unrelated titles.
MIN_FUZZY_LENGTH = 8


def find_best_titles(movies: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each movie's best title with the same ``match_key``, and the candidate count.

    Candidates are ranked by year gap, then exact text match, then smallest ``tconst``. Only the
    first title per name and year can rank highest, so each movie is compared with one title per
    year regardless of the candidate count.
    """
    renamed_titles = titles.withColumnRenamed("primary_title", "title")
    titles_by_text = _get_first_titles_by_year(renamed_titles, "title").selectExpr(
        "title", "firsts AS same_text"
    )
    titles_by_key = _get_first_titles_by_year(
        renamed_titles.withColumn("key", match_key("title")), "key"
    )
    movies = with_release_year(movies).select("movie_id", "title", "release_year")
    with_exact = spread_join(
        movies, titles_by_text, ["title"], "left", left_id=["movie_id"]
    )
    with_key = _with_nearest_year_title(with_exact, "same_text", "exact").withColumn(
        "key", match_key("title")
    )
    movie_keys = movies.select(match_key("title").alias("key"))
    with_candidates = spread_join(
        with_key,
        titles_by_key,
        ["key"],
        "left",
        left_id=["movie_id"],
        census=movie_keys,
    )
    # A movie without a match key has no nearest title, and exact text matches are ignored too.
    is_exact = (
        "nvl2(nearest, exact IS NOT NULL AND exact.year_gap <=> nearest.year_gap, NULL)"
    )
    best_matches = _with_nearest_year_title(
        with_candidates, "firsts", "nearest"
    ).selectExpr(
        "*", f"{is_exact} AS exact_title", "if(exact_title, exact, nearest) AS best"
    )
    return best_matches.selectExpr(
        "movie_id",
        "coalesce(titles, 0) AS candidate_count",
        "best.tconst",
        "best.genres",
        "best.year_gap",
        "exact_title",
    )


def find_fuzzy_matches(
    movies: DataFrame, titles: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Find all titles within ``max_edits`` edits, ignoring case, for movies with no exact match.

    Distinct strings are compared first, then joined back to their movies and titles.
    """
    is_long_enough = f"length(text) >= {MIN_FUZZY_LENGTH}"
    title_names = titles.selectExpr(
        "primary_title AS title", "true AS is_matched"
    ).distinct()
    with_match_flag = spread_join(
        movies, title_names, ["title"], "left", left_id=["movie_id"]
    )
    unmatched = with_match_flag.filter("is_matched IS NULL").selectExpr(
        "movie_id", "lower(title) AS text"
    )
    unmatched = materialize(
        unmatched.filter(is_long_enough).withColumnRenamed("text", "probe")
    )
    candidates = titles.selectExpr("tconst", "lower(primary_title) AS text").filter(
        is_long_enough
    )
    candidates = candidates.withColumnRenamed("text", "target")

    probes = unmatched.select("probe")
    targets = candidates.select("target")
    similar_texts = materialize(find_similar_texts(probes, targets, max_edits))
    title_matches = spread_join(
        candidates, similar_texts, ["target"], left_id=["tconst"], right_id=["probe"]
    )
    pairs = spread_join(
        title_matches, unmatched, ["probe"], left_id=["tconst"], right_id=["movie_id"]
    )
    return pairs.select("movie_id", "tconst", "distance")


def _get_first_titles_by_year(titles: DataFrame, key_col: str) -> DataFrame:
    """Return the title count (``titles``) and each year's first title (``firsts``) per ``key_col``.

    ``firsts`` is sorted by ``tconst``.
    """
    projected = titles.select(key_col, "start_year", "tconst", "genres").filter(
        col(key_col).isNotNull()
    )
    first_per_year = first_per_key(
        projected, [key_col, "start_year"], ["tconst"], titles=count("*")
    )
    return first_per_year.groupBy(key_col).agg(
        F.sum("titles").alias("titles"),
        sort_array(collect_list(struct("tconst", "start_year", "genres"))).alias(
            "firsts"
        ),
    )


def _with_nearest_year_title(
    movies: DataFrame, candidates_col: str, output_col: str
) -> DataFrame:
    """Add the first title in ``candidates_col`` with the smallest ``year_gap`` (nulls last)."""
    gaps = transform(
        col(candidates_col)["start_year"], lambda year: year_gap(year, "release_year")
    )
    position = "int(coalesce(array_position(gaps, array_min(gaps)), 1))"
    nearest = expr(f"element_at({candidates_col}, {position})").withField(
        "year_gap", array_min("gaps")
    )
    return (
        movies.withColumn("gaps", gaps)
        .withColumn(output_col, nearest)
        .drop("gaps", candidates_col)
    )
