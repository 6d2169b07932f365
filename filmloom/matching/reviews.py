"""Manual reviews of whether a movie and a title are the same film."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, max_by, struct

PAIR_KEY = ["movie_id", "tconst"]


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``same_film`` verdict and its ``review_id`` for each pair."""
    reviews_by_pair = reviews.filter("same_film IS NOT NULL").groupBy(*PAIR_KEY)
    return reviews_by_pair.agg(
        max_by("same_film", "review_id").alias("same_film"),
        F.max("review_id").alias("review_id"),
    )


def filter_exact_matches(
    pairs: DataFrame, movies: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return the pairs whose titles match exactly, with the columns of both sides."""
    return (
        pairs.join(movies, "movie_id")
        .join(titles, "tconst")
        .filter("title = primary_title")
    )


def score_methods(methods: Mapping[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    """Compute link counts, precision and recall for each method over the pairs with a verdict.

    ``methods`` maps each method name to its distinct matched pairs.
    """
    scores = []
    for index, (name, pairs) in enumerate(methods.items()):
        linked_col = f"linked_{index}"
        verdicts = verdicts.join(
            pairs.selectExpr(*PAIR_KEY, f"true AS {linked_col}"), PAIR_KEY, "left"
        )
        score = struct(
            lit(name).alias("method"),
            expr(f"count_if(same_film AND {linked_col}) AS right_links"),
            expr(f"count_if(NOT same_film AND {linked_col}) AS wrong_links"),
            expr(f"count_if(same_film AND {linked_col} IS NULL) AS missed_links"),
        )
        scores.append(score)
    return (
        verdicts.agg(array(*scores).alias("scores"))
        .select(inline("scores"))
        .selectExpr(
            "*",
            "try_divide(right_links, right_links + wrong_links) AS link_precision",
            "try_divide(right_links, right_links + missed_links) AS link_recall",
        )
    )
