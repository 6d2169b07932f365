"""Classify title-join pairs as the same film or a title collision, trained on manual reviews."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, count, count_if, expr, size, year

from filmloom.functions.dates import year_gap
from filmloom.functions.genres import canonical_genres
from filmloom.learning import DECIMALS, held_out
from filmloom.matching.reviews import (
    PAIR_KEY,
    filter_exact_matches,
    get_latest_verdicts,
)
from filmloom.models.staging import Staging

# Binary features of a candidate pair. The baseline is a large year gap and no shared genre.
MATCH_FEATURES = {
    "baseline": "true",
    "same_year": "year_gap = 0",
    "next_year": "year_gap = 1",
    "no_year": "year_gap IS NULL",
    "no_genres": "size(movie_genres) = 0 OR size(title_genres) = 0",
    "a_shared_genre": "shared_genres >= 1",
    "two_shared_genres": "shared_genres >= 2",
    "all_genres_shared": "shared_genres = greatest(size(movie_genres), size(title_genres), 1)",
}

# Shrinks weights towards zero to avoid overconfidence from rare or perfectly separating features.
L2_PENALTY = 1.0
NEWTON_ITERATIONS = 50


def predict_match_probabilities(staging: Staging, reviews_df: DataFrame) -> DataFrame:
    """Return each title-join pair with its match ``probability`` and, if reviewed, ``label``."""
    movies_df = staging.movies.withColumn("movie_genres", canonical_genres("genre_ids"))
    titles_df = staging.titles.withColumn("title_genres", canonical_genres("genres"))
    labels_df = get_latest_verdicts(reviews_df).selectExpr(
        *PAIR_KEY, "same_film AS label"
    )
    probability = _fit(
        _add_match_features(
            filter_exact_matches(labels_df.filter(~held_out()), movies_df, titles_df)
        )
    )
    pairs_df = _add_match_features(
        Staging(movies_df, titles_df).pairs("start_year", "title_genres")
    )
    scored_df = pairs_df.select(
        *PAIR_KEY, F.round(probability, DECIMALS).alias("probability")
    )
    return scored_df.join(labels_df, PAIR_KEY, "left").select(
        *PAIR_KEY, held_out(), "label", "probability"
    )


def _add_match_features(pairs_df: DataFrame) -> DataFrame:
    compared_df = pairs_df.withColumns(
        {
            "year_gap": year_gap("start_year", year("release_date")),
            "shared_genres": size(array_intersect("movie_genres", "title_genres")),
        }
    )
    feature_exprs = [
        f"if({condition}, 1, 0) AS {name}" for name, condition in MATCH_FEATURES.items()
    ]
    return compared_df.selectExpr("*", *feature_exprs)


def _fit(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return the match probability as a column expression.

    A single aggregation counts the examples per feature combination. The solver needs only these
    rows (at most 128), so its iterations never rescan the training data.
    """
    count_rows = (
        train_df.groupBy(*MATCH_FEATURES).agg(count("*"), count_if("label")).collect()
    )
    count_matrix = np.array(sorted(count_rows), dtype=float).reshape(
        -1, len(MATCH_FEATURES) + 2
    )
    features = count_matrix[:, :-2]
    pair_counts = count_matrix[:, -2]
    match_counts = count_matrix[:, -1]
    weights = np.zeros(len(MATCH_FEATURES))
    for _ in range(NEWTON_ITERATIONS):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (pair_counts * probabilities - match_counts)
            + L2_PENALTY * weights
        )
        hessian = (
            features.T * pair_counts * probabilities * (1 - probabilities)
        ) @ features
        weights -= np.linalg.solve(
            hessian + L2_PENALTY * np.eye(len(weights)), gradient
        )
    log_odds = " + ".join(
        f"{name} * {weight}D" for name, weight in zip(MATCH_FEATURES, weights)
    )
    return expr(f"1 / (1 + exp(-({log_odds})))")
