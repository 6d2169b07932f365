"""Predict a rating for every listed movie, as an alternative to random imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, expr, lit, transform

from filmloom.functions.numbers import positive
from filmloom.learning import DECIMALS, held_out
from filmloom.learning.effects import fit_effects, term
from filmloom.sources.polls import latest_polls
from filmloom.storage.scratch import checkpoint

MAX_RATING = 10.0
L2_PENALTY = 5

# A movie gets one term for each threshold its popularity reaches. This models popularity as a step
# function, with the L2 penalty keeping the steps small.
POPULARITY_LEVELS = tuple(2.0**power for power in range(-2, 12))


def predict_ratings(polls_df: DataFrame) -> DataFrame:
    """Return ``observed`` ratings and those ``predicted`` from genre, language and popularity."""
    latest_df = latest_polls(
        polls_df, "genre_ids", "original_language", "popularity", "vote_average"
    )
    genre_codes = expr(
        "sort_array(array_distinct(array_compact(coalesce(genre_ids, array()))))"
    )
    levels = F.filter(
        lit(list(POPULARITY_LEVELS)), lambda level: col("popularity") >= level
    )
    terms = concat(
        transform(genre_codes, lambda code: term("genre", code)),
        transform(levels, lambda level: term("reaches", level)),
        array(term("language", "original_language")),
        array(term("measured", positive("popularity").isNotNull())),
    )
    observed = positive("vote_average").alias("observed")
    movies_df = checkpoint(
        latest_df.select("movie_id", held_out(), observed, terms.alias("terms"))
    )
    train_df = movies_df.filter("NOT held_out AND observed IS NOT NULL")
    if model := fit_effects(
        train_df.selectExpr("terms", "observed AS target"), L2_PENALTY
    ):
        scored_df = model.predict(movies_df)
    else:
        scored_df = movies_df.withColumn("prediction", lit(MAX_RATING / 2))
    predicted_expr = (
        f"round(greatest(0, least({MAX_RATING}D, prediction)), {DECIMALS}) AS predicted"
    )
    return scored_df.selectExpr("movie_id", "held_out", "observed", predicted_expr)
