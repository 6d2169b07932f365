"""Predict a genre for each listed movie from its overview."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract_all,
    zeroifnull,
    zip_with,
)

from filmloom.learning import held_out
from filmloom.operators.joins import spread_join
from filmloom.sources.polls import latest_polls
from filmloom.storage.scratch import materialize

# Weights are fixed-point integers with this scale, so their sums do not depend on order.
_WEIGHT_SCALE = 10**9


def predict_genres(polls_df: DataFrame, genre_names_df: DataFrame) -> DataFrame:
    """Return the ``predicted_genre`` and a ``labelled`` flag for each movie with an overview.

    Uses complement naive Bayes on word counts (Rennie et al., 2003), which is robust to class
    imbalance. A movie is a training example for each of its genres. The model is a table with one
    row per vocabulary word and is applied with a join. A movie with no in-vocabulary words falls
    back to the lowest genre code seen in training.
    """
    names_by_code = dict(genre_names_df.select("genre_code", "genre_name").collect())
    known_codes = lit(list(names_by_code)).cast("array<bigint>")
    overviews_df = latest_polls(polls_df, "overview", "genre_ids").filter(
        "overview != ''"
    )
    movies_df = overviews_df.select(
        "movie_id",
        held_out(),
        array_intersect(col("genre_ids").cast("array<bigint>"), known_codes).alias(
            "codes"
        ),
        regexp_extract_all(lower("overview"), lit(r"[\p{L}\p{N}]+"), 0).alias("words"),
    )
    movies_df = materialize(movies_df)
    words_df = movies_df.withColumn("word", explode("words"))
    train_df = words_df.filter("NOT held_out").select(
        "word", explode("codes").alias("code")
    )
    counts_df = materialize(train_df.groupBy("word", "code").count())
    genre_totals = dict(sorted(counts_df.groupBy("code").sum("count").collect()))

    movie_words_df = words_df.select("movie_id", "word")
    model_df = materialize(_weights(counts_df, genre_totals))
    weighted_df = spread_join(movie_words_df, model_df, ["word"], left_id=["movie_id"])
    by_movie_genre = weighted_df.select("movie_id", posexplode("weights")).groupBy(
        "movie_id", "pos"
    )
    scores_df = by_movie_genre.agg(F.sum("col").alias("score"))
    top_genre_df = scores_df.groupBy("movie_id").agg(
        expr("max_by(pos, (score, -pos)) AS best")
    )
    classes = lit(
        [names_by_code[code] for code in genre_totals or sorted(names_by_code)]
    ).cast("array<string>")
    return movies_df.join(top_genre_df, "movie_id", "left").select(
        "movie_id",
        "held_out",
        expr("coalesce(array_size(codes), 0) > 0 AS labelled"),
        get(classes, coalesce("best", lit(0))).alias("predicted_genre"),
    )


def _weights(counts_df: DataFrame, genre_totals: dict[int, int]) -> DataFrame:
    """Compute each word's smoothed negative log-probability in the complement of each genre."""
    smoothed_total = (
        sum(genre_totals.values()) + counts_df.select("word").distinct().count()
    )
    word_stats_df = counts_df.groupBy("word").agg(
        expr("sum(count) AS uses"),
        expr("map_from_entries(collect_list((code, count))) AS own"),
    )
    weights = zip_with(
        lit(list(genre_totals)).cast("array<bigint>"),
        lit([smoothed_total - total for total in genre_totals.values()]).cast(
            "array<double>"
        ),
        lambda code, complement_total: floor(
            _WEIGHT_SCALE
            * ln(complement_total / (col("uses") - zeroifnull(col("own")[code]) + 1))
        ),
    )
    return word_stats_df.select("word", weights.alias("weights"))
