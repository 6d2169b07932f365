"""Queries that train and apply the ML models on the archived source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.learning.effects import estimate_popularity_factors
from filmloom.learning.forecast import forecast_last_week
from filmloom.learning.matcher import predict_match_probabilities
from filmloom.learning.overviews import predict_genres
from filmloom.learning.ratings import predict_ratings
from filmloom.models.queries import read_archived_staging
from filmloom.sources.archive import read_source, read_sources


def genre_language_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of each genre and language on popularity."""
    return estimate_popularity_factors(read_source(spark, data_dir, "raw_movies"))


def learned_vote_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every listed movie with a model trained on the rated movies."""
    return predict_ratings(read_source(spark, data_dir, "listing_polls"))


def learned_genre_from_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every listed movie with an overview, so genre models can include it."""
    return predict_genres(
        *read_sources(spark, data_dir, "listing_polls", "genre_names")
    )


def learned_title_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each title-join pair refers to the same film."""
    reviews_df = read_source(spark, data_dir, "match_labels")
    return predict_match_probabilities(
        read_archived_staging(spark, data_dir), reviews_df
    )


def popularity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed movie's forecast and actual popularity for the last week polled."""
    return forecast_last_week(read_source(spark, data_dir, "listing_polls"))
