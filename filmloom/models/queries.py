"""Model jobs that run on the archived source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.models import incremental
from filmloom.models.by_load import StagingByLoad
from filmloom.models.staging import Staging
from filmloom.models.tables import build_models, read_model
from filmloom.sources.archive import read_sources
from filmloom.storage.warehouse import Warehouse


def read_archived_staging(spark: SparkSession, data_dir: str) -> Staging:
    """Build staging from the archived movies and titles."""
    return Staging(*read_sources(spark, data_dir, "raw_movies", "raw_titles"))


def read_archived_loads(spark: SparkSession, data_dir: str) -> StagingByLoad:
    """Build staging as of each archived weekly batch."""
    sources = read_sources(spark, data_dir, "raw_movies", "raw_titles", "movie_batches")
    return StagingByLoad.replay(*sources)


def staging_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the staging view: every movie with the genres of each same-name title."""
    return read_archived_staging(spark, data_dir).register_view()


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table for genre dashboards: one row per movie, matching title and genre."""
    return read_archived_staging(spark, data_dir).genre_rows()


def avg_popularity_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table: mean popularity and movie count per original language."""
    return _build_and_read_model(spark, data_dir, "avg_popularity_by_language")


def avg_vote_count_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table: mean vote count per genre of the matching titles."""
    return _build_and_read_model(spark, data_dir, "avg_vote_count_by_genre")


def most_popular_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table: genres ranked by mean popularity, with their movie counts."""
    return _build_and_read_model(spark, data_dir, "most_popular_genres")


def movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table: number of movies per genre of the matching titles."""
    return _build_and_read_model(spark, data_dir, "movies_by_genre")


def movies_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table: movie count and mean popularity per release year, newest first."""
    return _build_and_read_model(spark, data_dir, "movies_by_release_year")


def top_10_most_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table: the ten most popular staging rows. A movie may appear more than once."""
    return _build_and_read_model(spark, data_dir, "top_10_most_popular_movies")


def genre_rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre popularity after each weekly batch, updated incrementally from that batch."""
    sources = read_sources(spark, data_dir, "raw_movies", "raw_titles", "movie_batches")
    table = incremental.roll_up_loads(Warehouse.scratch(spark), *sources)
    return incremental.genre_popularity_by_load(table)


def _build_and_read_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    build_models(warehouse, read_archived_staging(spark, data_dir), [model_name])
    return read_model(warehouse, model_name)
