"""Entry points that run the reports on the archived source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.models.queries import read_archived_staging
from filmloom.reports import genres, listing, top_lists
from filmloom.sources.archive import read_source, read_sources


def genre_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-genre agreement between the API and the title dump for matched movies."""
    return genres.measure_source_agreement(read_archived_staging(spark, data_dir))


def genre_stats_all_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre statistics counting each movie once, including those with no title match."""
    return genres.compute_all_movie_genre_stats(read_archived_staging(spark, data_dir))


def genre_language_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie counts and averages by genre, language and release year, with all subtotals."""
    return genres.build_dashboard_cube(read_archived_staging(spark, data_dir))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring genre pairs with their lift and average popularity."""
    return genres.compute_co_occurrence(read_source(spark, data_dir, "raw_movies"))


def top_10_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 distinct movies, with the genres of all their matching titles."""
    return top_lists.rank_distinct_movies(read_archived_staging(spark, data_dir))


def top_movies_per_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most popular movies per genre and release year."""
    return top_lists.rank_per_genre_and_year(read_archived_staging(spark, data_dir))


def listing_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous sessions in the now-playing listing per movie and region."""
    return listing.sessionize_listings(read_source(spark, data_dir, "listing_polls"))


def weekly_popularity_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 10 movies by popularity gain."""
    return listing.rank_weekly_gainers(read_source(spark, data_dir, "listing_polls"))


def approx_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct movies listed per week and language, with totals."""
    return listing.estimate_distinct_movies(
        read_source(spark, data_dir, "listing_polls")
    )


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate popularity quantiles per genre, which unlike means are robust to outliers."""
    sources = read_sources(spark, data_dir, "listing_polls", "genre_names")
    return listing.compute_popularity_quantiles(*sources)
