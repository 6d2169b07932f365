"""Matching jobs that run on the archived source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.loads.batches import load_batches
from filmloom.loads.title_dump import backfill_catalogue
from filmloom.matching.clusters import find_alias_clusters
from filmloom.matching.duplicates import find_likely_duplicates
from filmloom.matching.master import refresh_films
from filmloom.matching.one_to_one import match_one_to_one
from filmloom.matching.reviews import (
    filter_exact_matches,
    score_methods,
    get_latest_verdicts,
)
from filmloom.matching.spelling import find_best_titles, find_fuzzy_matches
from filmloom.models.staging import Staging
from filmloom.session import run_concurrently
from filmloom.sources.archive import read_source, read_sources, create_scratch_warehouse


def title_match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's best title match, ignoring case, spacing, punctuation and accents."""
    return find_best_titles(*read_sources(spark, data_dir, "raw_movies", "raw_titles"))


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles within an edit distance of two for movies with no exact match."""
    return find_fuzzy_matches(
        *read_sources(spark, data_dir, "raw_movies", "raw_titles")
    )


def one_to_one_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie with at most one title of the same name, using each title at most once."""
    movies, titles = read_sources(spark, data_dir, "raw_movies", "raw_titles")
    return movies.select("movie_id").join(
        match_one_to_one(movies, titles), "movie_id", "left"
    )


def title_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of three title matching methods against manual reviews."""
    movies, titles = read_sources(spark, data_dir, "raw_movies", "raw_titles")
    verdicts = get_latest_verdicts(read_source(spark, data_dir, "match_labels"))
    methods = {
        "exact": filter_exact_matches(verdicts, movies, titles),
        "normalized": find_best_titles(movies, titles),
        "one_to_one": match_one_to_one(movies, titles),
    }
    return score_methods(methods, verdicts)


def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate movies stored under different IDs, along with the ID to keep."""
    return find_likely_duplicates(read_source(spark, data_dir, "raw_movies"))


def title_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies and titles that are transitively linked by primary or original names."""
    return find_alias_clusters(
        *read_sources(spark, data_dir, "raw_movies", "dump_lines")
    )


def movie_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per film, assigning IDs before applying batches, dumps and reviews."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_movies", "raw_titles")
    batches, dump_lines, reviews = read_sources(
        spark, data_dir, "movie_batches", "dump_lines", "match_labels"
    )
    # ``snapshot`` is pinned to the current table versions, so the loads can run concurrently.
    snapshot = Staging.of(warehouse)
    run_concurrently(
        spark,
        lambda: refresh_films(warehouse, snapshot),
        lambda: load_batches(warehouse, batches),
        lambda: backfill_catalogue(warehouse, dump_lines),
    )
    warehouse.compact_sources()
    return refresh_films(warehouse, Staging.of(warehouse), reviews).read()
