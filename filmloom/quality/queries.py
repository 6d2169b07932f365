"""Queries that run the data quality checks and audits on the archive in ``data_dir``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmloom.models.queries import read_archived_loads, read_archived_staging
from filmloom.models.tables import build_models
from filmloom.quality import api_audit, checks, profile, reconcile
from filmloom.quality.foreign_keys import SOURCE_KEYS, check_foreign_keys
from filmloom.sources.archive import read_source, read_sources
from filmloom.storage.warehouse import Warehouse

PROFILED_SOURCES = ("raw_movies", "raw_titles", "listing_polls")


def model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four model checks and return their failure counts."""
    warehouse = Warehouse.scratch(spark)
    model_names = {check.table_name for check in checks.MODEL_CHECKS}
    build_models(warehouse, read_archived_staging(spark, data_dir), model_names)
    models = {name: warehouse.read(f"models.{name}") for name in model_names}
    checks.check_tables(warehouse, models, checks.MODEL_CHECKS)
    return warehouse.read("audit.checks").selectExpr(
        "check_name", "table_name AS model", "column_name", "failures", "passed"
    )


def model_checks_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the model checks would have blocked the snapshots after each weekly load."""
    return checks.run_checks_by_load(read_archived_loads(spark, data_dir))


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared not-null and uniqueness checks on the source tables."""
    return checks.run_checks(
        partial(read_source, spark, data_dir), checks.SOURCE_CHECKS
    )


def dangling_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls, versions and match labels that reference a missing movie or title."""
    return check_foreign_keys(partial(read_source, spark, data_dir), SOURCE_KEYS)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source columns for nulls, empty strings and estimated cardinality."""
    sources = {name: read_source(spark, data_dir, name) for name in PROFILED_SOURCES}
    return profile.profile_columns(sources)


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles frequent enough in a dump to cause heavy fan-out in a join on title."""
    return profile.find_frequent_titles(read_source(spark, data_dir, "dump_lines"))


def api_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each API run's page completeness and record counts after each load step."""
    return api_audit.audit_runs(read_source(spark, data_dir, "api_responses"))


def rejected_run_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that were never loaded because every run that returned them was incomplete."""
    return api_audit.find_lost_movies(
        *read_sources(spark, data_dir, "api_responses", "raw_movies")
    )


def api_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the API records: new, missing and null fields."""
    return api_audit.audit_fields(read_source(spark, data_dir, "api_responses"))


def genre_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which genre codes the API returns and which are missing from the lookup table."""
    sources = read_sources(spark, data_dir, "listing_polls", "genre_names")
    return api_audit.audit_genre_codes(*sources)


def fill_effect_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much imputing missing values shifts each language's means."""
    return reconcile.measure_imputation_effect(
        read_source(spark, data_dir, "listing_polls")
    )


def missed_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed movies that the weekly seven-day loads missed, with the reason for each."""
    sources = read_sources(
        spark, data_dir, "listing_polls", "raw_movies", "movie_batches"
    )
    return reconcile.find_unloaded_movies(*sources)


def title_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles that cause join fan-out in staging."""
    return reconcile.measure_join_fan_out(read_archived_staging(spark, data_dir))


def title_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched and multi-match movies in the title join, by language and release year."""
    return reconcile.measure_join_coverage(read_archived_staging(spark, data_dir))
