"""Snapshot and history queries that run on the archived source tables in ``data_dir``."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from filmloom.frames import union_all
from filmloom.functions.dates import readable_date
from filmloom.history import as_of, faults, snapshots
from filmloom.history.snapshots import get_snapshot_time
from filmloom.models.queries import read_archived_loads
from filmloom.models.staging import select_tracked_columns
from filmloom.operators.ranking import latest_per_key
from filmloom.sources.archive import read_source, read_sources, create_scratch_warehouse
from filmloom.sources.polls import POLL_ORDER, filter_movie_polls
from filmloom.storage.warehouse import Warehouse

# Defaults for an archived history covering June to November 2024.
NEXT_SNAPSHOT = get_snapshot_time(date(2024, 12, 1))
PAST_SNAPSHOT = get_snapshot_time(date(2024, 10, 6))
MONTH_STARTS = tuple(datetime(2024, month, 1, tzinfo=UTC) for month in range(7, 13))
SUNDAY_NOONS = tuple(
    datetime(2024, 6, 2, 12, tzinfo=UTC) + timedelta(weeks=n) for n in range(26)
)


def latest_row_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polls for a snapshot, keeping the one with the latest release date per movie.

    Unparseable dates rank last, and ties are broken by the most recent poll.
    """
    polls = filter_movie_polls(read_source(spark, data_dir, "listing_polls"))
    parsed_polls = polls.withColumn("release_date", readable_date("release_date"))
    records = select_tracked_columns(parsed_polls, *POLL_ORDER)
    latest = latest_per_key(records, ["movie_id"], ["release_date", *POLL_ORDER])
    return latest.select("movie_id", "poll_id", *snapshots.MOVIE_VALUE_COLUMNS)


def snapshot_movies(
    spark: SparkSession, data_dir: str, run_at: datetime = NEXT_SNAPSHOT
) -> DataFrame:
    """Snapshot the stored movies and return the updated movie history."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "raw_movies", "movie_versions"
    )
    snapshots.take_snapshot(
        warehouse, "movies", select_tracked_columns(warehouse.movies.read()), run_at
    )
    return warehouse.read("history.movies")


def snapshot_popularity_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of popularity per language from the weekly loads."""
    return _model_history(spark, data_dir, "popularity_by_language")


def snapshot_vote_count_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of mean vote count per genre from the weekly loads."""
    return _model_history(spark, data_dir, "vote_count_by_genre")


def snapshot_popular_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of genre popularity from the weekly loads."""
    return _model_history(spark, data_dir, "popular_genres")


def snapshot_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of movie counts per genre from the weekly loads."""
    return _model_history(spark, data_dir, "movies_by_genre")


def snapshot_movies_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the release-year model history from the weekly loads; undated movies share one key."""
    return _model_history(spark, data_dir, "movies_by_release_year")


def snapshot_top_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top 10 history from the weekly loads, tracking only changes in popularity."""
    return _model_history(spark, data_dir, "top_10")


def snapshot_with_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven histories from the weekly loads, recording when keys were deleted."""
    warehouse = create_scratch_warehouse(spark, data_dir, "movie_versions")
    staging = read_archived_loads(spark, data_dir)
    snapshots.snapshot_each_load(warehouse, staging)

    def to_common_schema(name: str, versions: DataFrame) -> DataFrame:
        def resolve_column(*candidates: str) -> str:
            return next(
                (column for column in candidates if column in versions.columns), "NULL"
            )

        return versions.selectExpr(
            f"'{name}' AS history",
            f"string({snapshots.SNAPSHOTS[name].tracking.key}) AS key_text",
            "valid_from",
            "valid_to",
            f"coalesce({resolve_column('removed')}, false) AS removed",
            f"bigint({resolve_column('movie_count', 'total_movies')}) AS row_count",
            f"double({resolve_column('popularity', 'avg_popularity', 'avg_vote_count')}) AS measure",
        )

    if not staging.load_dates:
        return to_common_schema("movies", warehouse.read("history.movies").distinct())
    histories = {
        name: warehouse.read(f"history.{name}") for name in snapshots.SNAPSHOTS
    }
    return union_all(
        to_common_schema(name, versions) for name, versions in histories.items()
    )


def movie_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the movie history from the batches, as if snapshots had run weekly."""
    sources = read_sources(spark, data_dir, "raw_movies", "movie_batches")
    return snapshots.rebuild_movie_history(Warehouse.scratch(spark), *sources).read()


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the movie history for issues caused by concurrent or interrupted snapshot runs."""
    return faults.find_history_issues(read_source(spark, data_dir, "movie_versions"))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie history as contiguous versions per movie, merging unchanged ones."""
    table = snapshots.get_history_table(
        create_scratch_warehouse(spark, data_dir, "movie_versions"), "movies"
    )
    faults.repair_history(table)
    return table.read()


def history_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie change log, including postponed releases and title changes."""
    return faults.build_change_log(read_source(spark, data_dir, "movie_versions"))


def movies_as_of(
    spark: SparkSession, data_dir: str, timestamp: datetime = PAST_SNAPSHOT
) -> DataFrame:
    """Return the movie catalogue as of a past timestamp."""
    return as_of.get_catalogue_as_of(
        read_source(spark, data_dir, "movie_versions"), timestamp
    )


def polls_with_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each poll to the version valid at poll time to measure warehouse staleness."""
    return as_of.compute_staleness(
        *read_sources(spark, data_dir, "listing_polls", "movie_versions")
    )


def language_trend_from_history(
    spark: SparkSession, data_dir: str, months: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Compute movie count and mean popularity per language at the start of each month."""
    history = read_source(spark, data_dir, "movie_versions")
    trend = as_of.compute_language_trend(history, as_of.AsOfTimestamps(months))
    return trend.withColumnRenamed("moment_date", "month_start")


def top_10_tenure(
    spark: SparkSession, data_dir: str, weeks: Sequence[datetime] = SUNDAY_NOONS
) -> DataFrame:
    """Compute how long each movie stayed in the weekly top 10."""
    history = read_source(spark, data_dir, "movie_versions")
    return as_of.compute_top_list_tenure(history, as_of.AsOfTimestamps(weeks))


def _model_history(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    staging = read_archived_loads(spark, data_dir)
    return snapshots.backfill_snapshots(
        Warehouse.scratch(spark), model_name, staging
    ).read()
