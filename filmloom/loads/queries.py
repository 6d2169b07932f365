"""Queries that run the load jobs against the archived source tables in ``data_dir``."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filmloom import schemas
from filmloom.frames import collect_distinct_dates, union_all
from filmloom.functions.dates import is_recent, utc_date
from filmloom.loads import batches, listing, title_dump
from filmloom.loads.dump_diff import diff_dumps
from filmloom.loads.weekly import load_week
from filmloom.operators.merge import with_merge_action
from filmloom.session import run_concurrently
from filmloom.sources.archive import (
    read_source,
    read_sources,
    restore_dumps,
    restore_pages,
    create_scratch_warehouse,
)
from filmloom.sources.polls import ReleaseZone, distinct_polls, land_polls
from filmloom.sources.title_dumps import land_dump_lines
from filmloom.storage.files import Folder
from filmloom.storage.scratch import new_scratch_folder
from filmloom.storage.warehouse import Warehouse

EXTRACT_TIME = datetime(2024, 12, 15, 12, tzinfo=UTC)

# Releases within this lookback from the extract time are landed in daily partitions.
DAILY_PARTITION_WINDOW = timedelta(days=31)

# The weekly load starts this long after Sunday 00:00 UTC.
LOAD_DELAY = timedelta(minutes=30)


def movie_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined polls with their validation errors."""
    polls = read_source(spark, data_dir, "listing_polls")
    quarantine = listing.quarantine_polls(Warehouse.scratch(spark), polls)
    return quarantine.read().select("poll_id", "id", "title", "release_date", "reasons")


def now_playing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current-year US movies from the now-playing listing and return the movie table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_movies")
    listing.load_now_playing(warehouse, read_source(spark, data_dir, "listing_polls"))
    return warehouse.movies.read().select(*schemas.MOVIE.names)


def release_window_extract(
    spark: SparkSession, data_dir: str, run_at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Extract the last seven days of US releases from a landing zone partitioned by release date.

    The extract window uses whole dates, while cleaning compares against the run timestamp.
    ``passes_recency`` is false for the boundary day, which is extracted but later dropped.
    """
    run_date = run_at.astimezone(UTC).date()
    landing_zone = ReleaseZone(spark, new_scratch_folder(spark, "releases"))
    landing_zone.land(
        read_source(spark, data_dir, "listing_polls"),
        daily_from=run_date - DAILY_PARTITION_WINDOW,
    )
    window_polls = landing_zone.read_window(run_date)
    deduplicated = distinct_polls(
        window_polls, "id", "title", "release_day", "popularity"
    )
    flagged = deduplicated.withColumn(
        "passes_recency", is_recent("release_day", lit(run_at))
    )
    return flagged.withColumnsRenamed({"id": "movie_id", "release_day": "release_date"})


def movie_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all weekly batches and return the movie table with each movie's last load date."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_movies")
    batches.load_batches(warehouse, read_source(spark, data_dir, "movie_batches"))
    return warehouse.movies.read().select(*schemas.MOVIE.names, "last_load_date")


def movie_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for the weekly batches: inserted, updated and unchanged rows."""
    return batches.classify_merge_changes(
        *read_sources(spark, data_dir, "raw_movies", "movie_batches")
    )


def title_dump_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed gzip dump line into a typed row with its file and line number."""
    return title_dump.scan_dumps(
        Warehouse.scratch(spark), restore_dumps(spark, data_dir)
    )


def title_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current-year films from each gzip dump and return the title table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_titles")
    title_dump.load_title_dumps(warehouse, restore_dumps(spark, data_dir))
    return warehouse.titles.read()


def title_dump_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes per load when each dump's first file arrives late, newest dump first."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_titles")
    landing_dir = new_scratch_folder(spark, "dumps")
    lines = read_source(spark, data_dir, "dump_lines")
    table = warehouse.titles
    first_files = sorted(
        lines.groupBy("dump_date").min("file_id").collect(), reverse=True
    )
    late_filters = [
        f"(dump_date = DATE '{dump_date}' AND file_id = {file_id})"
        for dump_date, file_id in first_files
    ]
    changes = []
    for load_no, file_filter in enumerate(
        [f"NOT ({' OR '.join(late_filters) or False})", *late_filters], start=1
    ):
        land_dump_lines(lines.filter(file_filter), landing_dir)
        base_version = table.head()
        title_dump.load_title_dumps(warehouse, landing_dir)
        written_rows = with_merge_action(
            table.written_since(base_version), table.read(base_version), table.key
        )
        changes.append(
            written_rows.filter("action != 'unchanged'").withColumn(
                "load_no", lit(load_no)
            )
        )
    return union_all(changes).select(
        "load_no", "tconst", "action", *schemas.TITLE.names[1:]
    )


def title_dump_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dump lines by outcome: loaded, or the cleaning rule that dropped them."""
    return title_dump.count_line_outcomes(read_source(spark, data_dir, "dump_lines"))


def title_dump_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles added, removed or changed between consecutive dumps."""
    return diff_dumps(read_source(spark, data_dir, "dump_lines"))


def title_catalogue_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill films of all years from the latest dump and return the title table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_titles")
    return title_dump.backfill_catalogue(
        warehouse, read_source(spark, data_dir, "dump_lines")
    )
