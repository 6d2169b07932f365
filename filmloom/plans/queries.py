"""Queries that run the end-to-end jobs and recovery drills on the archive in ``data_dir``."""

from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from filmloom import schemas
from filmloom.frames import collect_distinct_dates, create_local_df, union_all
from filmloom.history.snapshots import SNAPSHOTS, get_snapshot_time, take_snapshots
from filmloom.loads.batches import load_batches, describe_published_loads
from filmloom.models.declaration import read_declaration
from filmloom.models.staging import Staging
from filmloom.models.tables import build_models, read_model
from filmloom.plans import drills
from filmloom.plans.refresh import run_refresh
from filmloom.plans.transform import (
    Refused,
    run_build,
    run_check,
    run_snapshot,
    run_transform,
)
from filmloom.session import run_concurrently
from filmloom.sources.archive import (
    read_source,
    restore_dumps,
    restore_pages,
    create_scratch_warehouse,
)

# Snapshot times before and after the archived batches (December 2024 to January 2025).
BEFORE_BATCHES = get_snapshot_time(date(2024, 12, 1))
AFTER_BATCHES = get_snapshot_time(date(2025, 1, 26))
NEXT_REFRESH = get_snapshot_time(date(2025, 2, 2))

STRICT_DECLARATION = Path(__file__).with_name("strict_models.toml")

_WEEKLY_COMMANDS = ("build", "snapshot", "check", "snapshot", "snapshot")
_STEP_SCHEMA = schemas.struct(
    load_date=schemas.DATE,
    step_no=schemas.INT,
    command=schemas.STRING,
    status=schemas.STRING,
    result_count=schemas.LONG,
)
_RUN_SUMMARY_SCHEMA = schemas.struct(
    run_no=schemas.INT,
    model=schemas.STRING,
    row_count=schemas.LONG,
    failures=schemas.LONG,
    snapshot_taken=schemas.BOOLEAN,
    versions_added=schemas.LONG,
)


def weekly_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = NEXT_REFRESH
) -> DataFrame:
    """Run the weekly job (both loads, models, checks, snapshots) and return genre popularity."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "raw_movies", "raw_titles", "movie_versions"
    )
    pages_dir, dumps_dir = run_concurrently(
        spark,
        lambda: restore_pages(spark, data_dir),
        lambda: restore_dumps(spark, data_dir),
    )
    run_refresh(
        warehouse,
        pages_dir,
        dumps_dir,
        read_source(spark, data_dir, "genre_names"),
        run_at,
    )
    return read_model(warehouse, "most_popular_genres")


def build_check_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job before and after the weekly batches and summarize each model."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_movies", "raw_titles")
    before = run_transform(warehouse, BEFORE_BATCHES)
    load_batches(warehouse, read_source(spark, data_dir, "movie_batches"))
    after = run_transform(warehouse, AFTER_BATCHES)
    summary = [
        (
            run_no,
            model,
            row_count,
            run.checks.failures(model),
            run.checks.passed,
            run.versions_added.get(model, 0),
        )
        for run_no, run in enumerate([before, after], start=1)
        for model, row_count in run.row_counts.items()
    ]
    return create_local_df(spark, summary, _RUN_SUMMARY_SCHEMA)


def transform_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run build, check and snapshot separately after each weekly batch and report the results.

    A snapshot is also attempted before the check, and retried after it has been taken.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_movies", "raw_titles")
    batches = read_source(spark, data_dir, "movie_batches")

    def run_command(command: str, run_at: datetime) -> tuple[str, int]:
        if command == "build":
            return "ok", sum(run_build(warehouse).values())
        if command == "check":
            report = run_check(warehouse)
            return "ok" if report.passed else "failed", report.failures()
        try:
            return "ok", sum(run_snapshot(warehouse, run_at).values())
        except Refused:
            return "refused", 0

    steps = []
    for day in collect_distinct_dates(batches, "load_date"):
        load_batches(warehouse, batches.filter(col("load_date") == day))
        for step_no, command in enumerate(_WEEKLY_COMMANDS, start=1):
            steps.append(
                (day, step_no, command, *run_command(command, get_snapshot_time(day)))
            )
    return create_local_df(spark, steps, _STEP_SCHEMA)


def declared_model_catalogue(
    spark: SparkSession,
    data_dir: str,
    declaration_file: str | Path = STRICT_DECLARATION,
) -> DataFrame:
    """List every built or declared model column with its description and check failures."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_movies", "raw_titles")
    declaration = read_declaration(declaration_file)
    run_build(warehouse, declaration)
    run_check(warehouse, declaration)
    return warehouse.read("audit.catalogue").drop("model_description")


def movie_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the movie table after each weekly load, interrupting and restarting the third."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_movies")
    drills.run_interrupted_loads(
        warehouse, read_source(spark, data_dir, "movie_batches")
    )
    return describe_published_loads(warehouse.movies)


def snapshot_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions in each of the seven history tables after two snapshot runs.

    The second run is interrupted and restarted.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_movies", "raw_titles")
    staging_before = Staging.of(warehouse)

    def build_and_snapshot() -> None:
        build_models(warehouse, staging_before)
        take_snapshots(warehouse, staging_before, BEFORE_BATCHES)

    def load_and_compact() -> None:
        load_batches(warehouse, read_source(spark, data_dir, "movie_batches"))
        warehouse.compact_sources()

    # ``staging_before`` is pinned to one movie table version, so the load can run concurrently.
    run_concurrently(spark, build_and_snapshot, load_and_compact)
    staging_after = Staging.of(warehouse)
    build_models(warehouse, staging_after)
    drills.run_interrupted_snapshots(warehouse, staging_after, AFTER_BATCHES)
    return union_all(
        warehouse.read(f"history.{name}").agg(
            lit(name).alias("history"),
            expr("count(*) AS versions"),
            expr("count_if(valid_to IS NULL) AS open_versions"),
            count_if(col("valid_from") == AFTER_BATCHES).alias("opened_by_run_2"),
        )
        for name in SNAPSHOTS
    )
