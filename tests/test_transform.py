"""Integration tests for models, data quality checks and snapshots across multiple runs."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from filmloom.frames import collect_distinct_dates
from filmloom.history.as_of import (
    AsOfTimestamps,
    get_catalogue_as_of,
    compute_language_trend,
)
from filmloom.history.faults import find_history_issues, repair_history
from filmloom.history.snapshots import (
    SNAPSHOTS,
    backfill_snapshots,
    get_history_table,
    get_snapshot_time,
    take_snapshots,
)
from filmloom.loads.batches import load_batches
from filmloom.models import incremental
from filmloom.models.by_load import StagingByLoad
from filmloom.models.staging import Staging
from filmloom.models.tables import MODELS, build_models, read_model
from filmloom.plans.queries import declared_model_catalogue
from filmloom.plans.refresh import run_refresh
from filmloom.quality.checks import Check, run_checks
from filmloom.sources.archive import read_source, read_sources, create_scratch_warehouse
from filmloom.sources.genre_names import read_genre_names
from tests.landed import make_film_line, land_dump, land_pages, make_page, record
from tests.support import assert_same_rows, sort_rows, run_sql_spec, to_sorted_tuples

SNAPSHOT_TIMES = [get_snapshot_time(date(2024, 12, day)) for day in (8, 15, 22, 29)]
LOADED_TABLES = ("raw_movies", "raw_titles", "movie_batches")


@pytest.fixture
def refresh(spark, warehouse, tmp_path):
    dumps_dir = land_dump(
        tmp_path / "dumps", "2024-12-04", 1, make_film_line("a", genres="Drama,War")
    )

    def run(run_at, *pages):
        pages_dir = land_pages(tmp_path / "pages", *pages)
        return run_refresh(
            warehouse, pages_dir, dumps_dir, read_genre_names(spark), run_at
        ).transform

    return run


def test_refresh_adds_history_versions_only_for_changed_rows(spark, warehouse, refresh):
    first_run = refresh(
        SNAPSHOT_TIMES[0],
        make_page(1, 1, 1, record(1), record(2, "Unmatched", popularity=0)),
    )
    assert first_run.checks.passed and len(first_run.checks.results) == 4
    assert first_run.versions_added == first_run.row_counts
    assert (
        spark.table("staging_movies").count()
        == first_run.row_counts["staging_movies"]
        == 2
    )
    assert set(refresh(SNAPSHOT_TIMES[0]).versions_added.values()) == {0}
    assert set(refresh(SNAPSHOT_TIMES[1]).versions_added.values()) == {0}

    versions_added = refresh(
        SNAPSHOT_TIMES[2], make_page(2, 1, 1, record(1, vote_count=41))
    ).versions_added
    assert {model: count for model, count in versions_added.items() if count} == {
        "staging_movies": 1,
        "avg_vote_count_by_genre": 2,
    }
    assert to_sorted_tuples(
        warehouse.read("history.movies"), "movie_id", "valid_from", "valid_to"
    ) == [
        (1, SNAPSHOT_TIMES[0], SNAPSHOT_TIMES[2]),
        (1, SNAPSHOT_TIMES[2], None),
        (2, SNAPSHOT_TIMES[0], None),
    ]


def test_failed_check_skips_snapshots(warehouse, refresh):
    result = refresh(
        SNAPSHOT_TIMES[0], make_page(1, 1, 1, record(1, original_language=None))
    )
    assert (
        not result.checks.passed
        and result.checks.failures("avg_popularity_by_language") == 1
    )
    layers = [name.split(".")[0] for name in warehouse.names()]
    assert (layers.count("models"), layers.count("history")) == (6, 0)


def test_failed_load_aborts_refresh(warehouse, refresh, tmp_path):
    land_pages(tmp_path / "pages")
    # Simulate a truncated JSON file in the landing directory.
    (tmp_path / "pages" / "cut.json").write_text('{"run_id": 1, "page')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        refresh(SNAPSHOT_TIMES[0])
    assert not any(name.startswith("models.") for name in warehouse.names())


def test_weekly_snapshots_match_single_pass_backfill(spark, awkward_archive):
    warehouse = create_scratch_warehouse(
        spark, awkward_archive, "raw_movies", "raw_titles"
    )
    batches_df = read_source(spark, awkward_archive, "movie_batches")
    closed_part_paths = set()
    for load_date in collect_distinct_dates(batches_df, "load_date"):
        load_batches(warehouse, batches_df.filter(col("load_date") == load_date))
        build_models(warehouse, Staging.of(warehouse))
        take_snapshots(warehouse, Staging.of(warehouse), get_snapshot_time(load_date))
        part_paths = {
            part.location
            for part in get_history_table(warehouse, "movies").head().parts
        }
        assert closed_part_paths <= part_paths
        closed_part_paths = {
            path for path in part_paths if path.endswith("apart=false")
        }
    assert closed_part_paths
    for name in SNAPSHOTS:
        spec_name = "movie_history_backfill" if name == "movies" else f"snapshot_{name}"
        assert_same_rows(
            warehouse.read(f"history.{name}"), run_sql_spec(awkward_archive, spec_name)
        )


@pytest.mark.parametrize("name", ["movies_by_release_year", "top_10"])
def test_backfill_resumes_from_existing_history(
    spark, warehouse, awkward_archive, name
):
    movies_df, titles_df, batches_df = read_sources(
        spark, awkward_archive, *LOADED_TABLES
    )
    for input_df in (
        batches_df.filter("load_date < '2024-12-20'"),
        batches_df,
        batches_df,
    ):
        table = backfill_snapshots(
            warehouse, name, StagingByLoad.replay(movies_df, titles_df, input_df)
        )
    assert table.head().number == 2
    assert_same_rows(table.read(), run_sql_spec(awkward_archive, f"snapshot_{name}"))


def test_rollup_is_incremental_and_idempotent(spark, warehouse, awkward_archive):
    movies_df, titles_df, batches_df = read_sources(
        spark, awkward_archive, *LOADED_TABLES
    )
    is_before_cutoff = col("load_date") < date(2024, 12, 20)
    for input_df in (
        batches_df.filter(is_before_cutoff),
        batches_df.filter(~is_before_cutoff),
        batches_df,
    ):
        table = incremental.roll_up_loads(warehouse, movies_df, titles_df, input_df)
    expected = run_sql_spec(awkward_archive, "genre_rollup_incremental")
    assert_same_rows(incremental.genre_popularity_by_load(table), expected)


def test_read_model_sorts_descending_with_nulls_first(
    spark, warehouse, awkward_archive
):
    build_models(
        warehouse, Staging(*read_sources(spark, awkward_archive, *LOADED_TABLES[:2]))
    )
    for name, model in MODELS.items():
        assert_same_rows(
            read_model(warehouse, name), run_sql_spec(awkward_archive, name)
        )
        if model.shown_by:
            sort_keys = [
                row[model.shown_by] for row in read_model(warehouse, name).collect()
            ]
            assert sort_keys == sorted(
                sort_keys, key=lambda value: (value is None, value), reverse=True
            )


def test_repair_history_fixes_all_issues_and_is_idempotent(spark, awkward_archive):
    table = get_history_table(
        create_scratch_warehouse(spark, awkward_archive, "movie_versions"), "movies"
    )
    assert find_history_issues(table.read()).select("issue").distinct().count() == 6
    repair_history(table)
    repaired_df = table.read()
    assert find_history_issues(repaired_df).isEmpty()
    repair_history(table)
    assert_same_rows(table.read(), repaired_df)


def test_language_trend_matches_individual_as_of_queries(spark, awkward_archive):
    history_df = read_source(spark, awkward_archive, "movie_versions")
    timestamps = [
        get_snapshot_time(date(2024, 6, 2)) + timedelta(days=day) for day in range(130)
    ]
    trend_df = compute_language_trend(history_df, AsOfTimestamps(timestamps))
    for as_of in (timestamps[0], timestamps[61], timestamps[62], timestamps[129]):
        expected_df = (
            get_catalogue_as_of(history_df, as_of).groupBy("original_language").count()
        )
        actual_df = trend_df.filter(col("moment_date") == as_of.date())
        assert to_sorted_tuples(
            actual_df, "original_language", "movie_count"
        ) == to_sorted_tuples(expected_df)


def test_model_catalogue_reports_check_failures_and_schema_drift(spark, archive):
    expected = [("top_10_most_popular_movies", "title", None, None, "missing")]
    for model in ["staging_movies", *MODELS]:
        columns = run_sql_spec(archive, model).to_pydict()
        key_column = "movie_id" if "movie_id" in columns else next(iter(columns))
        for column, values in columns.items():
            value_counts = Counter(values)
            null_count = value_counts.pop(None, 0)
            duplicate_count = (
                sum(count > 1 for count in value_counts.values())
                if column == key_column
                else None
            )
            check_result = (
                null_count,
                duplicate_count,
                "failed" if null_count or duplicate_count else "passed",
            )
            is_undeclared = (model, column) == (
                "top_10_most_popular_movies",
                "movie_title",
            )
            expected.append(
                (
                    model,
                    column,
                    *((None, None, "undeclared") if is_undeclared else check_result),
                )
            )
    actual_df = declared_model_catalogue(spark, archive)
    assert to_sorted_tuples(actual_df.drop("description")) == sort_rows(expected)
    assert to_sorted_tuples(actual_df.filter("description IS NULL"), "status") == [
        ("undeclared",)
    ]


def test_run_checks_rejects_unknown_check_type(spark):
    with pytest.raises(ValueError, match="positive"):
        run_checks(lambda _: spark.range(1), [Check("t", "id", "positive")])
