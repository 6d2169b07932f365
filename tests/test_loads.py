"""Tests for load side effects: reports, watermarks, quarantined rows, and retries."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from filmloom import schemas
from filmloom.loads.batches import load_batches, load_weekly_batches
from filmloom.loads.listing import load_now_playing, quarantine_polls
from filmloom.loads.report import LoadReport
from filmloom.loads.title_dump import load_title_dumps
from filmloom.sources.archive import read_source
from filmloom.sources.genre_names import read_genre_names
from filmloom.sources.polls import ReleaseZone
from filmloom.sources.title_dumps import land_dump_lines, read_dump_lines
from filmloom.storage.table import SchemaMismatch
from tests.landed import make_film_line, land_dump
from tests.support import assert_same_rows, create_df, to_sorted_tuples, parse_utc


def make_poll_df(spark, poll_id: int, timestamp: str, movie: dict):
    poll = {
        "poll_id": poll_id,
        "polled_at": parse_utc(timestamp),
        "landed_at": parse_utc(timestamp),
        "region_code": "US",
    }
    return create_df(spark, schemas.LISTING_POLL, [poll | movie])


@pytest.fixture
def batches(spark, awkward_archive):
    return read_source(spark, awkward_archive, "movie_batches")


@pytest.fixture
def polls(spark, awkward_archive):
    return read_source(spark, awkward_archive, "listing_polls")


def test_built_in_genres_match_api_genres(spark, sample_archive):
    assert_same_rows(
        read_genre_names(spark), read_source(spark, sample_archive, "genre_names")
    )


def test_dump_lines_round_trip_through_multiple_parts(spark, awkward_archive, tmp_path):
    lines_df = read_source(spark, awkward_archive, "dump_lines")
    land_dump_lines(lines_df, str(tmp_path / "dumps"), lines_per_part=16)
    assert len(list(tmp_path.rglob("*.gz"))) >= 20
    assert_same_rows(read_dump_lines(spark, str(tmp_path / "dumps")), lines_df)


def test_rejects_multiple_files_in_one_part(spark, tmp_path):
    landing_path = land_dump(tmp_path, "2024-12-04", 1, make_film_line("a"))
    [file] = tmp_path.rglob("*.gz")
    file.with_name("again.gz").write_bytes(file.read_bytes())
    with pytest.raises(ValueError, match="share a folder"):
        read_dump_lines(spark, landing_path)


def test_each_dump_is_loaded_once(warehouse, tmp_path):
    lines = [
        make_film_line("a", '"Open'),
        "",
        make_film_line("a", "Second"),
        make_film_line("b", year="1999"),
    ]
    landing_path = land_dump(
        tmp_path, "2024-12-04", 1, *lines, make_film_line("c", "NA"), "too\tshort"
    )
    expected_report = LoadReport(
        "title dump 2024-12-04", extracted=6, transformed=3, loaded=2
    )
    assert load_title_dumps(warehouse, landing_path) == [expected_report]
    malformed = to_sorted_tuples(
        warehouse.read("audit.malformed_lines"), "line_no", "line_text"
    )
    assert malformed == [(3, ""), (7, "too\tshort")]
    assert load_title_dumps(warehouse, landing_path) == []

    land_dump(tmp_path, "2025-01-08", 2, make_film_line("c", "None", "2025.0"))
    land_dump(tmp_path, "2025-02-01", 3, make_film_line("d", year="2024"))
    assert [report.loaded for report in load_title_dumps(warehouse, landing_path)] == [
        1,
        0,
    ]
    stored = to_sorted_tuples(warehouse.titles.read(), "tconst", "primary_title")
    assert stored == [("a", '"Open'), ("c", "None")]
    assert warehouse.titles.head().number == 3


def test_release_window_prunes_partitions(spark, polls, tmp_path):
    zone = ReleaseZone(spark, str(tmp_path / "zone"))
    zone.land(polls, daily_from=date(2024, 12, 1))
    assert spark.read.parquet(zone.location).count() == polls.count()
    files = zone.read_window(date(2024, 12, 15)).inputFiles()
    partitions = {file.split("/")[-2] for file in files}
    assert partitions == {f"release_period=2024-12-{day:02}" for day in range(8, 16)}


def test_release_window_is_independent_of_partition_granularity(spark, polls, tmp_path):
    counts = []
    for daily_from in (date(2024, 12, 10), date(2025, 6, 1)):
        ReleaseZone(spark, str(tmp_path)).land(polls, daily_from)
        counts.append(
            ReleaseZone(spark, str(tmp_path)).read_window(date(2024, 12, 15)).count()
        )
    assert counts[1] == 2 * counts[0] > 0


def test_late_dump_file_loads_without_overwriting_newer_dumps(warehouse, tmp_path):
    landing_path = land_dump(
        tmp_path / "dumps",
        "2024-12-04",
        2,
        make_film_line("a"),
        make_film_line("b"),
        "bad",
    )
    land_dump(tmp_path / "dumps", "2024-12-11", 3, make_film_line("b", "Later"))
    load_title_dumps(warehouse, landing_path)
    land_dump(
        tmp_path / "dumps",
        "2024-12-04",
        1,
        *(make_film_line(key, "Late") for key in "abc"),
    )
    counts = {"extracted": 3, "transformed": 3, "loaded": 2}
    assert load_title_dumps(warehouse, landing_path) == [
        LoadReport("title dump 2024-12-04", **counts)
    ]
    stored = to_sorted_tuples(warehouse.titles.read(), "tconst", "primary_title")
    assert stored == [("a", "Late"), ("b", "Later"), ("c", "Late")]
    assert warehouse.read("audit.malformed_lines").count() == 1


def test_every_poll_is_accepted_or_quarantined_across_retries(warehouse, polls):
    for _ in range(2):
        quarantined_df = quarantine_polls(warehouse, polls).read().drop("reasons")
        assert_same_rows(
            quarantined_df.union(warehouse.read("raw.accepted_polls")), polls.distinct()
        )


def test_listing_load_is_idempotent(warehouse, polls):
    first_report = load_now_playing(warehouse, polls)
    stored = warehouse.movies.read().toArrow()
    assert (first_report.extracted, first_report.loaded) == (
        polls.count(),
        stored.num_rows,
    )
    assert load_now_playing(warehouse, polls) == first_report
    assert_same_rows(warehouse.movies.read(), stored)
    version_number = warehouse.movies.head().number
    assert load_now_playing(warehouse, polls, region="nowhere").loaded == 0
    assert warehouse.movies.head().number == version_number


def test_rejects_batches_with_schema_mismatch(warehouse, batches):
    for mismatched_df in (batches.drop("title"), batches.withColumn("extra", lit(1))):
        with pytest.raises(SchemaMismatch):
            load_batches(warehouse, mismatched_df)
    assert warehouse.names() == []


def test_batch_load_is_idempotent_and_quarantines_null_keys(warehouse, batches):
    report = load_batches(warehouse, batches)
    stored = warehouse.movies.read().toArrow()
    assert (report.extracted, report.loaded) == (batches.count(), stored.num_rows)
    load_batches(warehouse, batches)
    assert_same_rows(warehouse.movies.read(), stored)
    assert_same_rows(
        warehouse.read("audit.keyless_movies"), batches.filter("movie_id IS NULL")
    )


def test_weekly_load_is_incremental(warehouse, batches):
    december_df = batches.filter("load_date < '2025-01-01'")
    assert len(load_weekly_batches(warehouse, december_df)) == 3
    assert load_weekly_batches(warehouse, batches) == [
        date(2025, 1, 5),
        date(2025, 1, 12),
    ]
    assert load_weekly_batches(warehouse, batches) == []
