"""Check that streaming output is independent of micro-batch boundaries and restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from filmloom import schemas
from filmloom.loads.batches import load_batches
from filmloom.sources.archive import read_source
from filmloom.sources.polls import land_polls
from filmloom.storage import table as table_module
from filmloom.storage.scratch import get_shared_folder
from filmloom.streaming.queries import POLL_STREAMS
from tests.support import assert_same_rows, create_df, to_sorted_tuples, parse_utc


@pytest.fixture
def feed(spark, tmp_path):
    """Land polls given as (poll ID, movie ID, day of December, popularity) and run a job on them."""

    def land_and_drain(job, *polls):
        rows = [
            dict(poll_id=poll_id, id=movie_id, title="Harbor", popularity=popularity)
            | dict.fromkeys(["polled_at", "landed_at"], parse_utc(f"2024-12-{day:02}"))
            for poll_id, movie_id, day, popularity in polls
        ]
        land_polls(
            create_df(spark, schemas.LISTING_POLL, rows), str(tmp_path / "polls")
        )
        job.drain(str(tmp_path / "polls"))
        return job.result()

    return land_and_drain


def test_counts_file_arriving_weeks_late(warehouse, feed):
    job = POLL_STREAMS["poll_health"](warehouse)
    feed(job, (1, 7, 1, 1.0), (2, 7, 20, 1.0))
    assert to_sorted_tuples(feed(job, (3, 7, 1, 1.0)), "row_count") == [(1,), (2,)]


def test_history_writes_only_changed_versions(warehouse, feed):
    job = POLL_STREAMS["movie_history"](warehouse)
    feed(
        job,
        *(
            (10 * movie_id + day, movie_id, day, float(day))
            for movie_id in range(200)
            for day in (2, 6)
        ),
    )
    previous_head = job.table.head()
    assert (
        feed(job, (9000, 7, 8, 1.0), (9001, 8, 4, 6.0), (9002, 9, 7, 6.0)).count()
        == 401
    )
    head = job.table.head()
    assert head.parts == previous_head.parts
    assert [(part.rows, part.is_deletion) for part in head.changes] == [
        (4, False),
        (1, True),
    ]


def test_late_polls_for_finalized_days_add_and_retract_alerts(warehouse, feed):
    job = POLL_STREAMS["popularity_spikes"](warehouse)
    baseline = [
        (10 * movie_id + day, movie_id, day, 1.0)
        for movie_id in (7, 8)
        for day in (1, 2, 3)
    ]
    assert to_sorted_tuples(
        feed(job, *baseline, (1, 8, 4, 4.0), (2, 9, 30, 1.0)), "movie_id"
    ) == [(8,)]
    assert to_sorted_tuples(
        feed(job, (3, 7, 4, 9.0), (4, 8, 3, 2.5)), "movie_id", "peak"
    ) == [(7, 9.0)]


def test_rows_parts_and_scratch_dirs_stay_bounded(spark, warehouse, feed, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PARTS", 3)
    job = POLL_STREAMS["daily_top"](warehouse)
    scratch_root = Path(get_shared_folder(spark), "filmloom")
    initial_dirs = set(scratch_root.glob("*"))
    for n in range(6):
        on_time_polls = [
            (100 * n + movie_id, movie_id, 20, n + 1.0) for movie_id in range(30)
        ]
        feed(job, *on_time_polls, (-n - 1, n, 1, 1.0))
    parts = warehouse.table("live.daily_standings").head().parts
    assert len(parts) <= 3 and sum(part.rows for part in parts) == 30 + 6
    assert set(scratch_root.glob("*")) == initial_dirs


def test_poll_lanes_deduplicates_across_batches(
    spark, warehouse, awkward_archive, tmp_path
):
    polls_df = read_source(spark, awkward_archive, "listing_polls")
    job = POLL_STREAMS["poll_lanes"](warehouse)
    for batch_df in (
        polls_df.filter("poll_id < 600"),
        polls_df.limit(0),
        polls_df.filter("poll_id > 300"),
    ):
        land_polls(batch_df, str(tmp_path / "polls"))
        job.drain(str(tmp_path / "polls"))
    assert_same_rows(job.result().drop("lane"), polls_df.distinct())


def test_stream_fails_when_table_is_ahead_of_checkpoint(warehouse, feed):
    job = POLL_STREAMS["latest_movies"](warehouse)
    job.draft_for(job.table, 5).publish()
    with pytest.raises(StreamingQueryException, match="ahead of the checkpoint"):
        feed(job, (1, 7, 1, 5.0))


def test_late_poll_splits_existing_version(warehouse, feed):
    job = POLL_STREAMS["movie_history"](warehouse)
    assert feed(job, (1, 7, 1, 5.0), (2, 7, 3, 5.0)).count() == 1
    days = [parse_utc(f"2024-12-0{day}") for day in (1, 2, 3)]
    actual = to_sorted_tuples(
        feed(job, (3, 7, 2, 9.0)), "valid_from", "valid_to", "popularity"
    )
    assert actual == [(*days[:2], 5.0), (*days[1:], 9.0), (days[2], None, 5.0)]


def test_genre_sums_retract_large_values_exactly_and_reflect_title_updates(
    spark, warehouse, feed
):
    job = POLL_STREAMS["genre_popularity"](warehouse)
    warehouse.titles.upsert(
        create_df(spark, schemas.TITLE, [("a", "movie", "Harbor", 2024, "War")])
    )
    feed(job, (1, 7, 1, 1e20), (2, 8, 1, 0.25))
    assert to_sorted_tuples(feed(job, (3, 7, 2, 0.75))) == [("War", 2, 0.5)]
    warehouse.titles.upsert(
        create_df(spark, schemas.TITLE, [("a", "movie", "Harbor", 2024, "Drama")])
    )
    assert to_sorted_tuples(feed(job, (4, 9, 2, 2.0))) == [("Drama", 3, 1.0)]


def test_alert_is_emitted_after_day_is_finalized(warehouse, feed):
    job = POLL_STREAMS["popularity_spikes"](warehouse)
    assert feed(
        job, (1, 7, 1, 1.0), (2, 7, 2, 1.0), (3, 7, 3, 1.0), (4, 7, 4, 5.0)
    ).isEmpty()
    expected = [(7, 6.0, 1.0, 3)]
    columns = ("movie_id", "peak", "baseline", "baseline_days")
    assert (
        to_sorted_tuples(feed(job, (5, 7, 4, 6.0), (6, 8, 9, 1.0)), *columns)
        == expected
    )
    assert to_sorted_tuples(feed(job, (7, 8, 20, 1.0)), *columns) == expected
