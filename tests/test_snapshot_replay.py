"""Tests for snapshot contents and write volume across multiple loads."""

from datetime import date

from filmloom import schemas
from filmloom.history.snapshots import (
    SNAPSHOTS,
    get_history_table,
    snapshot_each_load,
    get_snapshot_time,
)
from filmloom.models.by_load import StagingByLoad
from filmloom.storage import table as storage
from tests.support import create_df, to_sorted_tuples

SNAPSHOT_DATES = [date(2024, 12, day) for day in (1, 8, 15, 22)]
SNAPSHOT_TIMES = [get_snapshot_time(day) for day in SNAPSHOT_DATES]
VERSION_COLUMNS = ("movie_id", "popularity", "valid_from", "valid_to", "removed")


def movie(movie_id: int, popularity: float = 1.0, **more) -> dict:
    return {"movie_id": movie_id, "title": "Harbour", "popularity": popularity, **more}


def replay(spark, stored_ids, *loads: dict[int, float]) -> StagingByLoad:
    """Build staging by replaying weekly loads, each a mapping of movie ID to popularity."""
    updates = [
        (day, *item)
        for day, load in zip(SNAPSHOT_DATES, loads)
        for item in load.items()
    ]
    batch_rows = [
        movie(*item, load_date=day, seq=seq) for seq, (day, *item) in enumerate(updates)
    ]
    return StagingByLoad.replay(
        create_df(spark, schemas.MOVIE, map(movie, stored_ids)),
        create_df(
            spark,
            schemas.TITLE,
            [{"tconst": "a", "primary_title": "Harbour", "genres": "War"}],
        ),
        create_df(spark, schemas.MOVIE_BATCH, batch_rows),
    )


def test_incremental_runs_write_only_loaded_movies_and_models_reuse_joins(
    spark, warehouse, monkeypatch
):
    totals_calls = []
    original_totals = StagingByLoad.totals

    def totals_spy(staging, *group_columns):
        totals_calls.append(group_columns)
        return original_totals(staging, *group_columns)

    monkeypatch.setattr(StagingByLoad, "totals", totals_spy)
    staging = replay(spark, range(100), {0: 2.0}, {0: 2.0, 1: 3.0}, {1: 1.0, 100: 4.0})
    snapshot_each_load(warehouse, staging)

    table = get_history_table(warehouse, "movies")
    first_version, *later_versions = table.versions()
    new_parts = {part for version in later_versions for part in version.parts} - set(
        first_version.parts
    )
    assert sum(part.rows for part in new_parts) <= 7
    assert sorted(totals_calls) == [
        ("genres",),
        ("original_language",),
        ("release_year",),
    ]
    for version, count in zip(
        [first_version, *later_versions], (100, 100, 101), strict=True
    ):
        current_df = table.read(version).filter("valid_to IS NULL")
        assert to_sorted_tuples(current_df, "movie_id") == [(n,) for n in range(count)]
    assert to_sorted_tuples(table.read(), *VERSION_COLUMNS) == [
        (0, 2.0, SNAPSHOT_TIMES[0], None, False),
        (1, 1.0, SNAPSHOT_TIMES[0], SNAPSHOT_TIMES[1], False),
        (1, 1.0, SNAPSHOT_TIMES[2], None, False),
        (1, 3.0, SNAPSHOT_TIMES[1], SNAPSHOT_TIMES[2], False),
        *[(n, 1.0, SNAPSHOT_TIMES[0], None, False) for n in range(2, 100)],
        (100, 4.0, SNAPSHOT_TIMES[2], None, False),
    ]


def test_resumed_history_gets_full_diff_and_survives_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PARTS", 2)
    loads = [{1: 2.0}, {1: 3.0}, {1: 4.0}, {4: 5.0}]
    snapshot_each_load(warehouse, replay(spark, [1, 2, 3, 4], *loads[:1]))
    for _ in range(2):
        snapshot_each_load(warehouse, replay(spark, [1, 2], *loads))

    assert {get_history_table(warehouse, name).head().number for name in SNAPSHOTS} == {
        4
    }
    assert to_sorted_tuples(warehouse.read("history.movies"), *VERSION_COLUMNS) == [
        (1, 2.0, SNAPSHOT_TIMES[0], SNAPSHOT_TIMES[1], False),
        (1, 3.0, SNAPSHOT_TIMES[1], SNAPSHOT_TIMES[2], False),
        (1, 4.0, SNAPSHOT_TIMES[2], None, False),
        (2, 1.0, SNAPSHOT_TIMES[0], None, False),
        (3, 1.0, SNAPSHOT_TIMES[0], SNAPSHOT_TIMES[1], True),
        (4, 1.0, SNAPSHOT_TIMES[0], SNAPSHOT_TIMES[1], True),
        (4, 5.0, SNAPSHOT_TIMES[3], None, False),
    ]


def test_loads_without_known_movies_still_commit_a_snapshot(spark, warehouse):
    snapshot_each_load(
        warehouse, replay(spark, [1], {None: 2.0}, {None: 2.0}, {2: 3.0})
    )
    table = get_history_table(warehouse, "movies")
    assert table.head().number == 3
    assert to_sorted_tuples(table.read(), *VERSION_COLUMNS) == [
        (1, 1.0, SNAPSHOT_TIMES[0], None, False),
        (2, 3.0, SNAPSHOT_TIMES[2], None, False),
    ]
