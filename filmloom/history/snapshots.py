"""The seven snapshots, which keep every state of the movies and models under ``history``.

The time of a run is published together with its versions. So a repeated or overlapping run adds
nothing, and a killed run leaves each history either finished or untouched. Closed versions are
kept in files of their own, which no later run reads or writes.
"""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, struct

from filmloom import schemas
from filmloom.frames import collect_distinct_dates, union_all
from filmloom.functions.dates import midnight
from filmloom.models.by_load import StagingByLoad, build_movie_states
from filmloom.models.staging import STAGING_VIEW, Staging, select_tracked_columns
from filmloom.models.tables import MODELS, Model, read_stored_model
from filmloom.operators.versions import (
    END_MICROS,
    MAX_MICROS,
    TrackingSpec,
    close_outdated_versions,
    build_versions_from_runs,
    open_versions,
    filter_unversioned,
)
from filmloom.session import run_concurrently
from filmloom.storage.scratch import materialize
from filmloom.storage.table import Draft, Part, PublishConflict, Table
from filmloom.storage.warehouse import Warehouse

# Snapshots are taken this long after the midnight, in UTC, of a load's date.
SNAPSHOT_DELAY = timedelta(minutes=30)

MOVIE_VALUE_COLUMNS = tuple(schemas.TRACKED_MOVIE.names[1:])

_LAST_RUN_KEY = "run_at"


@dataclass(frozen=True)
class Snapshot:
    """The history of one model."""

    model: str
    tracking: TrackingSpec


SNAPSHOTS = {
    "movies": Snapshot(
        STAGING_VIEW, TrackingSpec("movie_id", exact=MOVIE_VALUE_COLUMNS)
    ),
    "popularity_by_language": Snapshot(
        "avg_popularity_by_language",
        TrackingSpec(
            "original_language", exact=("movie_count",), means=("avg_popularity",)
        ),
    ),
    "vote_count_by_genre": Snapshot(
        "avg_vote_count_by_genre", TrackingSpec("genre", means=("avg_vote_count",))
    ),
    "popular_genres": Snapshot(
        "most_popular_genres",
        TrackingSpec("genre_name", exact=("movie_count",), means=("avg_popularity",)),
    ),
    "movies_by_genre": Snapshot(
        "movies_by_genre", TrackingSpec("genre", exact=("movie_count",))
    ),
    "movies_by_release_year": Snapshot(
        "movies_by_release_year",
        TrackingSpec(
            "release_year", exact=("total_movies",), means=("avg_popularity",)
        ),
    ),
    "top_10": Snapshot(
        "top_10_most_popular_movies", TrackingSpec("movie_id", exact=("popularity",))
    ),
}


def get_snapshot_time(load_date: date) -> datetime:
    """When the snapshots after a load are taken."""
    return datetime.combine(load_date, time(), UTC) + SNAPSHOT_DELAY


def get_history_table(warehouse: Warehouse, name: str) -> Table:
    """The table of one snapshot's versions."""
    return warehouse.table(f"history.{name}", grows_by=END_MICROS)


def take_snapshot(
    warehouse: Warehouse,
    name: str,
    current: DataFrame,
    run_at: datetime,
    before_publish: Callable[[Draft], None] | None = None,
    close_vanished: bool = False,
    resting: Collection[Part] = (),
) -> int:
    """Close and open versions so that the history agrees with ``current``, one row per key.

    A key gets a new version unless an open one still agrees with it, so faults are not made worse.
    Returns the number of versions opened, which is 0 if another writer finished this run first.
    ``before_publish`` is called once the data is written, and may raise to hold it back.

    With ``close_vanished``, the open versions of absent keys are closed too. The history then gains
    the column ``removed``, which is true for just those versions.

    The parts ``resting`` are neither read nor rewritten. They must hold no key of ``current``, and
    no version that is to be closed.
    """
    table = get_history_table(warehouse, name)
    run_at = run_at.astimezone(UTC)
    draft = table.draft_step(_LAST_RUN_KEY, run_at)
    if draft is None:
        return 0
    if draft.schema is None:
        draft.schema = open_versions(current, run_at).schema
    if close_vanished and "removed" not in draft.schema.names:
        draft.schema = schemas.combine(
            draft.schema, schemas.struct(removed=schemas.BOOLEAN)
        )
    if draft.parts:
        tracking = SNAPSHOTS[name].tracking
        spared = [part for part in draft.parts if part in resting]
        draft.parts = [part for part in draft.parts if part not in spared]
        judged = close_outdated_versions(
            _extract_open_parts(draft), current, tracking, run_at, close_vanished
        )
        draft.write_apart(judged, col("valid_to").isNull(), draft)
        current = filter_unversioned(current, draft.read(low=MAX_MICROS), tracking)
        draft.parts = [*spared, *draft.parts]
    _, found = draft.write(
        open_versions(current, run_at).withColumn("removed", lit(False))
    )
    if before_publish:
        before_publish(draft)
    try:
        draft.publish()
    except PublishConflict:
        if table.draft_step(_LAST_RUN_KEY, run_at):
            raise
        return 0
    return found["rows"]


def take_snapshots(
    warehouse: Warehouse,
    staging: Staging,
    run_at: datetime,
    names: Iterable[str] = SNAPSHOTS,
    before_publish: Callable[[Draft], None] | None = None,
    close_vanished: bool = False,
) -> dict[str, int]:
    """Snapshot the movies of ``staging`` and the stored models. Returns the versions opened."""

    def take(name: str) -> tuple[str, int]:
        model = SNAPSHOTS[name].model
        if model == STAGING_VIEW:
            # Staging only repeats a movie's columns, so one row per movie needs no join.
            current = select_tracked_columns(staging.movies)
        else:
            # A movie can hold several places of the top list, with equal rows.
            current = read_stored_model(warehouse, model).distinct()
        return name, take_snapshot(
            warehouse, name, current, run_at, before_publish, close_vanished
        )

    return dict(
        run_concurrently(warehouse.spark, *[partial(take, name) for name in names])
    )


def backfill_snapshots(
    warehouse: Warehouse, name: str, staging: StagingByLoad
) -> Table:
    """Take a model's snapshots for all loads after its last run, in one pass and one publish."""
    snapshot = SNAPSHOTS[name]
    table = get_history_table(warehouse, name)
    draft = table.draft_step(
        _LAST_RUN_KEY, get_snapshot_time(max(staging.load_dates, default=date.min))
    )
    if draft is None:
        return table
    states = MODELS[snapshot.model].rows(staging)
    runs = states.withColumn("valid_from", _snapshot_time_column("load_date")).drop(
        "load_date"
    )
    if draft.parts:
        stored = _extract_open_parts(draft)
        last_run = datetime.fromisoformat(draft.base.marks[_LAST_RUN_KEY])
        still_open = stored.filter("valid_to IS NULL").drop("valid_to")
        runs = runs.filter(col("valid_from") > last_run).unionByName(still_open)
        versions = [
            stored.filter("valid_to IS NOT NULL"),
            build_versions_from_runs(runs, snapshot.tracking),
        ]
        draft.write_apart(union_all(versions), col("valid_to").isNull(), draft)
    else:
        draft.replace(build_versions_from_runs(runs, snapshot.tracking))
    draft.publish()
    return table


def snapshot_each_load(warehouse: Warehouse, staging: StagingByLoad) -> None:
    """Take all snapshots that are due after the loads, closing the versions of vanished keys.

    Each model is worked out for all loads in one pass, and those by genre share their totals.
    The histories then advance side by side, each by one published run per load.
    """
    staging = replace(staging, movies=materialize(staging.movies))
    by_genre = materialize(staging.totals("genres"))

    def advance(name: str, model: Model) -> None:
        rows = (
            model.derive(by_genre, *staging.per)
            if model.by == "genres"
            else model.rows(staging)
        )
        rows = materialize(rows.distinct())
        for day in staging.load_dates:
            current = rows.filter(col("load_date") == day).drop("load_date")
            take_snapshot(
                warehouse, name, current, get_snapshot_time(day), close_vanished=True
            )

    models = {
        name: MODELS[it.model] for name, it in SNAPSHOTS.items() if it.model in MODELS
    }
    jobs = [partial(advance, name, model) for name, model in models.items()]
    run_concurrently(
        warehouse.spark, partial(_backfill_movie_snapshots, warehouse, staging), *jobs
    )


def rebuild_movie_history(
    warehouse: Warehouse, stored: DataFrame, batches: DataFrame
) -> Table:
    """Replace the movie history by the one that a snapshot after every load would have left.

    A movie has at most one state per load, which bounds the window.
    """
    load_dates = collect_distinct_dates(batches, "load_date")
    states = build_movie_states(stored, batches, min(load_dates, default=None))
    states = states.withColumnRenamed("title", "movie_title")
    in_order = Window.partitionBy("movie_id").orderBy("from_load")
    values = struct(*MOVIE_VALUE_COLUMNS)
    changes = states.withColumn(
        "repeats", values.eqNullSafe(lag(values).over(in_order))
    )
    validity = {
        "valid_from": _snapshot_time_column("from_load"),
        "valid_to": lead(_snapshot_time_column("from_load")).over(in_order),
    }
    versions = changes.filter("NOT repeats").withColumns(validity)
    last_run = get_snapshot_time(max(load_dates, default=date.min))
    table = get_history_table(warehouse, "movies")
    table.replace(
        versions.select(*schemas.MOVIE_VERSION.names), **{_LAST_RUN_KEY: last_run}
    )
    return table


def _backfill_movie_snapshots(warehouse: Warehouse, staging: StagingByLoad) -> None:
    """Take the movie snapshots that are due. Only the first has to compare the whole catalogue.

    It leaves exactly the stored movies open, and loads never delete one. So each later run compares
    just what its load wrote, and movies that none of them wrote rest in a part of their own.
    """
    table = get_history_table(warehouse, "movies")
    due = [
        day
        for day in staging.load_dates
        if table.draft_step(_LAST_RUN_KEY, get_snapshot_time(day))
    ]
    if not due:
        return
    first, *later = due
    resting = []

    def take(movies: DataFrame, day: date, **options: Any) -> None:
        take_snapshot(
            warehouse,
            "movies",
            select_tracked_columns(movies),
            get_snapshot_time(day),
            **options,
        )

    def set_aside(draft: Draft) -> None:
        if later:
            resting.extend(
                _split_unchanged_versions(
                    draft, staging.movies_written(*later), "movie_id"
                )
            )

    take(
        staging.movies_after(first),
        first,
        before_publish=set_aside,
        close_vanished=True,
    )
    for day in later:
        take(staging.movies_written(day), day, resting=resting)


def _split_unchanged_versions(
    draft: Draft, changing: DataFrame, key: str
) -> list[Part]:
    """File the open versions of keys that are not ``changing`` apart, and return their parts."""
    keys = changing.selectExpr(f"{key} AS _key", "true AS _changes").distinct()
    marked = draft.take_out(MAX_MICROS).join(
        keys, col(key).eqNullSafe(col("_key")), "left"
    )
    known = len(draft.parts)
    draft.write_apart(marked.drop("_key"), col("_changes").isNull(), draft)
    return [
        part for part in draft.parts[known:] if part.location.endswith("apart=true")
    ]


def _extract_open_parts(draft: Draft) -> DataFrame:
    """The parts with open versions. A history taken over from elsewhere is first rid of copies."""
    stored = draft.take_out(MAX_MICROS)
    return stored if _LAST_RUN_KEY in draft.base.marks else stored.distinct()


def _snapshot_time_column(load_date: str) -> Column:
    return midnight(load_date) + lit(SNAPSHOT_DELAY)
