"""Weekly incremental load from both API feeds: result pages and listing polls."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom import schemas
from filmloom.frames import create_local_df, measured
from filmloom.loads import marks, precedence
from filmloom.loads.intake import IncrementalFileTracker
from filmloom.loads.listing import get_listed_movies
from filmloom.loads.movie_api import NewRuns, latest_movies
from filmloom.loads.report import LoadReport, log_load_report
from filmloom.session import run_concurrently
from filmloom.sources.polls import read_polls
from filmloom.storage.files import list_landed_files
from filmloom.storage.scratch import materialize
from filmloom.storage.warehouse import Warehouse


@dataclass(frozen=True)
class WeeklyLoad:
    """Result of a weekly load: one report per feed and the stored rows of observed ``movies``."""

    reports: Sequence[LoadReport]
    movies: DataFrame


def load_week(
    warehouse: Warehouse, pages_dir: str, polls_dir: str, genre_names: DataFrame
) -> WeeklyLoad:
    """Merge newly landed pages and polls into the movie table in one commit.

    A late-arriving observation never overwrites a newer one; see ``precedence``. Nothing is written
    if there is no new data.
    """
    spark = warehouse.spark
    draft = warehouse.movies.draft()
    feed_dfs = [create_local_df(spark, [], schemas.STORED_MOVIE)]

    def ingest_pages() -> tuple[NewRuns, LoadReport]:
        runs, metrics = NewRuns(warehouse, pages_dir), {}
        if runs.counts.get("transformed"):
            movies, metrics = measured(
                materialize, latest_movies(runs.records, genre_names)
            )
            feed_dfs.append(movies)
        return runs, log_load_report(
            "movie pages", **runs.counts, loaded=metrics.get("rows")
        )

    def ingest_polls() -> tuple[IncrementalFileTracker, LoadReport]:
        file_tracker = IncrementalFileTracker(
            warehouse, "poll", list_landed_files(spark, polls_dir)
        )
        counts = {}
        if file_tracker.files:
            new_polls = read_polls(spark, *file_tracker.files)
            movies, metrics = measured(
                materialize, get_listed_movies(new_polls), kept=F.sum("records")
            )
            feed_dfs.append(movies)
            counts = dict(
                extracted=new_polls.count(),
                transformed=metrics["kept"],
                loaded=metrics["rows"],
            )
        return file_tracker, log_load_report("listing", **counts)

    trackers, reports = zip(
        *run_concurrently(spark, ingest_pages, ingest_polls), strict=True
    )
    movies = precedence.as_observations(*feed_dfs)
    if any(report.loaded for report in reports):
        observations = precedence.as_observations(
            movies, precedence.stored_states(draft, movies)
        )
        movies, _, max_release_date = precedence.write_states(
            draft, precedence.newest_states(observations)
        )
        draft.publish(
            **(marks.advanced(draft.base, max_release_date) if max_release_date else {})
        )
    run_concurrently(spark, *[tracker.confirm for tracker in trackers])
    return WeeklyLoad(reports, movies)
