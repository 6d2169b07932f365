"""SCD Type 2 movie history by event time, updated incrementally from the poll stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from filmloom import schemas
from filmloom.frames import union_all
from filmloom.functions.dates import readable_date, utc_date
from filmloom.history.faults import VERSION_KEY, build_contiguous_versions
from filmloom.loads.precedence import LISTED_VALUES
from filmloom.models.staging import select_tracked_columns
from filmloom.operators.joins import spread_join
from filmloom.operators.ranking import latest_per_key
from filmloom.operators.versions import END_MICROS
from filmloom.sources.polls import POLL_ORDER, filter_movie_polls
from filmloom.storage.scratch import materialize
from filmloom.storage.table import Draft, Table
from filmloom.streaming.job import StreamJob

_latest_per_movie_timestamp = partial(
    latest_per_key, key=["movie_id", "valid_from"], order=["poll_id"]
)


class MovieHistory(StreamJob):
    """Rebuilds each movie's versions in ``live.movie_history`` from its earliest new poll onwards.

    A late poll can split a version, and the remainder then starts at a poll that previously changed
    nothing. All observations are therefore retained in ``live.movie_observations``. Both tables are
    read back only as far as the micro-batch's earliest poll, and only changed versions are written.
    """

    name = "movie_history"
    reads = ("id", *POLL_ORDER, *LISTED_VALUES)

    @property
    def table(self) -> Table:
        """The SCD Type 2 table of movie versions."""
        return self.warehouse.table(
            f"live.{self.name}", schemas.MOVIE_VERSION, VERSION_KEY, END_MICROS
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        polls_df = filter_movie_polls(raw_df).withColumn(
            "release_date", readable_date("release_date")
        )
        states_df = select_tracked_columns(polls_df, *POLL_ORDER).withColumn(
            "poll_date", utc_date("polled_at")
        )
        return states_df.withColumnRenamed("polled_at", "valid_from")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.warehouse.table("live.movie_observations", grows_by="poll_date")
        observations_draft = self.draft_for(table, batch_id)
        if observations_draft is None:
            return
        incoming_df, metrics = observations_draft.write(
            batch_df, earliest=F.min(unix_micros("valid_from"))
        )
        if metrics["rows"]:
            history_draft = self.table.draft()
            if history_draft.parts:
                _update_history(
                    history_draft,
                    observations_draft.read(low=metrics["low"]),
                    incoming_df,
                    metrics["earliest"],
                )
            else:
                history_draft.write(
                    build_contiguous_versions(incoming_df, _latest_per_movie_timestamp)
                )
            history_draft.publish()
        # Commit observations last: if the job fails first, the retry rebuilds the same versions.
        observations_draft.publish()

    def result(self) -> DataFrame:
        return self.table.read()


def _update_history(
    history_draft: Draft,
    observations_df: DataFrame,
    incoming_df: DataFrame,
    earliest_micros: int,
) -> None:
    starts_df = materialize(
        incoming_df.groupBy("movie_id").agg(F.min("valid_from").alias("since"))
    )
    # This form allows predicate pushdown, so Parquet can skip older closed versions within a file.
    recent_df = history_draft.read().filter(
        f"valid_to IS NULL OR valid_to >= timestamp_micros({earliest_micros})"
    )
    joined_df = spread_join(recent_df, starts_df, ["movie_id"], left_id=["valid_from"])
    affected_df = materialize(joined_df.filter("valid_to IS NULL OR valid_to >= since"))
    # The version valid just before a movie's earliest new poll represents all earlier observations.
    seeds_df = affected_df.filter("valid_from < since")
    replay_df = spread_join(
        observations_df, starts_df, ["movie_id"], left_id=["poll_id"]
    )
    states_df = union_all([seeds_df, replay_df.filter("valid_from >= since")])
    tracked_df = states_df.select(*schemas.TRACKED_MOVIE.names, "valid_from", "poll_id")
    history_draft.revise(
        affected_df,
        build_contiguous_versions(
            tracked_df, _latest_per_movie_timestamp, census=observations_df
        ),
    )
