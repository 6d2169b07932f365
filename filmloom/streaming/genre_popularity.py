"""Genre popularity, updated incrementally from the poll stream and the titles table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from filmloom import schemas
from filmloom.models import incremental
from filmloom.operators.merge import with_stored
from filmloom.operators.ranking import latest_per_key
from filmloom.sources.polls import POLL_ORDER, filter_polls_with_popularity
from filmloom.storage.table import Table
from filmloom.streaming.job import StreamJob

_CONTRIBUTION_SCHEMA = schemas.pick(schemas.MOVIE, "title", "popularity")
_COUNTED_MOVIE_SCHEMA = schemas.combine(
    schemas.struct(
        movie_id=schemas.LONG, old=_CONTRIBUTION_SCHEMA, new=_CONTRIBUTION_SCHEMA
    ),
    schemas.pick(schemas.LISTING_POLL, *POLL_ORDER),
)


class GenrePopularity(StreamJob):
    """Updates ``live.genre_sums`` by replacing each changed movie's contribution.

    ``live.counted_movies`` tracks the poll currently counted for each movie and the values it
    superseded. The sums are fully recomputed from it only when the titles table has changed.
    """

    name = "genre_popularity"
    reads = ("id", *POLL_ORDER, "title", "popularity")

    @property
    def table(self) -> Table:
        """The table of running sums per genre."""
        return self.warehouse.table("live.genre_sums", incremental.GENRE_SUMS)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return filter_polls_with_popularity(raw_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.warehouse.table(
            "live.counted_movies", _COUNTED_MOVIE_SCHEMA, ["movie_id"]
        )
        state_draft = self.draft_for(table, batch_id)
        if state_draft is None:
            return
        changes_df, _ = state_draft.write(
            _find_superseding_polls(state_draft.read(), batch_df)
        )
        # Commit the sums first. After a failure in between, the retry commits only the movie state.
        self._update_sums(changes_df, state_draft.read().select("new.*"), batch_id)
        state_draft.publish()

    def result(self) -> DataFrame:
        return incremental.genre_popularity(self.table.read())

    def _update_sums(
        self, changes_df: DataFrame, movies_df: DataFrame, batch_id: int
    ) -> None:
        sums_draft = self.draft_for(self.table, batch_id)
        if sums_draft is None:
            return
        titles_version = self.warehouse.titles.head()
        titles_df = self.warehouse.titles.read(titles_version)
        if sums_draft.marks.get("titles_version") == titles_version.number:
            sums_df = incremental.apply_deltas(
                sums_draft.read(),
                incremental.compute_change_deltas(changes_df, titles_df),
            )
        else:
            sums_df = incremental.genre_sums(movies_df, titles_df)
        sums_draft.replace(sums_df)
        sums_draft.publish(titles_version=titles_version.number)


def _find_superseding_polls(state_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Return each movie's latest poll if newer than its state, with ``old`` and ``new`` values."""
    latest_df = latest_per_key(polls_df, ["movie_id"], POLL_ORDER)
    updates_df = with_stored(
        latest_df, state_df, ["movie_id"], [*POLL_ORDER, "new"]
    ).filter(
        "stored IS NULL OR (polled_at, poll_id) > (stored.polled_at, stored.poll_id)"
    )
    return updates_df.withColumns(
        {"old": col("stored.new"), "new": struct(*_CONTRIBUTION_SCHEMA.names)}
    )
