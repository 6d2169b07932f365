"""The latest observation of each movie, updated incrementally from the poll stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom import schemas
from filmloom.functions.dates import readable_date
from filmloom.loads.precedence import LISTED_VALUES
from filmloom.sources.polls import POLL_ORDER, latest_polls
from filmloom.storage.table import Table
from filmloom.streaming.job import StreamJob

LATEST_MOVIE = schemas.combine(
    schemas.pick(schemas.MOVIE, "movie_id"),
    schemas.pick(schemas.LISTING_POLL, "poll_id", "polled_at"),
    schemas.struct(first_polled_at=schemas.TIMESTAMP),
    schemas.pick(schemas.MOVIE, *LISTED_VALUES),
)


class LatestMovies(StreamJob):
    """Upserts ``live.latest_movies`` by event time, so a late poll never replaces a newer one.

    The newest poll of each movie is streaming state, so a micro-batch never reads the table.
    """

    name = "latest_movies"
    reads = ("id", *POLL_ORDER, *LISTED_VALUES)
    output_mode = "update"

    @property
    def table(self) -> Table:
        """The table of latest observations, keyed by ``movie_id``."""
        return self.warehouse.table("live.latest_movies", LATEST_MOVIE, ["movie_id"])

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        latest_df = latest_polls(
            raw_df, *LISTED_VALUES, first_polled_at=F.min("polled_at")
        )
        return latest_df.withColumn("release_date", readable_date("release_date"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if draft := self.draft_for(self.table, batch_id):
            draft.write(batch_df)
            draft.publish()
        else:
            # Force evaluation: Spark only saves the state of a micro-batch that has been computed.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read()
