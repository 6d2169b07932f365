"""Exactly-once ingestion of the poll stream, with late polls routed to a separate table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from filmloom import schemas
from filmloom.frames import union_all
from filmloom.operators.copies import deduplicate_by_key
from filmloom.sources.polls import landed_within
from filmloom.storage.table import Table
from filmloom.streaming.job import StreamJob

ON_TIME_HOURS = 24
ROUTES = ("on_time", "late")


class PollRouter(StreamJob):
    """Appends each full poll record exactly once to ``live.on_time_polls`` or ``live.late_polls``.

    Polls are deduplicated against the target tables. Unlike expiring state, this catches duplicates
    however far apart they arrive and never drops a late poll as one. It also makes micro-batch
    replays idempotent. Only parts whose poll ID range overlaps the micro-batch's are read.
    """

    name = "poll_lanes"

    def lane(self, route: str) -> Table:
        """Return the target table for a route."""
        return self.warehouse.table(
            f"live.{route}_polls", schemas.LISTING_POLL, grows_by="poll_id"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time_draft, late_draft = drafts = [
            self.lane(route).draft() for route in ROUTES
        ]
        existing_df = None
        if on_time_draft.parts or late_draft.parts:
            min_id, max_id = batch_df.agg(F.min("poll_id"), F.max("poll_id")).first()
            if min_id is None:
                return
            existing_df = union_all(draft.read(min_id, max_id) for draft in drafts)
        new_df = deduplicate_by_key(batch_df, "poll_id", existing_df)
        on_time_draft.write_apart(new_df, ~landed_within(ON_TIME_HOURS), late_draft)
        for draft in drafts:
            if len(draft.parts) > len(draft.base.parts):
                draft.publish()

    def result(self) -> DataFrame:
        return union_all(
            self.lane(route).read().withColumn("lane", lit(route)) for route in ROUTES
        )
