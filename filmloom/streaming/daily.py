"""Shared helpers for streaming jobs that maintain one value per movie and day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from filmloom.frames import Transform
from filmloom.storage.table import Draft


def add_daily_values(
    draft: Draft, incoming_df: DataFrame, latest_date: date, reduce_fn: Transform
) -> None:
    """Add rows to a table that grows by ``poll_date``. ``reduce_fn`` returns one per movie and day.

    Most rows belong to the latest date and are reduced with that date's existing rows. The few late
    rows are appended to avoid rewriting earlier dates, so readers must apply ``reduce_fn`` again.
    """
    existing_df = draft.take_out(latest_date, latest_date)
    draft.write_apart(
        reduce_fn(existing_df.unionByName(incoming_df)),
        col("poll_date") == latest_date,
        draft,
    )
