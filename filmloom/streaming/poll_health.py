"""Hourly health metrics for the poll stream: volume, latency and invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, timestamp_micros

from filmloom import schemas
from filmloom.functions.dates import MICROS_PER_HOUR, micros_between, period_number
from filmloom.loads.listing import record_validation_errors
from filmloom.sources.polls import landed_within
from filmloom.storage.table import Table
from filmloom.streaming.job import StreamJob
from filmloom.streaming.poll_lanes import ON_TIME_HOURS

HOURLY_HEALTH = schemas.struct(
    landed_hour=schemas.TIMESTAMP,
    row_count=schemas.LONG,
    late_rows=schemas.LONG,
    faulty_rows=schemas.LONG,
    max_delay_seconds=schemas.LONG,
)


class PollHealth(StreamJob):
    """Counts rows per arrival hour, including redeliveries, in ``live.poll_health``.

    Each micro-batch is added to the stored totals, so files are counted however late they arrive.
    """

    name = "poll_health"
    reads = (
        "id",
        "title",
        "release_date",
        "original_language",
        "polled_at",
        "landed_at",
    )

    @property
    def table(self) -> Table:
        """The metrics table, with one row per hour in which data arrived."""
        return self.warehouse.table("live.poll_health", HOURLY_HEALTH, ["landed_hour"])

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        landed_hour = timestamp_micros(
            period_number("landed_at", MICROS_PER_HOUR) * MICROS_PER_HOUR
        )
        flags = (
            lit(True),
            ~landed_within(ON_TIME_HOURS),
            record_validation_errors() != "",
        )
        delay_seconds = call_function(
            "div", micros_between("polled_at", "landed_at"), lit(1_000_000)
        )
        metrics_df = raw_df.select(
            landed_hour, *[flag.cast("long") for flag in flags], delay_seconds
        )
        return metrics_df.toDF(*HOURLY_HEALTH.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if draft := self.draft_for(self.table, batch_id):
            hour_col, *count_cols, delay_col = HOURLY_HEALTH.names
            agg_exprs = [
                *(F.sum(name).alias(name) for name in count_cols),
                F.max(delay_col).alias(delay_col),
            ]
            draft.replace(
                draft.read().unionByName(batch_df).groupBy(hour_col).agg(*agg_exprs)
            )
            draft.publish()

    def result(self) -> DataFrame:
        return self.table.read()
