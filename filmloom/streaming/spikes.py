"""Alerts for days on which a movie's popularity spikes above its rolling baseline."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, unix_date

from filmloom import schemas
from filmloom.frames import measured
from filmloom.functions.dates import utc_date
from filmloom.loads.marks import stored_date
from filmloom.sources.polls import landed_within, filter_polls_with_popularity
from filmloom.storage.scratch import materialize
from filmloom.storage.table import Draft, Table
from filmloom.streaming.daily import add_daily_values
from filmloom.streaming.job import ALLOWED_DELAY_HOURS, DAY_FINAL_HOURS, StreamJob

BASELINE_DAYS = 7
MIN_BASELINE_DAYS = 3
SPIKE_FACTOR = 3

_KEY = ["movie_id", "poll_date"]
_MOVIE_DAY_SCHEMA = schemas.struct(
    movie_id=schemas.LONG, poll_date=schemas.DATE, peak=schemas.DOUBLE
)
ALERT = schemas.combine(
    _MOVIE_DAY_SCHEMA,
    schemas.struct(baseline=schemas.DOUBLE, baseline_days=schemas.INT),
)

_BASELINE_WINDOW = timedelta(days=BASELINE_DAYS)
_WATERMARK_KEY = "judged_until"


def detect_spikes(peaks_df: DataFrame) -> DataFrame:
    """Return daily peaks that exceed ``SPIKE_FACTOR`` times the movie's trailing average peak."""
    trailing_window = (
        Window.partitionBy("movie_id")
        .orderBy(unix_date("poll_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline_df = peaks_df.select(
        *_MOVIE_DAY_SCHEMA.names,
        avg("peak").over(trailing_window).alias("baseline"),
        count("peak").over(trailing_window).cast("int").alias("baseline_days"),
    )
    return baseline_df.filter(
        f"baseline_days >= {MIN_BASELINE_DAYS} AND peak > {SPIKE_FACTOR} * baseline"
    )


class PopularitySpikes(StreamJob):
    """Writes a day's alerts to ``live.popularity_alerts`` once that day is final.

    The watermark follows the latest arrival time, so each alert is written once as long as files
    arrive at most a day out of order. If a poll arrives for a day that was already evaluated, its
    movie is re-evaluated from ``live.daily_peaks``, and only the resulting alert inserts, updates
    and deletes are written.
    """

    name = "popularity_spikes"
    reads = ("id", "polled_at", "landed_at", "popularity")

    @property
    def alerts(self) -> Table:
        """The table of alerts for all finalized days."""
        return self.warehouse.table(
            "live.popularity_alerts", ALERT, _KEY, grows_by="poll_date"
        )

    @property
    def peaks(self) -> Table:
        """The table of peak popularity per movie and day, with an extra row per late arrival."""
        return self.warehouse.table(
            "live.daily_peaks", _MOVIE_DAY_SCHEMA, grows_by="poll_date"
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        polls_df = filter_polls_with_popularity(raw_df).filter(
            landed_within(ALLOWED_DELAY_HOURS)
        )
        return polls_df.withColumns(
            {"poll_date": utc_date("polled_at"), "peak": col("popularity")}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        peaks_draft = self.draft_for(self.peaks, batch_id)
        if peaks_draft is None:
            return
        incoming_df, metrics = measured(
            materialize,
            _aggregate_daily_peaks(batch_df, F.max("landed_at").alias("landed_at")),
            first=F.min("poll_date"),
            last=F.max("poll_date"),
            final=utc_date(F.max("landed_at") - lit(timedelta(hours=DAY_FINAL_HOURS))),
        )
        if metrics["rows"]:
            add_daily_values(
                peaks_draft,
                incoming_df.drop("landed_at"),
                metrics["last"],
                _aggregate_daily_peaks,
            )
            self._judge_again(peaks_draft, incoming_df, metrics["first"])
            self._judge_days(peaks_draft, metrics["final"])
        peaks_draft.publish()

    def finish(self) -> None:
        """Evaluate the days that are not yet final, once no more polls are expected."""
        peaks_draft = self.peaks.draft()
        if peaks_draft.parts:
            self._judge_days(
                peaks_draft,
                date.fromisoformat(max(part.high for part in peaks_draft.parts)),
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _judge_days(self, peaks_draft: Draft, end_date: date) -> None:
        if alerts_draft := self.alerts.draft_step(_WATERMARK_KEY, end_date):
            watermark = stored_date(alerts_draft.base, _WATERMARK_KEY)
            spikes_df = detect_spikes(
                _aggregate_daily_peaks(
                    peaks_draft.read(
                        watermark and watermark - _BASELINE_WINDOW, end_date
                    )
                )
            )
            alerts_draft.write(
                spikes_df.filter(col("poll_date") > watermark)
                if watermark
                else spikes_df
            )
            alerts_draft.publish()

    def _judge_again(
        self, peaks_draft: Draft, incoming_df: DataFrame, start_date: date
    ) -> None:
        alerts_draft = self.alerts.draft()
        watermark = stored_date(alerts_draft.base, _WATERMARK_KEY)
        if watermark and start_date <= watermark:
            late_movies_df = incoming_df.filter(col("poll_date") <= watermark).select(
                "movie_id"
            )
            peaks_df = peaks_draft.read(start_date - _BASELINE_WINDOW, watermark).join(
                late_movies_df, "movie_id", "left_semi"
            )
            existing_df = alerts_draft.read(start_date, watermark).join(
                late_movies_df, "movie_id", "left_semi"
            )
            alerts_draft.revise(
                existing_df,
                detect_spikes(_aggregate_daily_peaks(peaks_df)).filter(
                    col("poll_date") >= start_date
                ),
            )
            alerts_draft.publish()


def _aggregate_daily_peaks(rows: DataFrame, *more: Column) -> DataFrame:
    return rows.groupBy(*_KEY).agg(F.max("peak").alias("peak"), *more)
