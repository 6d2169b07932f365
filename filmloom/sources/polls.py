"""Hourly polls of the now-playing listing: one row per movie and observation.

Polls can be redelivered as exact duplicates with the same ``poll_id``, and can arrive days late.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc, when

from filmloom import schemas
from filmloom.frames import create_local_df
from filmloom.functions.dates import (
    MICROS_PER_HOUR,
    RELEASE_WINDOW_DAYS,
    micros_between,
    readable_date,
)
from filmloom.operators.ranking import latest_per_key
from filmloom.storage.files import Folder

# The region whose releases are loaded.
HOME_REGION = "US"
POLL_ORDER = ["polled_at", "poll_id"]

_ZONED_POLL_SCHEMA = schemas.combine(
    schemas.LISTING_POLL,
    schemas.struct(release_day=schemas.DATE, release_period=schemas.DATE),
)


def distinct_polls(polls: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``poll_id`` and the given columns, deduplicating redelivered polls."""
    return polls.select("poll_id", *columns).distinct()


def filter_movie_polls(polls: DataFrame) -> DataFrame:
    """Keep polls with a non-null ``id``, and rename that column to ``movie_id``."""
    return polls.filter("id IS NOT NULL").withColumnRenamed("id", "movie_id")


def filter_polls_with_popularity(polls: DataFrame) -> DataFrame:
    """Keep polls with a movie ID and a positive popularity."""
    return filter_movie_polls(polls).filter("popularity > 0")


def latest_polls(polls: DataFrame, *columns: str, **aggregates: Column) -> DataFrame:
    """Return ``columns`` from each movie's latest poll, plus ``aggregates`` over all its polls."""
    projected = filter_movie_polls(polls).select("movie_id", *POLL_ORDER, *columns)
    return latest_per_key(projected, ["movie_id"], POLL_ORDER, **aggregates)


def landed_within(hours: int) -> Column:
    """Return a predicate for polls that landed at most ``hours`` after their event time."""
    return micros_between("polled_at", "landed_at") <= hours * MICROS_PER_HOUR


def land_polls(polls: DataFrame, location: str) -> None:
    """Append archived polls to a landing folder."""
    polls.write.mode("append").parquet(location)


def read_polls(spark: SparkSession, *locations: str) -> DataFrame:
    """Read all polls from the given landing folders or files."""
    return spark.read.schema(schemas.LISTING_POLL).parquet(
        *locations, recursiveFileLookup=True
    )


def stream_polls(spark: SparkSession, location: str) -> DataFrame:
    """Stream polls from a landing folder as new files arrive."""
    return spark.readStream.schema(schemas.LISTING_POLL).parquet(
        location, recursiveFileLookup=True
    )


class ReleaseZone:
    """A landing zone for polls, partitioned by movie release date.

    Recent dates use daily partitions. Older, sparser dates use yearly partitions to avoid
    thousands of small files. Unparseable dates go to the null partition. The first writer persists
    the cutoff date in the zone, and all later writers and readers use it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.location

    def land(self, polls: DataFrame, daily_from: date) -> None:
        """Append polls. Rebalancing gives small partitions one file and splits skewed ones."""
        if not self.folder.exists("_layout"):
            self.folder.create_once("_layout", "daily_from", daily_from.isoformat())
        day = col("release_day")
        period = when(day >= self._daily_from(), day).otherwise(trunc(day, "year"))
        parsed = polls.withColumn("release_day", readable_date("release_date"))
        rebalanced = parsed.withColumn("release_period", period).hint(
            "rebalance", "release_period"
        )
        rebalanced.write.mode("append").partitionBy("release_period").parquet(
            self.location
        )

    def read_window(
        self, today: date, days: int = RELEASE_WINDOW_DAYS, region: str = HOME_REGION
    ) -> DataFrame:
        """Read a region's polls with ``release_day`` from ``today - days`` to ``today``, inclusive.

        Only the partitions covering those dates are listed and read.
        """
        dates = [today - timedelta(days=n) for n in range(days + 1)]
        daily_from = self._daily_from()
        periods = {day if day >= daily_from else date(day.year, 1, 1) for day in dates}
        partition_names = [f"release_period={period}" for period in sorted(periods)]
        paths = [
            f"{self.location}/{name}"
            for name in partition_names
            if self.folder.exists(name)
        ]
        if not paths:
            return create_local_df(self.spark, [], _ZONED_POLL_SCHEMA)
        reader = self.spark.read.schema(_ZONED_POLL_SCHEMA).option(
            "basePath", self.location
        )
        in_window = col("release_day").between(dates[-1], today)
        return reader.parquet(*paths).filter(in_window & (col("region_code") == region))

    def _daily_from(self) -> date:
        if not self.folder.exists("_layout"):
            raise FileNotFoundError(f"No polls have been landed at {self.location}")
        return date.fromisoformat(self.folder.read_text("_layout/daily_from"))
