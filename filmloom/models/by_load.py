"""Point-in-time staging data as of each weekly load, computed for all loads in one pass.

Rebuilding the movie table for every load would multiply the work by the number of loads. Instead,
each movie state appears once, with the range of loads for which it was valid. States are aggregated
per load range, and only the small result is exploded to each load in the range.
"""

from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit

from filmloom.frames import collect_distinct_dates, union_all
from filmloom.functions.dates import date_array
from filmloom.loads.batches import load_winners
from filmloom.models.staging import TOP_N, Staging, popularity_order
from filmloom.operators.ranking import top_k
from filmloom.operators.skew import prune_hot_keys

LOAD_RANGE_COLUMNS = ("from_load", "until_load")


def build_movie_states(
    initial_movies: DataFrame, batches: DataFrame, first_load: date | None
) -> DataFrame:
    """Return each post-load movie state, valid from ``from_load`` to ``until_load`` (exclusive).

    ``initial_movies`` is the table before any batches. The current state has a null ``until_load``.
    """
    updates = prune_hot_keys(
        batches.filter("movie_id IS NOT NULL"), "movie_id", load_winners
    )
    # Initial rows are treated as the start of the first load, since their null ``seq`` sorts first.
    initial_states = initial_movies.withColumn(
        "load_date", lit(first_load).cast("date")
    )
    history = union_all([updates, initial_states.filter("load_date IS NOT NULL")])
    movie_window = Window.partitionBy("movie_id").orderBy("load_date", "seq")
    states = history.withColumn("until_load", lead("load_date").over(movie_window))
    return states.filter("NOT load_date <=> until_load").withColumnRenamed(
        "load_date", "from_load"
    )


@dataclass(frozen=True)
class StagingByLoad(Staging):
    """Staging whose aggregates include an additional ``load_date`` column."""

    load_dates: list[date]

    per: ClassVar[tuple[str, ...]] = ("load_date",)

    @classmethod
    def replay(
        cls, initial_movies: DataFrame, titles: DataFrame, batches: DataFrame
    ) -> "StagingByLoad":
        """Build staging as of each load by replaying ``batches`` onto ``initial_movies``."""
        load_dates = collect_distinct_dates(batches, "load_date")
        return cls(
            build_movie_states(initial_movies, batches, min(load_dates, default=None)),
            titles,
            load_dates,
        )

    def totals(self, *group_cols: str) -> DataFrame:
        """Return the staging totals for each load."""
        return self._each_load(super().totals(*group_cols, *LOAD_RANGE_COLUMNS))

    def leaders(self, limit: int = TOP_N) -> DataFrame:
        """Return the most popular movies for each load.

        A load's top movies also rank at the top of their load range, so ranges are pruned first.
        """
        projected = self.movies.select(
            "movie_id", "title", "release_date", "popularity", *LOAD_RANGE_COLUMNS
        )
        candidates = self._each_load(
            top_k(projected, popularity_order(), limit, LOAD_RANGE_COLUMNS)
        )
        return top_k(candidates, popularity_order(), limit, self.per)

    def movies_after(self, load_date: date) -> DataFrame:
        """Return a snapshot of the movie table after the given load."""
        return self.movies.filter(_in_load_range(lit(load_date)))

    def movies_written(self, *load_dates: date) -> DataFrame:
        """Return the states written by the given loads. Initial rows belong to the first load."""
        return self.movies.filter(col("from_load").isin(*load_dates))

    def _each_load(self, df: DataFrame) -> DataFrame:
        dates_in_range = F.filter(date_array(self.load_dates), _in_load_range)
        return df.withColumn("load_date", explode(dates_in_range)).drop(
            *LOAD_RANGE_COLUMNS
        )


def _in_load_range(day: Column) -> Column:
    return (day >= col("from_load")) & coalesce(day < col("until_load"), lit(True))
