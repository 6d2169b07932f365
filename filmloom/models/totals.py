"""Additive movie aggregates from which the final counts and averages are computed.

Totals can be weighted and re-aggregated. This lets movies be pre-aggregated before the join to
titles, so a title shared by millions of movies is shuffled as a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, year

_TOTALS = {
    "row_count": "count(*)",
    "popularity_sum": "sum(popularity)",
    "popularity_count": "count(popularity)",
    "votes_sum": "sum(double(vote_count))",
    "votes_count": "count(vote_count)",
}


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add ``release_year``, which is null for movies without a release date."""
    return movies.withColumn("release_year", year("release_date"))


def aggregate_movie_totals(movies: DataFrame, *by: str) -> DataFrame:
    """Aggregate movies into totals per group; ``by`` may include ``release_year``."""
    aggs = [expr(f"{agg_sql} AS {name}") for name, agg_sql in _TOTALS.items()]
    return with_release_year(movies).groupBy(*by).agg(*aggs)


def roll_up_totals(totals: DataFrame, *by: str, weight: str = "1") -> DataFrame:
    """Roll totals up to a coarser grain, multiplying each input row by ``weight``.

    ``unweighted_count`` is the row count before weighting.
    """
    weighted_sums = [expr(f"sum({name} * {weight}) AS {name}") for name in _TOTALS]
    return totals.groupBy(*by).agg(
        *weighted_sums, expr("sum(row_count) AS unweighted_count")
    )


def row_count(name: str = "movie_count") -> Column:
    """Aggregate totals into the count of underlying rows."""
    return expr(f"sum(row_count) AS {name}")


def avg_popularity() -> Column:
    """Aggregate totals into the mean of the non-null popularity values."""
    return expr(
        "try_divide(sum(popularity_sum), sum(popularity_count)) AS avg_popularity"
    )


def avg_vote_count() -> Column:
    """Aggregate totals into the mean of the non-null vote counts."""
    return expr("try_divide(sum(votes_sum), sum(votes_count)) AS avg_vote_count")
