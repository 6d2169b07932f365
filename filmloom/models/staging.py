"""Staging model: movies joined to titles on an exact title match.

The two sources share no ID, so the join is on text and is many-to-many: a movie appears once per
matching title and is weighted accordingly in the models. A title that is common on both sides
makes the join quadratic, so the models read totals instead of the joined rows. Each side is
pre-aggregated by title, and matching pairs are counted without being materialized.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    posexplode,
)

from filmloom import schemas
from filmloom.frames import alias_columns
from filmloom.functions.genres import genre_pieces
from filmloom.models.totals import roll_up_totals, aggregate_movie_totals
from filmloom.operators.joins import spread_join
from filmloom.operators.ranking import top_k
from filmloom.storage.warehouse import Warehouse

STAGING_VIEW = "staging_movies"
TOP_N = 10


def popularity_order() -> list[Column]:
    """Return the sort order for all top-N lists: popularity descending, then movie ID ascending."""
    return [desc_nulls_last("popularity"), asc("movie_id")]


def select_tracked_columns(movies: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols``, then the tracked movie columns as named in staging and history."""
    renamed = movies.withColumnRenamed("title", "movie_title")
    return renamed.select(*leading_cols, *schemas.TRACKED_MOVIE.names)


@dataclass(frozen=True)
class Staging:
    """The join of a movie table and a title table, and the aggregations derived from it."""

    movies: DataFrame
    titles: DataFrame

    # Additional grouping columns for all aggregations.
    per: ClassVar[tuple[str, ...]] = ()

    @staticmethod
    def of(warehouse: Warehouse) -> "Staging":
        """Create staging from a snapshot of the warehouse tables, unaffected by later loads."""
        return Staging(warehouse.movies.read(), warehouse.titles.read())

    def pairs(self, *title_columns: str, how: str = "inner") -> DataFrame:
        """Join each movie to the ``tconst`` and ``title_columns`` of every matching title."""
        titles = self.titles.selectExpr(
            "primary_title AS title", "tconst", *title_columns
        )
        return spread_join(
            self.movies,
            titles,
            ["title"],
            how,
            left_id=["movie_id"],
            right_id=["tconst"],
        )

    def rows(self) -> DataFrame:
        """Return the staging rows. An unmatched movie appears once, with null genres."""
        pairs = self.pairs("primary_title", "genres", how="left")
        return select_tracked_columns(pairs, "primary_title", "genres")

    def register_view(self) -> DataFrame:
        """Register the staging rows as the temporary view ``staging_movies`` and return them."""
        df = self.rows()
        df.createOrReplaceTempView(STAGING_VIEW)
        return df

    def genre_rows(self) -> DataFrame:
        """Explode matched movie-title pairs into one row per genre, with a 1-based ``genre_no``."""
        exploded_genres = posexplode(genre_pieces("genres")).alias("position", "genre")
        return (
            self.pairs("genres")
            .select("*", exploded_genres)
            .selectExpr(
                "movie_id",
                "tconst",
                "position + 1 AS genre_no",
                "genre",
                "popularity",
                "vote_count",
            )
        )

    def title_matches(self, *by: str, **aggs: Column) -> DataFrame:
        """Count ``matches`` and compute any extra ``aggs``, grouped by ``title`` and ``by``."""
        return (
            self._named_titles()
            .groupBy("title", *by)
            .agg(*alias_columns(matches=count("*"), **aggs))
        )

    def title_genres(self, genres: Column) -> DataFrame:
        """Explode the ``genres`` array and return the distinct (``title``, ``genre``) pairs."""
        return (
            self._named_titles()
            .select("title", explode(genres).alias("genre"))
            .distinct()
        )

    def totals(self, *by: str) -> DataFrame:
        """Return staging totals grouped by movie columns and/or the title's ``genres``."""
        if "genres" in by:
            titles = self.title_matches("genres")
        else:
            # Only duplicate titles change a movie's weight, and there are few of them.
            titles = self.title_matches().filter("matches > 1")
        movies = aggregate_movie_totals(
            self.movies, "title", *[name for name in by if name != "genres"]
        )
        return roll_up_totals(
            movies.join(titles, "title", "left"), *by, weight="coalesce(matches, 1)"
        )

    def leaders(self, limit: int = TOP_N) -> DataFrame:
        """Return the most popular movies, one row each, with their rank in ``place``."""
        movies = self.movies.select("movie_id", "title", "release_date", "popularity")
        return top_k(movies, popularity_order(), limit)

    def of_leaders(self, limit: int = TOP_N) -> "Staging":
        """Restrict staging to the top movies, using their titles to filter the title table scan."""
        top_movies = self.leaders(limit).toArrow()
        titles = self.titles.filter(
            col("primary_title").isin(top_movies["title"].unique().tolist())
        )
        return Staging(
            self.movies.sparkSession.createDataFrame(top_movies).coalesce(1), titles
        )

    def top_rows(self, limit: int = TOP_N) -> DataFrame:
        """Return the most popular staging rows. A movie is ranked once per matching title."""
        top = self.of_leaders(limit)
        weighted = top.movies.join(broadcast(top.title_matches()), "title", "left")
        copy_index = expr(f"explode(sequence(1, least(coalesce(matches, 1), {limit})))")
        return top_k(
            weighted.withColumn("copy", copy_index), popularity_order(), limit, self.per
        )

    def _named_titles(self) -> DataFrame:
        return self.titles.withColumnRenamed("primary_title", "title").filter(
            "title IS NOT NULL"
        )
