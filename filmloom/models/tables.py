"""Definitions of the six model tables, and functions to build and read them."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import desc_nulls_first, explode

from filmloom.frames import coalesce_if_tiny
from filmloom.functions.genres import genre_pieces
from filmloom.models.declaration import Declaration, DeclaredModel
from filmloom.models.staging import Staging
from filmloom.models.totals import avg_popularity, avg_vote_count, row_count
from filmloom.session import run_concurrently
from filmloom.storage.scratch import materialize
from filmloom.storage.warehouse import Warehouse


def popularity_by_language(totals: DataFrame, *per: str) -> DataFrame:
    """Compute the average popularity and staging row count per original language."""
    return totals.groupBy(*per, "original_language").agg(avg_popularity(), row_count())


def releases_by_year(totals: DataFrame, *per: str) -> DataFrame:
    """Compute the staging row count and average popularity per release year."""
    return totals.groupBy(*per, "release_year").agg(
        row_count("total_movies"), avg_popularity()
    )


def votes_by_genre(totals: DataFrame, *per: str) -> DataFrame:
    """Compute the average vote count per genre."""
    return _group_by_genre(totals, "genre", *per).agg(avg_vote_count())


def popularity_by_genre(totals: DataFrame, *per: str) -> DataFrame:
    """Compute the occurrence count and average popularity per genre."""
    return _group_by_genre(totals, "genre_name", *per).agg(
        row_count(), avg_popularity()
    )


def counts_by_genre(totals: DataFrame, *per: str) -> DataFrame:
    """Count the occurrences of each genre."""
    return _group_by_genre(totals, "genre", *per).agg(row_count())


def top_list(rows: DataFrame, *per: str) -> DataFrame:
    """Select the output columns of the top-N list."""
    return rows.selectExpr(
        *per, "movie_id", "title AS movie_title", "release_date", "popularity"
    )


@dataclass(frozen=True)
class Model:
    """A table that ``derive`` builds from staging totals grouped on ``by``, or top rows if unset.

    Stored tables are unordered. For display, rows are sorted by ``shown_by``, descending.
    """

    derive: Callable[..., DataFrame]
    by: str | None = None
    shown_by: str | None = None

    def rows(self, staging: Staging) -> DataFrame:
        """Return the model's rows without writing them."""
        return self.derive(
            staging.totals(self.by) if self.by else staging.top_rows(), *staging.per
        )


MODELS = {
    "avg_popularity_by_language": Model(
        popularity_by_language, by="original_language", shown_by="avg_popularity"
    ),
    "avg_vote_count_by_genre": Model(votes_by_genre, by="genres"),
    "most_popular_genres": Model(
        popularity_by_genre, by="genres", shown_by="avg_popularity"
    ),
    "movies_by_genre": Model(counts_by_genre, by="genres"),
    "movies_by_release_year": Model(
        releases_by_year, by="release_year", shown_by="release_year"
    ),
    "top_10_most_popular_movies": Model(top_list, shown_by="popularity"),
}


def build_models(
    warehouse: Warehouse,
    staging: Staging,
    names: Iterable[str] = MODELS,
    declaration: Declaration | None = None,
) -> dict[str, int]:
    """Fully refresh the named tables under ``models`` and return their row counts.

    All models derived from totals share one scan of the sources and one join. Declared
    descriptions are stored with the tables.
    """
    models = {name: MODELS[name] for name in names}
    aggregate_names = [name for name, model in models.items() if model.by]
    shared_names = aggregate_names if len(aggregate_names) > 1 else []
    row_counts = dict.fromkeys(models, 0)

    def build(name: str, totals: DataFrame | None = None) -> None:
        df = (
            models[name].rows(staging)
            if totals is None
            else models[name].derive(totals)
        )
        declared = (declaration or {}).get(name, DeclaredModel())
        table = warehouse.table(f"models.{name}")
        row_counts[name] = table.replace(
            declared.described(df), description=declared.description
        )

    def build_from_shared_totals() -> None:
        totals = materialize(
            staging.totals(*sorted({models[name].by for name in shared_names}))
        )
        jobs = [partial(build, name, coalesce_if_tiny(totals)) for name in shared_names]
        run_concurrently(warehouse.spark, *jobs)

    standalone_jobs = [
        partial(build, name) for name in models if name not in shared_names
    ]
    run_concurrently(
        warehouse.spark,
        *standalone_jobs,
        *([build_from_shared_totals] if shared_names else []),
    )
    return row_counts


def read_stored_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the latest build of a model from the warehouse."""
    return coalesce_if_tiny(warehouse.read(f"models.{name}"))


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored model in its display order, if any, breaking ties by the first column."""
    df = read_stored_model(warehouse, name)
    sort_col = MODELS[name].shown_by
    return df.orderBy(desc_nulls_first(sort_col), df.columns[0]) if sort_col else df


def _group_by_genre(totals: DataFrame, genre_col: str, *per: str) -> GroupedData:
    return totals.withColumn(genre_col, explode(genre_pieces("genres"))).groupBy(
        *per, genre_col
    )
