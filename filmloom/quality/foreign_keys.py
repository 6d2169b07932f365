"""Foreign key definitions and referential integrity checks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from filmloom.frames import union_all


class ForeignKey(NamedTuple):
    """A column that references ``parent_key`` in the ``parent`` table."""

    table_name: str
    column_name: str
    parent: str
    parent_key: str


SOURCE_KEYS = (
    ForeignKey("listing_polls", "id", "raw_movies", "movie_id"),
    ForeignKey("movie_versions", "movie_id", "raw_movies", "movie_id"),
    ForeignKey("match_labels", "movie_id", "raw_movies", "movie_id"),
    ForeignKey("match_labels", "tconst", "raw_titles", "tconst"),
)


def check_foreign_keys(
    read_table: Callable[[str], DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count non-null rows, dangling values and dangling rows for each foreign key.

    Values are aggregated before the join, so a hot key joins as a single row and causes no skew.
    """
    return union_all(_check_foreign_key(read_table, fk) for fk in foreign_keys)


def _check_foreign_key(
    read_table: Callable[[str], DataFrame], fk: ForeignKey
) -> DataFrame:
    child_keys = read_table(fk.table_name).select(col(fk.column_name).alias("value"))
    parent_keys = read_table(fk.parent).selectExpr(
        f"{fk.parent_key} AS value", "true AS found"
    )
    return (
        child_keys.dropna()
        .groupBy("value")
        .count()
        .join(parent_keys, "value", "left")
        .agg(
            lit(fk.table_name).alias("table_name"),
            lit(fk.column_name).alias("column_name"),
            lit(fk.parent).alias("parent"),
            expr("coalesce(sum(count), 0) AS row_count"),
            expr("count_if(found IS NULL) AS dangling_values"),
            expr(
                "coalesce(sum(count) FILTER (WHERE found IS NULL), 0) AS dangling_rows"
            ),
        )
    )
