"""Auditing, repair and change log generation for the movie history."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, expr, struct, when

from filmloom import schemas
from filmloom.frames import Transform
from filmloom.functions.changes import changed_field_names
from filmloom.history.snapshots import MOVIE_VALUE_COLUMNS
from filmloom.operators.ranking import latest_per_key, one_per_key
from filmloom.operators.sequences import change_points, with_lag_and_lead
from filmloom.storage.table import Table

VERSION_KEY = ["movie_id", "valid_from"]

_deduplicate_versions = partial(one_per_key, key=VERSION_KEY)


def find_history_issues(history: DataFrame) -> DataFrame:
    """Return one row per version and integrity issue caused by concurrent or interrupted runs."""

    def deduplicate_with_count(df: DataFrame) -> DataFrame:
        return latest_per_key(df, VERSION_KEY, ["valid_to"], copies=count("*"))

    checks = {
        "repeated": "copies > 1",
        "empty_interval": "valid_to <= valid_from",
        "open_not_last": "valid_to IS NULL AND next_time IS NOT NULL",
        "overlap": "valid_to > next_time",
        "gap": "valid_to < next_time",
        "no_change": f"previous = struct({', '.join(MOVIE_VALUE_COLUMNS)})",
    }
    issues = array(
        *[when(expr(condition), issue) for issue, condition in checks.items()]
    )
    windowed = with_lag_and_lead(
        history, *VERSION_KEY, MOVIE_VALUE_COLUMNS, deduplicate_with_count
    )
    exploded = windowed.select("movie_id", "valid_from", explode(issues).alias("issue"))
    return exploded.filter("issue IS NOT NULL")


def build_contiguous_versions(
    df: DataFrame,
    deduplicate: Transform = _deduplicate_versions,
    census: DataFrame | None = None,
) -> DataFrame:
    """Build one contiguous version per change. ``deduplicate`` keeps one row per version key."""
    changes = change_points(df, *VERSION_KEY, MOVIE_VALUE_COLUMNS, deduplicate, census)
    return changes.withColumnRenamed("next_time", "valid_to").select(
        *schemas.MOVIE_VERSION.names
    )


def repair_history(table: Table) -> None:
    """Atomically rewrite a movie history table as contiguous versions, merging unchanged ones."""
    transaction = table.draft()
    transaction.replace(build_contiguous_versions(transaction.read().drop("valid_to")))
    transaction.publish()


def build_change_log(history: DataFrame) -> DataFrame:
    """Return the changed columns and deltas for each version that differs from its predecessor."""
    windowed = with_lag_and_lead(
        history.drop("valid_to"),
        *VERSION_KEY,
        MOVIE_VALUE_COLUMNS,
        _deduplicate_versions,
    )
    changed_columns = changed_field_names(
        col("previous"), struct(*MOVIE_VALUE_COLUMNS), MOVIE_VALUE_COLUMNS
    )
    changes = windowed.filter(col("previous") != struct(*MOVIE_VALUE_COLUMNS))
    return changes.withColumn("changed_columns", changed_columns).selectExpr(
        "movie_id",
        "valid_from AS changed_at",
        "changed_columns",
        "datediff(release_date, previous.release_date) AS release_shift_days",
        "bigint(vote_count) - previous.vote_count AS vote_count_change",
        "popularity - previous.popularity AS popularity_change",
    )
