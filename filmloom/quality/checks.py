"""Declarative not-null and uniqueness checks on named tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, explode, expr, lit

from filmloom import schemas
from filmloom.frames import create_local_df, union_all
from filmloom.models.by_load import StagingByLoad
from filmloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

NOT_NULL, UNIQUE = "not_null", "unique"


class Check(NamedTuple):
    """A ``not_null`` or ``unique`` constraint on a table column."""

    table_name: str
    column_name: str
    check_name: str


MODEL_CHECKS = (
    Check("top_10_most_popular_movies", "movie_id", NOT_NULL),
    Check("top_10_most_popular_movies", "movie_id", UNIQUE),
    Check("most_popular_genres", "genre_name", NOT_NULL),
    Check("avg_popularity_by_language", "original_language", NOT_NULL),
)

_CHECKED_SOURCE_COLUMNS = {
    "raw_movies": ("movie_id", "title", "release_date", "original_language"),
    "raw_titles": ("tconst", "primary_title", "genres"),
    "movie_batches": ("movie_id", "title"),
    "listing_polls": ("poll_id", "id"),
}
SOURCE_CHECKS = tuple(
    Check(table, column, rule)
    for table, columns in _CHECKED_SOURCE_COLUMNS.items()
    for column in columns
    for rule in (NOT_NULL, UNIQUE)
)

_RESULT_SCHEMA = schemas.struct(
    **dict.fromkeys(Check._fields, schemas.STRING),
    failures=schemas.LONG,
    failing_rows=schemas.LONG,
    passed=schemas.BOOLEAN,
)
_TARGET_SCHEMA = schemas.struct(target=schemas.INT)
_LOAD_SCHEMA = schemas.struct(load_date=schemas.DATE)


@dataclass(frozen=True)
class CheckReport:
    """Check results, with one ``run_checks`` output row per check."""

    results: Sequence[Row]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return all(result.passed for result in self.results)

    def failures(self, table_name: str | None = None) -> int:
        """Return the total failure count, optionally restricted to one table."""
        matching_results = (
            row for row in self.results if table_name in (None, row.table_name)
        )
        return sum(row.failures or 0 for row in matching_results)


def run_checks(
    read_table: Callable[[str], DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run the checks and return one row each, with ``failures``, ``failing_rows`` and ``passed``.

    ``not_null`` counts one failure per null, and ``unique`` one per duplicated non-null value. Each
    table is scanned once, and all checks share one aggregation.
    """
    if unknown := {check.check_name for check in checks} - {NOT_NULL, UNIQUE}:
        raise ValueError(f"Unknown checks: {sorted(unknown)}")
    targets = list(
        dict.fromkeys((check.table_name, check.column_name) for check in checks)
    )
    stack_args: dict[str, list[str]] = {}
    for target_id, (table, column) in enumerate(targets):
        # Only uniqueness checks need the actual values, so avoid shuffling them otherwise.
        needs_values = Check(table, column, UNIQUE) in checks
        value_expr = (
            f"string(`{column}`)" if needs_values else f"nvl2(`{column}`, '', NULL)"
        )
        stack_args.setdefault(table, []).append(f"{target_id}, {value_expr}")
    values = union_all(
        read_table(table).selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (target, value)"
        )
        for table, args in stack_args.items()
    )
    # Add a placeholder row per target so that empty tables are still reported.
    placeholders = create_local_df(
        values.sparkSession, [[n] for n in range(len(targets))], _TARGET_SCHEMA
    )
    counts = union_all([values.groupBy("target", "value").count(), placeholders])
    violations = counts.groupBy("target").agg(
        expr("coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_rows"),
        expr("count_if(value IS NOT NULL AND count > 1) AS repeated_values"),
        expr("sum(if(value IS NOT NULL AND count > 1, count, 0)) AS repeated_rows"),
    )
    checks_by_target = lit(
        [[list(c) for c in checks if c[:2] == target] for target in targets]
    )
    return violations.withColumn(
        "rule", explode(checks_by_target[col("target")])
    ).selectExpr(
        *[f"rule[{index}] AS {name}" for index, name in enumerate(Check._fields)],
        f"if(check_name = '{UNIQUE}', repeated_values, null_rows) AS failures",
        f"if(check_name = '{UNIQUE}', repeated_rows, null_rows) AS failing_rows",
        "failures = 0 AS passed",
    )


def check_tables(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    build: int | None = None,
) -> CheckReport:
    """Run all checks, log the results and write them to ``audit.checks``, tagged with ``build``.

    A check on a missing table or column fails, with ``failures`` set to null.
    """
    columns = {(table, name) for table, df in tables.items() for name in df.columns}
    runnable = [check for check in checks if check[:2] in columns]
    unrunnable_results = [
        (*check, None, None, False) for check in checks if check not in runnable
    ]
    result_dfs = [create_local_df(warehouse.spark, unrunnable_results, _RESULT_SCHEMA)]
    if runnable:
        result_dfs.append(run_checks(tables.get, runnable))
    draft = warehouse.table("audit.checks").draft()
    stored_df, _ = draft.replace(union_all(result_dfs))
    report = CheckReport(stored_df.collect())
    draft.publish(build=build, passed=report.passed)
    for result in report.results:
        log.log(
            logging.INFO if result.passed else logging.WARNING,
            "Check %s",
            result.asDict(),
        )
    return report


def run_checks_by_load(staging: StagingByLoad) -> DataFrame:
    """Report model check violations after each load, and whether snapshots would be allowed.

    Only two of the four checks can fail, since IDs and split genre names are never null.
    """
    totals = staging.totals("original_language").selectExpr(
        "load_date",
        "row_count AS staging_rows",
        "if(original_language IS NULL, unweighted_count, 0) AS null_language_movies",
    )
    top_id_counts = staging.top_rows().groupBy("load_date", "movie_id").count()
    duplicates = top_id_counts.filter("count > 1").selectExpr(
        "load_date", "1L AS repeated_top_ids"
    )
    loads = create_local_df(
        totals.sparkSession, [[day] for day in staging.load_dates], _LOAD_SCHEMA
    )
    metrics = union_all([loads, totals, duplicates])
    counts = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics.columns[1:]
    ]
    is_allowed = expr("null_language_movies = 0 AND repeated_top_ids = 0")
    return (
        metrics.groupBy("load_date")
        .agg(*counts)
        .withColumn("snapshot_allowed", is_allowed)
    )
