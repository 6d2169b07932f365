"""Loader for weekly batches of already cleaned movie records."""

from collections.abc import Callable
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from filmloom import schemas
from filmloom.frames import create_local_df, alias_columns, union_all
from filmloom.functions.changes import changed_field_names
from filmloom.loads import marks
from filmloom.loads.report import LoadReport, log_load_report
from filmloom.operators.merge import merge_action, with_stored
from filmloom.operators.ranking import latest_per_key
from filmloom.session import run_concurrently
from filmloom.storage.scratch import materialize
from filmloom.storage.table import Draft, Table, require_schema
from filmloom.storage.warehouse import Warehouse

MOVIE_VALUE_COLUMNS = schemas.MOVIE.names[1:]

_LOAD_SCHEMA = schemas.struct(
    version=schemas.INT, load_date=schemas.DATE, load_no=schemas.INT
)


def load_winners(batches: DataFrame, **totals: Column) -> DataFrame:
    """Return the latest row per movie and load, dropping rows with a null key."""
    keyed_rows = batches.filter("movie_id IS NOT NULL")
    return latest_per_key(keyed_rows, ["movie_id", "load_date"], ["seq"], **totals)


def load_batches(warehouse: Warehouse, batches: DataFrame) -> LoadReport:
    """Upsert all batches into the movie table in one commit, keeping the latest row per movie.

    Raises ``SchemaMismatch`` if the batches have unexpected columns or types. Rows with a null key
    are quarantined in ``audit.keyless_movies``.
    """
    require_schema(batches.schema, schemas.MOVIE_BATCH)
    warehouse.movies.create()
    draft = warehouse.movies.draft()
    latest_rows = latest_per_key(
        batches.filter("movie_id IS NOT NULL"),
        ["movie_id"],
        ["load_date", "seq"],
        records=count("*"),
        newest=F.max("release_date"),
    )
    (_, metrics), null_key_count = run_concurrently(
        warehouse.spark,
        lambda: draft.write(
            _to_stored_schema(latest_rows),
            records=F.sum("records"),
            newest=F.max("newest"),
        ),
        lambda: _quarantine_null_keys(warehouse, batches),
    )
    if metrics["rows"]:
        draft.publish(**marks.advanced(draft.base, metrics["newest"]))
    record_count = metrics["records"] or 0
    return log_load_report(
        "batches",
        extracted=record_count + null_key_count,
        transformed=record_count,
        loaded=metrics["rows"],
    )


def load_weekly_batches(
    warehouse: Warehouse,
    batches: DataFrame,
    before_publish: Callable[[Draft], None] | None = None,
) -> list[date]:
    """Publish one table version per pending load and return the published load dates.

    The load date is committed with its rows, so a restart resumes after the last completed load.
    ``before_publish`` is called after a load's data is written and may raise to abort the publish.
    """
    require_schema(batches.schema, schemas.MOVIE_BATCH)
    table = warehouse.movies
    table.create()
    if watermark := marks.stored_date(table.head(), "load_date"):
        batches = batches.filter(col("load_date") > watermark)
    latest_rows, pending_loads, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(load_winners(batches), filed_by="load_date"),
        lambda: batches.groupBy("load_date").agg(F.max("release_date")).collect(),
        lambda: _quarantine_null_keys(warehouse, batches),
    )
    published_dates = []
    for load_date, max_release_date in sorted(pending_loads):
        if draft := table.draft_step("load_date", load_date):
            draft.write(
                _to_stored_schema(latest_rows.filter(col("load_date") == load_date))
            )
            if before_publish:
                before_publish(draft)
            draft.publish(**marks.advanced(draft.base, max_release_date))
            published_dates.append(load_date)
    return published_dates


def describe_published_loads(table: Table) -> DataFrame:
    """Return movie table statistics as of each load published by ``load_weekly_batches``."""
    versions, loads = table.versions(), []
    for previous, current in pairwise(versions):
        if current.marks.get("load_date") != previous.marks.get("load_date"):
            loads.append(
                (
                    current.number,
                    marks.stored_date(current, "load_date"),
                    len(loads) + 1,
                )
            )
    totals = (
        table.read_versions(versions)
        .groupBy("versions", "last_load_date")
        .agg(
            expr("count(*) AS movies"),
            expr("sum(vote_count) AS votes"),
            expr("sum(popularity) AS popularity"),
            expr("count(popularity) AS measured"),
        )
    )
    # Each version is both the "after" snapshot of its load and the "before" snapshot of the next.
    snapshot_totals = totals.selectExpr("*", "explode(versions) AS number").selectExpr(
        "*", "stack(2, number, true, number + 1, false) AS (version, is_after)"
    )
    load_versions = create_local_df(table.spark, loads, _LOAD_SCHEMA)
    # The union keeps a row for loads that left the table empty.
    load_totals = union_all(
        [load_versions, snapshot_totals.join(load_versions, "version")]
    )

    def sum_metric(column: str, condition: str = "is_after") -> Column:
        return expr(f"sum(if({condition}, coalesce({column}, 0), 0))")

    inserted = sum_metric("movies") - sum_metric("movies", "NOT is_after")
    return load_totals.groupBy("load_date", "load_no").agg(
        sum_metric("movies").alias("movie_count"),
        inserted.alias("inserted"),
        (
            sum_metric("movies", "is_after AND last_load_date = load_date") - inserted
        ).alias("updated"),
        sum_metric("votes").alias("total_votes"),
        try_divide(sum_metric("popularity"), sum_metric("measured")).alias(
            "avg_popularity"
        ),
    )


def build_change_feed(
    target: DataFrame, batches: DataFrame, *columns: str
) -> DataFrame:
    """Return ``old`` and ``new`` structs of ``columns`` for each movie in each load.

    ``target`` is the table before any batch is applied, and ``old`` is null for inserts. Batches
    are deduplicated first, so the window processes only one row per movie and load.
    """
    state = struct(*columns)
    movie_window = Window.partitionBy("movie_id").orderBy("load_date")
    state_columns = alias_columns(new=state, old=lag(state).over(movie_window))
    projected = batches.select("movie_id", "load_date", "seq", *columns)
    latest_rows = load_winners(projected, batch_rows=count("*"))
    changes = latest_rows.select("load_date", "movie_id", "batch_rows", *state_columns)
    joined = with_stored(changes, target, ["movie_id"], columns)
    return joined.withColumn("old", coalesce("old", "stored")).drop("stored")


def classify_merge_changes(target: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the merge action and changed columns for each movie in each load."""
    old, new = col("old"), col("new")
    changed_columns = when(old.isNull(), "").otherwise(
        changed_field_names(old, new, MOVIE_VALUE_COLUMNS)
    )
    return build_change_feed(target, batches, *MOVIE_VALUE_COLUMNS).select(
        "load_date",
        "movie_id",
        merge_action(old, new).alias("action"),
        changed_columns.alias("changed_columns"),
        "batch_rows",
        old["popularity"].alias("old_popularity"),
        new["popularity"].alias("new_popularity"),
    )


def _to_stored_schema(batch: DataFrame) -> DataFrame:
    null_lineage = {
        field.name: lit(None).cast(field.dataType) for field in schemas.MOVIE_LINEAGE
    }
    return batch.withColumns(null_lineage | {"last_load_date": col("load_date")})


def _quarantine_null_keys(warehouse: Warehouse, batches: DataFrame) -> int:
    null_key_rows = batches.filter("movie_id IS NULL")
    if null_key_rows.isEmpty():
        return 0
    _, metrics = warehouse.table(
        "audit.keyless_movies", key=["load_date", "seq"]
    ).upsert(null_key_rows)
    return metrics["rows"]
