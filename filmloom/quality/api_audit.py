"""Audits of API data: run completeness, schema drift and genre codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr
from pyspark.sql.types import MapType

from filmloom import schemas
from filmloom.frames import create_local_df, measured, union_all
from filmloom.operators.joins import spread_join
from filmloom.operators.ranking import one_per_key
from filmloom.sources import api_pages
from filmloom.sources.polls import distinct_polls
from filmloom.storage.scratch import checkpoint, materialize

_FIELD_SCHEMA = schemas.struct(field_name=schemas.STRING)


def audit_runs(responses: DataFrame) -> DataFrame:
    """Report page status and record counts per run after extraction, cleaning and deduplication."""
    records = _extract_dated_ids(responses)
    valid_records = records.filter(api_pages.is_loadable())
    counts = valid_records.groupBy("run_id").agg(count_distinct("id").alias("movies"))
    run_stats = api_pages.run_status(records).join(counts, "run_id", "left")
    movie_count_expr = "if(complete, coalesce(movies, 0), 0) AS distinct_movies"
    return run_stats.selectExpr("* EXCEPT (run_at, movies)", movie_count_expr)


def find_lost_movies(responses: DataFrame, stored_movies: DataFrame) -> DataFrame:
    """Find loadable movies that appear only in rejected runs, and flag any with an older stored row.

    The search has a seven-day lookback window, so later runs will not return them. Their release
    dates are the dates to backfill.
    """
    records = _extract_dated_ids(responses)
    status = materialize(api_pages.run_status(records).select("run_id", "complete"))
    movies_by_run = (
        records.filter(api_pages.is_loadable())
        .groupBy("run_id", "id")
        .agg(expr("max(release_day) AS release_day"), expr("max(run_at) AS run_at"))
    )
    with_status = spread_join(
        movies_by_run, status, ["run_id"], left_id=["id"], census=records
    )
    movies = with_status.groupBy(col("id").alias("movie_id")).agg(
        expr("max(release_day) AS release_date"),
        expr("count(*) AS rejected_runs"),
        expr("max(run_at) AS last_run_at"),
        expr("any(complete) AS is_loaded"),
    )
    stored_ids = stored_movies.selectExpr("movie_id", "true AS is_stored")
    unloaded = movies.filter("NOT is_loaded").drop("is_loaded")
    return unloaded.join(stored_ids, "movie_id", "left").fillna({"is_stored": False})


def audit_fields(responses: DataFrame) -> DataFrame:
    """Count the records in which each declared or observed field is populated, null or missing.

    Records are reduced to field names and null flags before any shuffle. A record that is not a
    JSON object counts as missing every field.
    """
    pages = api_pages.parse_responses(
        responses, MapType(schemas.STRING, schemas.STRING)
    )
    null_flags = "transform(results, record -> transform_values(record, (_, value) -> value IS NULL))"
    deduplicated = one_per_key(
        pages.withColumn("results", expr(null_flags)), api_pages.PAGE_KEY
    )
    records = deduplicated.selectExpr("explode(results) AS shape")
    fields = records.selectExpr(
        "posexplode_outer(shape) AS (position, field_name, is_null)"
    )
    observed = fields.selectExpr(
        "field_name", "is_null", "coalesce(position, 0) = 0 AS is_first"
    )
    names = schemas.MOVIE_RECORD.names
    declared = create_local_df(
        responses.sparkSession, [[name] for name in names], _FIELD_SCHEMA
    )
    counts = (
        union_all([observed, declared])
        .groupBy("field_name")
        .agg(
            expr("count_if(NOT is_null) AS with_value"),
            expr("count_if(is_null) AS with_null"),
            expr("count_if(is_first) AS records_begun"),
        )
    )
    counts, metrics = measured(checkpoint, counts, records=F.sum("records_begun"))
    return counts.filter("field_name IS NOT NULL").select(
        "field_name",
        col("field_name").isin(names).alias("declared"),
        "with_value",
        "with_null",
        (metrics["records"] - col("with_value") - col("with_null")).alias("missing"),
    )


def audit_genre_codes(polls: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Report usage of each genre code in the polls or lookup table, and whether it is mapped."""
    poll_genres = distinct_polls(polls, "id", "polled_at", "genre_ids").selectExpr(
        "id",
        "polled_at",
        "explode(CAST(array_distinct(genre_ids) AS array<bigint>)) AS genre_code",
    )
    usage = (
        poll_genres.filter("genre_code IS NOT NULL")
        .groupBy("genre_code")
        .agg(
            count("*").alias("poll_count"),
            count_distinct("id").alias("movie_count"),
            F.min("polled_at").alias("first_seen"),
        )
    )
    return usage.join(genre_names, "genre_code", "full").selectExpr(
        "genre_code",
        "coalesce(genre_name, string(genre_code)) AS genre_name",
        "genre_name IS NOT NULL AS known",
        "coalesce(poll_count, 0) AS poll_count",
        "coalesce(movie_count, 0) AS movie_count",
        "first_seen",
    )


def _extract_dated_ids(responses: DataFrame) -> DataFrame:
    schema = schemas.pick(schemas.MOVIE_RECORD, "id", "release_date")
    return materialize(
        api_pages.page_records(api_pages.parse_responses(responses, schema))
    )
