"""Now-playing listing loads: the hourly upsert and the quarantine of invalid polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, year

from filmloom import schemas
from filmloom.frames import measured
from filmloom.functions.changes import concat_flags
from filmloom.functions.dates import readable_date, utc_date
from filmloom.loads import precedence
from filmloom.loads.report import LoadReport, log_load_report
from filmloom.operators.copies import deduplicate_by_key
from filmloom.session import run_concurrently
from filmloom.sources.polls import HOME_REGION, latest_polls
from filmloom.storage.scratch import materialize
from filmloom.storage.table import Table
from filmloom.storage.warehouse import Warehouse


def get_listed_movies(polls: DataFrame, region: str = HOME_REGION) -> DataFrame:
    """Return each movie's latest poll in ``region`` among those taken in its release year.

    ``records`` holds the number of matching polls for the movie.
    """
    parsed_polls = polls.withColumn("release_date", readable_date("release_date"))
    is_release_year = year("release_date") == year(utc_date("polled_at"))
    matching_polls = parsed_polls.filter(
        (col("region_code") == region) & is_release_year
    )
    return latest_polls(matching_polls, *precedence.LISTED_VALUES, records=count("*"))


def load_now_playing(
    warehouse: Warehouse, polls: DataFrame, region: str = HOME_REGION
) -> LoadReport:
    """Upsert each movie from ``get_listed_movies`` unless the table has a newer observation.

    Values are stored as received. The listing has no genres, so existing genres are preserved.
    """
    warehouse.movies.create()
    (listed_movies, metrics), extracted_count = run_concurrently(
        warehouse.spark,
        lambda: measured(
            materialize, get_listed_movies(polls, region), kept=F.sum("records")
        ),
        polls.count,
    )
    if metrics["rows"]:
        draft = warehouse.movies.draft()
        observations = precedence.as_observations(
            listed_movies, precedence.stored_states(draft, listed_movies)
        )
        precedence.write_states(draft, precedence.newest_states(observations))
        draft.publish()
    return log_load_report(
        "listing",
        extracted=extracted_count,
        transformed=metrics["kept"],
        loaded=metrics["rows"],
    )


def record_validation_errors() -> Column:
    """Return a record's comma-separated validation errors, or an empty string if it is valid."""
    has_date = expr("coalesce(release_date, '') != ''")
    return concat_flags(
        {
            "no_id": col("id").isNull(),
            "no_title": col("title").isNull(),
            "no_date": ~has_date,
            "bad_date": has_date & readable_date("release_date").isNull(),
            "no_language": col("original_language").isNull(),
        }
    )


def quarantine_polls(warehouse: Warehouse, polls: DataFrame) -> Table:
    """Put each poll, whole, in ``raw.accepted_polls`` or else in ``audit.quarantined_polls``.

    Returns the quarantine, whose rows carry their ``reasons``. Both tables are keyed by poll, so
    a retry adds nothing.
    """
    accepted = warehouse.table(
        "raw.accepted_polls", schemas.LISTING_POLL, ["poll_id"]
    ).draft()
    quarantine = warehouse.table("audit.quarantined_polls", key=["poll_id"]).draft()
    validated_polls = deduplicate_by_key(polls, "poll_id").withColumn(
        "reasons", record_validation_errors()
    )
    accepted.write_apart(validated_polls, col("reasons") != "", quarantine)
    quarantine.publish()
    accepted.publish()
    return quarantine.table
