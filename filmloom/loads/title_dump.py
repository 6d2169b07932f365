"""Load landed gzip dump files into the keyed title table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, year

from filmloom import schemas
from filmloom.functions.numbers import number, whole_number
from filmloom.loads.intake import IncrementalFileTracker
from filmloom.loads.report import LoadReport, log_load_report
from filmloom.operators.merge import upsert, with_merge_action, with_stored
from filmloom.operators.ranking import first_per_key, latest_per_key
from filmloom.session import run_concurrently
from filmloom.sources import title_dumps
from filmloom.sources.title_dumps import LINE_KEY
from filmloom.storage.scratch import materialize
from filmloom.storage.warehouse import Warehouse

# The title type for feature films, and the valid range for a title's year.
FILM_TYPE = "movie"
ALL_YEARS = (1, 9999)

_TITLE_LINEAGE = schemas.combine(
    schemas.pick(schemas.TITLE, "tconst"),
    schemas.pick(schemas.DUMP_LINE, "dump_date", *LINE_KEY),
)
_SUPERSEDES_STORED_SQL = """CASE WHEN stored IS NULL THEN true
    WHEN dump_date != stored.dump_date THEN dump_date > stored.dump_date
    ELSE (file_id, line_no) <= (stored.file_id, stored.line_no) END AS wins"""


def extract_film_fields(lines: DataFrame) -> DataFrame:
    """Parse well-formed film lines into string columns."""
    # Most lines in a real dump are not films, so prefilter by substring to avoid splitting them.
    candidates = lines.filter(col("line_text").contains(f"\t{FILM_TYPE}\t"))
    return title_dumps.extract_well_formed_fields(candidates).filter(
        col("title_type") == FILM_TYPE
    )


def clean_film_titles(lines: DataFrame, condition: Column) -> DataFrame:
    """Return each dump's films that have all required fields and match ``condition``.

    Deduplicates by key, keeping the first line in dump order. The ``lines`` column holds the number
    of lines per key before deduplication.
    """
    films = extract_film_fields(lines).filter(_is_complete())
    filtered = films.withColumn("start_year", whole_number("start_year")).filter(
        condition
    )
    projected = filtered.select("dump_date", *schemas.TITLE.names, *LINE_KEY)
    return first_per_key(projected, ["tconst", "dump_date"], LINE_KEY, lines=count("*"))


def count_line_outcomes(lines: DataFrame) -> DataFrame:
    """Count lines per dump and outcome, attributing each dropped line to its first failed rule."""
    start_year = number("start_year")
    drop_reason = (
        when(~col("well_formed"), "malformed")
        .when(~col("title_type").eqNullSafe(FILM_TYPE), "not_movie")
        .when(start_year.isNull(), "no_year")
        .when(start_year != year("dump_date"), "other_year")
        .when(~_is_complete(), "missing_field")
    )
    classified = title_dumps.with_fields(lines).withColumn("rule", drop_reason)
    # Group only valid lines by key, so partial aggregation reduces the rest to per-task counts.
    group_counts = classified.groupBy(
        "dump_date", "rule", expr("if(rule IS NULL, tconst, NULL)")
    ).count()
    outcomes = group_counts.selectExpr(
        "dump_date",
        """explode(if(rule IS NULL, map('loaded', 1, 'duplicate', count - 1), map(rule, count)))
           AS (outcome, lines)""",
    )
    by_outcome = outcomes.filter("lines > 0").groupBy("dump_date", "outcome")
    return by_outcome.agg(F.sum("lines").alias("line_count"))


def scan_dumps(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """One typed row per well-formed line. The others go to ``audit.malformed_lines``."""
    lines = title_dumps.read_dump_lines(warehouse.spark, landing_dir)
    _quarantine_malformed(warehouse, lines)
    return title_dumps.cast_title_fields(title_dumps.extract_well_formed_fields(lines))


def load_title_dumps(warehouse: Warehouse, landing_dir: str) -> list[LoadReport]:
    """Load unprocessed files from all dumps, keeping films whose year matches their dump's year.

    Dumps are cleaned in one pass and then published one at a time, oldest first.
    ``raw.title_origins`` tracks each title's source line. A late-arriving file supersedes later
    lines in the same dump but never lines from a newer dump, so arrival order does not matter.
    """
    spark, table = warehouse.spark, warehouse.titles
    table.create()
    file_tracker = IncrementalFileTracker(
        warehouse, "dump", title_dumps.list_dump_files(spark, landing_dir)
    )
    if not file_tracker.files:
        return []
    lineage = warehouse.table("raw.title_origins", _TITLE_LINEAGE, table.key).draft()
    dump_year = year("dump_date")
    is_dump_year_film = (col("title_type") == FILM_TYPE) & (
        number("start_year") == dump_year
    )
    line_filter = ~col("well_formed") | is_dump_year_film
    lines = title_dumps.read_dump_files(
        spark, landing_dir, file_tracker.files, line_filter
    )
    candidates = with_stored(
        clean_film_titles(lines, col("start_year") == dump_year),
        lineage.read(),
        table.key,
        _TITLE_LINEAGE.names[1:],
    )
    films, extracted_counts, _ = run_concurrently(
        spark,
        lambda: materialize(
            candidates.selectExpr("* EXCEPT (stored)", _SUPERSEDES_STORED_SQL),
            filed_by="dump_date",
        ),
        lambda: dict(
            title_dumps.drop_headers(lines).groupBy("dump_date").count().collect()
        ),
        lambda: _quarantine_malformed(warehouse, lines),
    )
    dump_dates = sorted(set(map(title_dumps.dump_date_of, file_tracker.files)))
    upserts = films.filter("wins")
    loaded_counts, transformed_counts, _ = run_concurrently(
        spark,
        lambda: [
            table.upsert(upserts.filter(col("dump_date") == dump_date))[1]["rows"]
            for dump_date in dump_dates
        ],
        lambda: dict(films.groupBy("dump_date").sum("lines").collect()),
        lambda: lineage.write(
            latest_per_key(upserts.to(_TITLE_LINEAGE), table.key, ["dump_date"])
        ),
    )
    lineage.publish()
    file_tracker.confirm()
    return [
        log_load_report(
            f"title dump {dump_date}",
            extracted=extracted_counts.get(dump_date),
            transformed=transformed_counts.get(dump_date),
            loaded=loaded_count,
        )
        for dump_date, loaded_count in zip(dump_dates, loaded_counts, strict=True)
    ]


def backfill_catalogue(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Backfill films of all years from the latest dump. Only new and changed rows are written.

    Returns the resulting table with each row's ``action``: insert, update, unchanged or kept.
    """
    table = warehouse.titles
    latest_dump = lines.filter(
        col("dump_date") == lit(lines.agg(F.max("dump_date")).first()[0])
    )
    films = clean_film_titles(latest_dump, col("start_year").between(*ALL_YEARS)).to(
        schemas.TITLE
    )
    existing_titles = table.read()
    batch = materialize(with_merge_action(films, existing_titles, table.key))
    table.upsert(batch.filter("action != 'unchanged'"))
    return upsert(existing_titles.withColumn("action", lit("kept")), [batch], table.key)


def _is_complete() -> Column:
    return expr(
        "tconst IS NOT NULL AND primary_title IS NOT NULL AND genres IS NOT NULL"
    )


def _quarantine_malformed(warehouse: Warehouse, lines: DataFrame) -> None:
    table = warehouse.table(
        "audit.malformed_lines", schemas.DUMP_LINE, ["dump_date", *LINE_KEY]
    )
    table.upsert(title_dumps.malformed_lines(lines))
