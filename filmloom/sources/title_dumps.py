"""Full dumps of the title catalogue: gzipped TSV files with a header row.

They are landed as ``dump_date=<date>/file_id=<number>/first_line=<number>/<name>.gz``. An unsplit
file has ``first_line=1``. Gzip is not splittable, so a large file should be landed in parts, each
of which is read by one task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lag,
    monotonically_increasing_id,
    split,
    when,
)

from filmloom import schemas
from filmloom.frames import create_local_df
from filmloom.functions.numbers import whole_number
from filmloom.operators.joins import spread_join
from filmloom.storage.files import Folder, list_landed_files
from filmloom.storage.scratch import materialize

# Dump header names, in file order, mapped to output column names.
FIELDS = {
    "tconst": "tconst",
    "titleType": "title_type",
    "primaryTitle": "primary_title",
    "originalTitle": "original_title",
    "isAdult": "is_adult",
    "startYear": "start_year",
    "endYear": "end_year",
    "runtimeMinutes": "runtime_minutes",
    "genres": "genres",
}
MISSING_VALUES = ("\\N", "")
LINE_KEY = ["file_id", "line_no"]
LINES_PER_PART = 100_000

_PART_SCHEMA = schemas.struct(
    dump_date=schemas.DATE, file_id=schemas.LONG, first_line=schemas.LONG
)
_LANDED_LINE_SCHEMA = schemas.combine(
    schemas.struct(value=schemas.STRING), _PART_SCHEMA
)


def land_dump_lines(
    lines: DataFrame, location: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append archived lines to a landing folder as gzip part files, preserving line numbers."""
    blocks = lines.withColumn("block", floor((col("line_no") - 1) / lines_per_part))
    block_window = Window.partitionBy("dump_date", "file_id", "block").orderBy(
        "line_no"
    )
    is_consecutive = lag("line_no").over(block_window).eqNullSafe(col("line_no") - 1)
    parts = blocks.withColumn(
        "first_line", when(~is_consecutive, col("line_no"))
    ).withColumn("first_line", F.max("first_line").over(block_window))
    sorted_lines = parts.sortWithinPartitions(*_PART_SCHEMA.names, "line_no").select(
        *_PART_SCHEMA.names, "line_text"
    )
    options = {"maxRecordsPerFile": 0, "zlib.compress.level": "BEST_SPEED"}
    writer = (
        sorted_lines.write.mode("append")
        .partitionBy(*_PART_SCHEMA.names)
        .options(**options)
    )
    writer.text(location, compression="gzip")


def list_dump_dates(spark: SparkSession, location: str) -> list[date]:
    """List the dump dates in a landing folder, oldest first."""
    partition_paths = Folder(spark, location).find("dump_date=*")
    return [date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths]


def list_dump_files(spark: SparkSession, location: str) -> list[str]:
    """List the gzip files in a landing folder. Raises if two of them share a partition."""
    files = list_landed_files(spark, location, "*.gz")
    if len({file.rpartition("/")[0] for file in files}) < len(files):
        raise ValueError(
            f"Files in {location} share a folder, so their lines have no order"
        )
    return files


def dump_date_of(file: str) -> date:
    """Parse the dump date from a landed file's path."""
    return date.fromisoformat(file.rpartition("dump_date=")[2].partition("/")[0])


def read_dump_lines(
    spark: SparkSession, location: str, since: date = date.min
) -> DataFrame:
    """Read all lines from dumps dated ``since`` or later; see ``read_dump_files``."""
    files = [
        file for file in list_dump_files(spark, location) if dump_date_of(file) >= since
    ]
    return read_dump_files(spark, location, files)


def read_dump_files(
    spark: SparkSession,
    location: str,
    files: list[str],
    predicate: Column | None = None,
) -> DataFrame:
    """Read lines from the given landed files, with their file ID, line number and dump date.

    Files are read as plain text because the CSV reader skips blank lines, shifting line numbers.
    They are decompressed once into splittable Parquet. Each task assigns sequential row IDs, so
    line numbers are derived from the offset within each part, without shuffling the lines.

    If a ``predicate`` on the parsed fields is given, ``line_text`` is null for non-matching lines.
    """
    if not files:
        return create_local_df(spark, [], schemas.DUMP_LINE)
    reader = spark.read.schema(_LANDED_LINE_SCHEMA).option("basePath", location)
    lines = reader.text(files, lineSep="\n").withColumnRenamed("value", "line_text")
    if predicate is not None:
        lines = _split_fields(lines).withColumn(
            "line_text", when(predicate, col("line_text"))
        )
    position = monotonically_increasing_id().alias("position")
    indexed = materialize(lines.select(*_PART_SCHEMA.names, "line_text", position))
    part_offsets = materialize(
        indexed.groupBy(*_PART_SCHEMA.names).agg(F.min("position").alias("start"))
    )
    return spread_join(
        indexed, part_offsets, _PART_SCHEMA.names, left_id=["position"]
    ).selectExpr(
        "file_id",
        "first_line + (position - start) AS line_no",
        "dump_date",
        "line_text",
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the header row of each file."""
    return lines.filter("line_no != 1")


def with_fields(lines: DataFrame) -> DataFrame:
    """Parse data lines into string columns, flagging lines with nine fields as ``well_formed``.

    Dump fields are never quoted, so quotes are treated as literals. Only the dump's null marker
    and empty fields become null; ``NA`` and ``None`` are valid titles.
    """
    return _split_fields(drop_headers(lines)).drop("line_text")


def extract_well_formed_fields(lines: DataFrame) -> DataFrame:
    """Parse lines into string columns, keeping only lines with exactly nine fields."""
    return with_fields(lines).filter("well_formed").drop("well_formed")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines with too few or too many fields, including blank lines."""
    tab_count = expr(
        r"octet_length(line_text) - octet_length(replace(line_text, '\t'))"
    )
    return drop_headers(lines).filter(tab_count != len(FIELDS) - 1)


def cast_title_fields(df: DataFrame) -> DataFrame:
    """Cast string fields to their types. Invalid values become null; no rows are dropped."""
    int_cols = {
        name: whole_number(name)
        for name in ("start_year", "end_year", "runtime_minutes")
    }
    is_adult = when(col("is_adult").isin("0", "1"), col("is_adult") == "1")
    return df.withColumns({"is_adult": is_adult, **int_cols})


def _split_fields(lines: DataFrame) -> DataFrame:
    # The explode blocks predicate pushdown, so filters on the fields do not each repeat the split.
    split_lines = lines.withColumn("fields", explode(array(split("line_text", "\t"))))
    field_exprs = [
        f"get(fields, {index}) AS {name}" for index, name in enumerate(FIELDS.values())
    ]
    well_formed = f"size(fields) = {len(FIELDS)} AS well_formed"
    parsed = split_lines.selectExpr("* EXCEPT (fields)", *field_exprs, well_formed)
    return parsed.replace(list(MISSING_VALUES), None, subset=list(FIELDS.values()))
