"""Access to the source archive: a folder with one Parquet table per source, resolved by name.

Every ``queries`` module runs its jobs against an archive in a scratch warehouse. This allows
testing a job or reprocessing historical data without touching production tables.
"""

from pyspark.sql import DataFrame, SparkSession

from filmloom import schemas
from filmloom.sources.api_pages import land_responses
from filmloom.sources.title_dumps import land_dump_lines
from filmloom.storage.scratch import new_scratch_folder
from filmloom.storage.warehouse import Warehouse

SOURCES = {
    "api_responses": schemas.API_RESPONSE,
    "dump_lines": schemas.DUMP_LINE,
    "genre_names": schemas.GENRE_NAME,
    "listing_polls": schemas.LISTING_POLL,
    "match_labels": schemas.MATCH_LABEL,
    "movie_batches": schemas.MOVIE_BATCH,
    "movie_versions": schemas.MOVIE_VERSION,
    "raw_movies": schemas.MOVIE,
    "raw_titles": schemas.TITLE,
}


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(_source_path(data_dir, name))


def read_sources(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, in the order given."""
    return [read_source(spark, data_dir, name) for name in names]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the named archive tables.

    The archived files are neither copied nor modified.
    """
    warehouse = Warehouse.scratch(spark)
    tables = {
        "raw_movies": warehouse.movies,
        "raw_titles": warehouse.titles,
        "movie_versions": warehouse.table("history.movies", schemas.MOVIE_VERSION),
    }
    for name in names:
        tables[name].create(_source_path(data_dir, name))
    return warehouse


def restore_pages(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived API responses as landed JSON files, and return their folder."""
    landing_dir = new_scratch_folder(spark, "pages")
    land_responses(read_source(spark, data_dir, "api_responses"), landing_dir)
    return landing_dir


def restore_dumps(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived dump lines as landed gzip files, and return their folder."""
    landing_dir = new_scratch_folder(spark, "dumps")
    land_dump_lines(read_source(spark, data_dir, "dump_lines"), landing_dir)
    return landing_dir


def _source_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
