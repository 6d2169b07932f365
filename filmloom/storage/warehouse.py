"""A folder of tables, addressed by ``layer.name``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmloom import schemas
from filmloom.session import run_concurrently
from filmloom.storage.files import Folder
from filmloom.storage.scratch import new_scratch_folder
from filmloom.storage.table import COMPACTION_RATIO, Table


class Warehouse:
    """Provides access to the tables of one catalogue.

    ``raw`` holds ingested sources, ``models`` derived tables, ``history`` their snapshots,
    ``audit`` quarantined rows and check results, and ``live`` the output of streaming jobs.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder for trial runs."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    @property
    def movies(self) -> Table:
        """The table of movies from the API, keyed by ``movie_id``."""
        return self.table("raw.movies", schemas.STORED_MOVIE, ["movie_id"])

    @property
    def titles(self) -> Table:
        """The table of titles from the dumps, keyed by ``tconst``."""
        return self.table("raw.titles", schemas.TITLE, ["tconst"])

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        grows_by: str | None = None,
    ) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(
            self.spark,
            f"{self.location}/{name.replace('.', '/')}",
            schema,
            key,
            grows_by,
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.table(name).read()

    def compact_sources(self) -> None:
        """Compact movies and titles if their pending changes are large. Run before read-heavy jobs."""
        tables = (self.movies, self.titles)
        run_concurrently(
            self.spark, *[partial(table.compact, COMPACTION_RATIO) for table in tables]
        )

    def names(self) -> list[str]:
        """List the names of all tables with a committed version."""
        first_version_paths = Folder(self.spark, self.location).find("*/*/_versions/1")
        return [
            ".".join(location.split("/")[-4:-2]) for location in first_version_paths
        ]

    def register_views(self) -> None:
        """Register each table as a Spark SQL temporary view named ``layer_name``."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name.replace(".", "_"))
