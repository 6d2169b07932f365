"""Scratch storage in the cluster's shared folder, so intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from filmloom.session import settings
from filmloom.storage.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch folders allocated within the innermost ``tidy_scratch`` block.
_own_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("own_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="filmloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique scratch path in the shared folder."""
    location = f"{get_shared_folder(spark)}/filmloom/{prefix}-{uuid4().hex}"
    _own_folders.get([]).append((spark, location))
    return location


@contextmanager
def tidy_scratch() -> Iterator[None]:
    """On exit, delete scratch folders created in the block, including via ``run_concurrently``.

    DataFrames that read from them must be consumed first. Other threads' folders are unaffected.
    """
    created_folders = []
    token = _own_folders.set(created_folders)
    try:
        yield
    finally:
        _own_folders.reset(token)
        for spark, location in created_folders:
            Folder(spark, location).remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame and truncate its lineage. Cheaper than ``materialize`` for full scans."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, filed_by: str | None = None, free_shuffles: bool = False
) -> DataFrame:
    """Checkpoint as Parquet, which enables column pruning and accurate size estimates for joins.

    ``filed_by`` names a partition column, so filters on it can prune partitions. With
    ``free_shuffles``, Spark removes this step's shuffle files immediately rather than later.
    """
    spark = rows.sparkSession
    location = new_scratch_folder(spark, "step")
    # Dictionary encoding costs more time than it saves for files that are read once or twice.
    writer = rows.write.option("parquet.enable.dictionary", False)
    with settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"} if free_shuffles else {}):
        writer.parquet(location, partitionBy=filed_by)
    return spark.read.schema(rows.schema).parquet(location)
