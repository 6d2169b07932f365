"""The weekly refresh: run the movie and title loads, then the transform job."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from filmloom.loads.movie_api import load_movie_pages
from filmloom.loads.report import LoadReport
from filmloom.loads.title_dump import load_title_dumps
from filmloom.models.declaration import Declaration
from filmloom.plans.transform import TransformResult, run_transform
from filmloom.session import run_concurrently
from filmloom.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The load reports and transform result of one refresh."""

    loads: Sequence[LoadReport]
    transform: TransformResult


def run_refresh(
    warehouse: Warehouse,
    pages_dir: str,
    dumps_dir: str,
    genre_names: DataFrame,
    run_at: datetime,
    declaration: Declaration | None = None,
) -> RefreshResult:
    """Load new files from ``pages_dir`` and ``dumps_dir``, then build, check and snapshot.

    The loads are independent and run concurrently. If either raises, no model is built. Every step
    is idempotent, so a failed refresh can be retried with the same ``run_at``.
    """
    movie_load, title_loads = run_concurrently(
        warehouse.spark,
        lambda: load_movie_pages(warehouse, pages_dir, genre_names),
        lambda: load_title_dumps(warehouse, dumps_dir),
    )
    return RefreshResult(
        [*title_loads, movie_load], run_transform(warehouse, run_at, declaration)
    )
