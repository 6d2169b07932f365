"""The transform job: build the models, check them, and snapshot them if every check passes.

The three steps share only persisted state, so a scheduler can run or retry each independently. A
completed build records its input and output table versions in ``audit.builds``, and a check records
which build it validated.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import functions as F

from filmloom import schemas
from filmloom.history.snapshots import SNAPSHOTS, take_snapshots
from filmloom.models.declaration import Declaration
from filmloom.models.staging import STAGING_VIEW, Staging
from filmloom.models.tables import MODELS, build_models, read_stored_model
from filmloom.quality.catalogue import get_declared_checks, publish_catalogue
from filmloom.quality.checks import MODEL_CHECKS, CheckReport, check_tables
from filmloom.session import run_concurrently
from filmloom.storage.table import Table, Version
from filmloom.storage.warehouse import Warehouse


class Refused(RuntimeError):
    """Raised when a step starts before its upstream step has succeeded."""


@dataclass(frozen=True)
class TransformResult:
    """Row and new version counts per model, plus the check report that gated the snapshots."""

    row_counts: Mapping[str, int]
    checks: CheckReport
    versions_added: Mapping[str, int]


def run_transform(
    warehouse: Warehouse, run_at: datetime, declaration: Declaration | None = None
) -> TransformResult:
    """Run the build, check and snapshot steps in sequence.

    If a check fails, the new models stay in place for inspection but are not snapshotted.
    """
    row_counts = run_build(warehouse, declaration)
    report, row_counts[STAGING_VIEW] = run_concurrently(
        warehouse.spark,
        lambda: run_check(warehouse, declaration),
        lambda: _count_staging_rows(warehouse),
    )
    versions_added = run_snapshot(warehouse, run_at) if report.passed else {}
    return TransformResult(row_counts, report, versions_added)


def run_build(
    warehouse: Warehouse, declaration: Declaration | None = None
) -> dict[str, int]:
    """Register the staging view, overwrite the six model tables and return their row counts."""
    warehouse.compact_sources()
    versions = {
        "movies": warehouse.movies.head().number,
        "titles": warehouse.titles.head().number,
    }
    staging = _read_staging_at(warehouse, versions)
    row_counts, _ = run_concurrently(
        warehouse.spark,
        lambda: build_models(warehouse, staging, declaration=declaration),
        staging.register_view,
    )
    _get_builds_table(warehouse).draft().publish(
        **versions, models=_get_model_versions(warehouse)
    )
    return row_counts


def run_check(
    warehouse: Warehouse, declaration: Declaration | None = None
) -> CheckReport:
    """Validate the latest build with the declared checks, falling back to the four defaults.

    If a declaration is given, the catalogue is also published. Raises ``Refused``
    unless the models all come from one completed build.
    """
    build = _get_latest_build(warehouse)
    models = {name: warehouse.read(f"models.{name}") for name in MODELS}
    if declaration is None:
        return check_tables(warehouse, models, MODEL_CHECKS, build=build.number)
    models[STAGING_VIEW] = _read_staging_at(warehouse, build.marks).rows()
    report = check_tables(
        warehouse, models, get_declared_checks(declaration), build=build.number
    )
    columns = {name: df.columns for name, df in models.items()}
    publish_catalogue(warehouse, declaration, columns, report)
    return report


def run_snapshot(
    warehouse: Warehouse, run_at: datetime, close_vanished: bool = False
) -> dict[str, int]:
    """Snapshot the latest build and return the number of versions added per model.

    Raises ``Refused`` unless that same build has passed its checks.
    """
    build = _get_latest_build(warehouse)
    last_check = warehouse.table("audit.checks").head().marks
    if last_check.get("build") != build.number or not last_check["passed"]:
        raise Refused(f"Build {build.number} has not passed a check")
    staging = _read_staging_at(warehouse, build.marks)
    versions_added = take_snapshots(
        warehouse, staging, run_at, close_vanished=close_vanished
    )
    return {SNAPSHOTS[name].model: count for name, count in versions_added.items()}


def _get_builds_table(warehouse: Warehouse) -> Table:
    """Return the build log: one version per completed build, holding only metadata (``marks``)."""
    return warehouse.table("audit.builds", schemas.struct(build=schemas.INT))


def _get_latest_build(warehouse: Warehouse) -> Version:
    build = _get_builds_table(warehouse).head()
    if build.marks.get("models") != _get_model_versions(warehouse):
        raise Refused("The models are not those of one finished build")
    return build


def _get_model_versions(warehouse: Warehouse) -> dict[str, int]:
    return {name: warehouse.table(f"models.{name}").head().number for name in MODELS}


def _read_staging_at(warehouse: Warehouse, versions: Mapping[str, int]) -> Staging:
    tables = {"movies": warehouse.movies, "titles": warehouse.titles}
    return Staging(
        *(table.read(table.version(versions[name])) for name, table in tables.items())
    )


def _count_staging_rows(warehouse: Warehouse) -> int:
    """Sum the yearly totals, which count each staging row once, to avoid recomputing the join."""
    yearly_totals = read_stored_model(warehouse, "movies_by_release_year")
    return yearly_totals.agg(F.sum("total_movies")).first()[0] or 0
