"""Data catalogue of declared and built model columns, with their check results."""

from collections.abc import Mapping, Sequence

from filmloom import schemas
from filmloom.frames import create_local_df
from filmloom.models.declaration import Declaration, DeclaredModel
from filmloom.quality.checks import NOT_NULL, UNIQUE, Check, CheckReport
from filmloom.storage.warehouse import Warehouse

CATALOGUE = schemas.struct(
    model=schemas.STRING,
    model_description=schemas.STRING,
    column_name=schemas.STRING,
    description=schemas.STRING,
    null_failures=schemas.LONG,
    unique_failures=schemas.LONG,
    status=schemas.STRING,
)


def get_declared_checks(declaration: Declaration) -> list[Check]:
    """Return the deduplicated checks in a declaration."""
    return [
        Check(model, name, rule)
        for model, declared in declaration.items()
        for name, column in declared.columns.items()
        for rule in dict.fromkeys(column.checks)
    ]


def publish_catalogue(
    warehouse: Warehouse,
    declaration: Declaration,
    built_columns: Mapping[str, Sequence[str]],
    report: CheckReport,
) -> None:
    """Overwrite ``audit.catalogue`` with one row per built or declared column.

    A column's status is ``missing`` if it was not built, ``undeclared`` if it is not in the
    declaration, and otherwise ``failed`` or ``passed``.
    """
    failures = {
        (r.table_name, r.column_name, r.check_name): r.failures for r in report.results
    }
    entries = []
    for model in dict.fromkeys([*built_columns, *declaration]):
        declared = declaration.get(model, DeclaredModel())
        actual_cols = built_columns.get(model, ())
        for name in dict.fromkeys([*actual_cols, *declared.columns]):
            spec = declared.columns.get(name)
            counts = [failures.get((model, name, rule)) for rule in (NOT_NULL, UNIQUE)]
            issues = dict(
                missing=name not in actual_cols, undeclared=not spec, failed=any(counts)
            )
            status = next(filter(issues.get, issues), "passed")
            description = spec.description if spec else None
            entries.append(
                (model, declared.description, name, description, *counts, status)
            )
    warehouse.table("audit.catalogue").replace(
        create_local_df(warehouse.spark, entries, CATALOGUE)
    )
