"""Record count metrics reported by load jobs."""

import logging
from dataclasses import dataclass

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Record counts: read (``extracted``), cleaned (``transformed``) and merged (``loaded``).

    ``loaded`` counts distinct keys, so it is lower than ``transformed`` when there are duplicates.
    """

    load: str
    extracted: int = 0
    transformed: int = 0
    loaded: int = 0
    rejected_runs: int = 0


def log_load_report(load_name: str, **counts: int | None) -> LoadReport:
    """Log and return a load report. A count of None (a sum over no rows) is treated as 0."""
    report = LoadReport(
        load_name, **{name: count or 0 for name, count in counts.items()}
    )
    log.log(logging.WARNING if report.rejected_runs else logging.INFO, "%s", report)
    return report
