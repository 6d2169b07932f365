"""Recovery drills that inject a fault just before publishing, restart, and verify consistency.

Publishing relies on the file system's atomic rename. Run the drills once on any new storage.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from filmloom.frames import collect_distinct_dates
from filmloom.history.snapshots import SNAPSHOTS, get_history_table, take_snapshots
from filmloom.loads.batches import load_weekly_batches
from filmloom.models.staging import Staging
from filmloom.storage.table import Draft, PublishConflict
from filmloom.storage.warehouse import Warehouse


class InjectedFault(Exception):
    """Raised to simulate a crash after data is written but before it is published."""


class DrillFailed(RuntimeError):
    """Raised when the storage lacks the guarantees required for atomic publishing."""


@dataclass
class FaultInjector:
    """A ``before_publish`` hook that interrupts writes matching ``when`` and saves their drafts."""

    when: Callable[[Draft], bool]
    drafts: list[Draft] = field(default_factory=list)

    def __call__(self, draft: Draft) -> None:
        if self.when(draft):
            self.drafts.append(draft)
            raise InjectedFault(draft.table.location)

    def require_invisible(self) -> None:
        """Verify that readers still see the base version of each interrupted write."""
        for draft in self.drafts:
            if draft.table.head() != draft.base:
                raise DrillFailed(f"A stopped write changed {draft.table.location}")

    def require_shut_out(self) -> None:
        """Verify that publishing each stale draft after the restart raises ``PublishConflict``."""
        for draft in self.drafts:
            with suppress(PublishConflict):
                draft.publish()
                raise DrillFailed(
                    f"Two writers published one step of {draft.table.location}"
                )


def run_interrupted_loads(
    warehouse: Warehouse, batches: DataFrame, fail_at_load: int = 3
) -> None:
    """Run the weekly loads, interrupt load number ``fail_at_load``, then restart.

    If there are fewer loads than that, the last one is interrupted.
    """
    fail_dates = [
        day.isoformat()
        for day in collect_distinct_dates(batches, "load_date")[:fail_at_load][-1:]
    ]
    injector = FaultInjector(lambda draft: draft.marks["load_date"] in fail_dates)
    with suppress(InjectedFault):
        load_weekly_batches(warehouse, batches, before_publish=injector)
    injector.require_invisible()
    load_weekly_batches(warehouse, batches)
    injector.require_shut_out()


def run_interrupted_snapshots(
    warehouse: Warehouse,
    staging: Staging,
    run_at: datetime,
    fail_after: int = 3,
    restarts: int = 2,
) -> None:
    """Complete ``fail_after`` snapshots, interrupt the next, then rerun ``restarts`` times."""
    snapshot_names = list(SNAPSHOTS)[: fail_after + 1]
    target_table = get_history_table(warehouse, snapshot_names[-1])
    injector = FaultInjector(
        lambda draft: draft.table.location == target_table.location
    )
    with suppress(InjectedFault):
        take_snapshots(
            warehouse, staging, run_at, snapshot_names, before_publish=injector
        )
    injector.require_invisible()
    for _ in range(restarts):
        take_snapshots(warehouse, staging, run_at)
    injector.require_shut_out()
