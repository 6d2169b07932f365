"""Track processed files so that incremental loads read only newly landed ones."""

from filmloom import schemas
from filmloom.frames import create_local_df
from filmloom.storage.warehouse import Warehouse

_FILE_SCHEMA = schemas.struct(file=schemas.STRING)


class IncrementalFileTracker:
    """Tracks the landed ``files`` that are not yet recorded in ``audit.<source>_files``.

    A load calls ``confirm`` as its final step. If it fails earlier, the next run reprocesses the
    files, which is safe because its merges are idempotent.
    """

    def __init__(self, warehouse: Warehouse, source: str, landed_files: list[str]):
        self._spark = warehouse.spark
        self._taken = warehouse.table(f"audit.{source}_files", _FILE_SCHEMA).draft()
        self.files = landed_files
        if landed_files and self._taken.parts:
            unprocessed = self._listed().join(self._taken.read(), "file", "left_anti")
            self.files = sorted(row.file for row in unprocessed.collect())

    def confirm(self) -> None:
        """Mark the files as processed."""
        if self.files:
            self._taken.write(self._listed().coalesce(1))
            self._taken.publish()

    def _listed(self):
        return create_local_df(
            self._spark, [[file] for file in self.files], _FILE_SCHEMA
        )
