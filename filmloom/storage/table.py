"""A versioned Parquet table with atomic commits.

Spark cannot merge into plain Parquet or overwrite it safely, so data files are immutable and a
numbered manifest lists the parts that make up each version::

    <table>/data/<write id>/part-*.parquet
    <table>/_versions/<number>/manifest.json

A writer stages changes in a ``Draft`` and commits it as the next version. Concurrency control is
optimistic: each version number can be claimed only once, so one of two concurrent writers fails.
A writer that crashes leaves only unreferenced files.

An upsert or delete writes only its batch, so its cost is independent of the table size. These
changes are merged with the base rows on read, and compacted into them once they reach a
significant fraction of the base size.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lead, lit, struct, when
from pyspark.sql.types import StructType

from filmloom.frames import estimate_size_bytes, create_local_df, measured, union_all
from filmloom.operators import merge
from filmloom.operators.ranking import latest_per_key
from filmloom.storage.files import Folder

# Small files are compacted once a table exceeds this many pending changes or appended parts.
MAX_CHANGES = 16
MAX_PARTS = 64

# Minimum size of the pending changes, relative to the base data, that justifies a full rewrite.
COMPACTION_RATIO = 0.1

_MANIFEST = "manifest.json"


class SchemaMismatch(ValueError):
    """Raised when column names or types do not match the target table's schema."""


class PublishConflict(RuntimeError):
    """Raised when another writer commits first. Retry from the table's latest version."""


class Part(NamedTuple):
    """A data file or folder, with its row count and min/max ``grows_by`` values if known."""

    location: str
    low: Any = None
    high: Any = None
    rows: int | None = None
    is_deletion: bool = False

    def overlaps(self, low: Any, high: Any = None) -> bool:
        """Return whether the part may contain values in the range; ``None`` means unbounded."""
        if self.low is None:
            return True
        low = _to_json_value(low)
        high = _to_json_value(high)
        return (low is None or low <= self.high) and (high is None or high >= self.low)


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. Version 0 represents a table that does not exist yet.

    ``changes`` are upserted onto ``parts`` in order. ``marks`` track a job's progress, such as its
    last load. They are committed atomically with the data, which makes retries safe, and carry
    over to later versions.
    """

    number: int = 0
    schema: StructType | None = None
    key: Sequence[str] = ()
    parts: Sequence[Part] = ()
    changes: Sequence[Part] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)


def require_schema(
    actual: StructType, expected: StructType, allow_extra: bool = False
) -> None:
    """Raise ``SchemaMismatch`` unless column names and types match, ignoring column order."""
    actual_cols, expected_cols = (
        {col.simpleString() for col in schema.fields} for schema in (actual, expected)
    )
    if expected_cols - actual_cols or (actual_cols - expected_cols and not allow_extra):
        raise SchemaMismatch(
            f"missing {sorted(expected_cols - actual_cols)}, unexpected {sorted(actual_cols - expected_cols)}"
        )


class Table:
    """A versioned table. If ``schema`` is omitted, it is inferred from the rows written.

    With a ``key``, every write is an upsert. ``grows_by`` is a numeric or date SQL expression that
    increases as data is appended. Range reads use it to skip parts outside the range.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        grows_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.location
        self.schema = schema
        self.key = list(key)
        self.grows_by = grows_by

    def head(self) -> Version:
        """Find the latest version by exponential search, relying on contiguous version numbers."""
        number, step = 0, 1
        while self.folder.exists(f"_versions/{number + step}"):
            number, step = number + step, step * 2
        while step := step // 2:
            if self.folder.exists(f"_versions/{number + step}"):
                number += step
        return self.version(number)

    def version(self, number: int) -> Version:
        """Load the version with the given number."""
        if number == 0:
            return Version(schema=self.schema, key=self.key)
        manifest = json.loads(self.folder.read_text(f"_versions/{number}/{_MANIFEST}"))
        schema = StructType.fromJson(manifest["schema"])
        if self.schema:
            require_schema(schema, self.schema)
        parts, changes = (
            [Part(*part) for part in manifest[kind]] for kind in ("parts", "changes")
        )
        return Version(
            number, schema, manifest["key"], parts, changes, manifest["marks"]
        )

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [self.version(number + 1) for number in range(self.head().number)]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Later commits do not affect the result."""
        version = version or self.head()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.location}")
        base_df = self.scan(version.schema, version.parts)
        if not version.changes:
            return base_df
        change_dfs = [self.layer(version.schema, [part]) for part in version.changes]
        merged_df = merge.upsert(
            base_df.withColumn("_gone", lit(False)), change_dfs, version.key
        )
        return merged_df.filter("NOT _gone").drop("_gone")

    def written_since(self, base: Version) -> DataFrame:
        """Return a keyed table's current rows changed since ``base``. May include unchanged rows."""
        head = self.head()
        if not _extends_version(head, base):
            return self.read(head)
        return self.read(
            Version(0, head.schema, head.key, (), head.changes[len(base.changes) :])
        )

    def read_versions(self, versions: Sequence[Version]) -> DataFrame:
        """Read several versions of a keyed table, given in ascending order, in one pass.

        A row shared by several versions is read once, with their numbers in the ``versions`` column.
        """
        chains, chain_dfs = [], []
        for version in versions:
            if not chains or not _extends_version(version, chains[-1][-1]):
                chains.append([])
            chains[-1].append(version)
        for chain in chains:
            layer_dfs = []
            for start_index, version in enumerate(chain):
                for parts in [version.parts, *([part] for part in version.changes)][
                    len(layer_dfs) :
                ]:
                    index_exprs = [
                        f"{len(layer_dfs)} AS _layer",
                        f"{start_index} AS _since",
                    ]
                    layer_dfs.append(
                        self.layer(version.schema, parts).selectExpr("*", *index_exprs)
                    )
            key_window = Window.partitionBy(*self.key).orderBy("_layer")
            start_index = F.col("_since")
            version_count = (
                lead(start_index, 1, len(chain)).over(key_window) - start_index
            )
            version_numbers = F.slice(
                lit([version.number for version in chain]),
                start_index + 1,
                version_count,
            )
            chain_dfs.append(
                union_all(layer_dfs).withColumn("versions", version_numbers)
            )
        return (
            union_all(chain_dfs).filter("NOT _gone").drop("_layer", "_since", "_gone")
        )

    def layer(self, schema: StructType, parts: Sequence[Part]) -> DataFrame:
        """Like ``scan``, but add a ``_gone`` tombstone flag, true if the parts hold deleted keys."""
        is_deletion = any(part.is_deletion for part in parts)
        return self.scan(schema, parts).withColumn("_gone", lit(is_deletion))

    def scan(self, schema: StructType, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts as written, without merging changes."""
        if not parts:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[part.location for part in parts]
        )

    def draft(self) -> "Draft":
        """Start a draft based on the latest version."""
        return Draft(self, self.head())

    def draft_step(self, mark_name: str, position: Any) -> "Draft | None":
        """Start a draft that advances a mark to ``position``, or return None if already reached."""
        draft = self.draft()
        position = _to_json_value(position)
        if mark_name in draft.marks and draft.marks[mark_name] >= position:
            return None
        draft.marks[mark_name] = position
        return draft

    def create(self, source_path: str | None = None) -> None:
        """Create the table if it does not exist, empty or from the Parquet data at ``source_path``.

        The source data is referenced in place and never modified; other processes must not modify
        it either. Declared columns missing from it are read as null.
        """
        draft = self.draft()
        if draft.base.number == 0:
            draft.parts = (
                [Part(Folder(self.spark, source_path).location)] if source_path else []
            )
            draft.publish()

    def replace(self, rows: DataFrame, **marks: Any) -> int:
        """Overwrite the table with ``rows``, commit, and return the row count."""
        draft = self.draft()
        _, metrics = draft.replace(rows)
        draft.publish(**marks)
        return metrics["rows"]

    def upsert(
        self, batch_df: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Call ``Draft.write`` and commit. An empty batch leaves an existing table unchanged."""
        draft = self.draft()
        written_df, metrics = draft.write(batch_df, **measures)
        if metrics["rows"] or draft.base.number == 0:
            draft.publish()
        return written_df, metrics

    def compact(self, min_ratio: float = 0) -> None:
        """Compact changes that reach ``min_ratio`` of the base size, so reads avoid a join."""
        draft = self.draft()
        if draft.changes and draft.changed_share() >= min_ratio:
            draft.replace(draft.read())
            draft.publish()

    def unused_folders(self, versions_kept: int) -> list[str]:
        """List data folders that no retained version references. Assumes no active writers."""
        if versions_kept < 1:
            raise ValueError("At least the newest version must be kept")
        latest = self.head().number
        retained = map(self.version, range(latest, max(latest - versions_kept, 0), -1))
        part_paths = [
            part.location
            for version in retained
            for part in (*version.parts, *version.changes)
        ]
        referenced = {
            *part_paths,
            *(location.rpartition("/")[0] for location in part_paths),
        }
        return [
            folder for folder in self.folder.find("data/*") if folder not in referenced
        ]


class Draft:
    """A transaction whose staged writes are invisible to readers until ``publish`` commits them."""

    def __init__(self, table: Table, base: Version):
        self.table = table
        self.base = base
        self.schema = base.schema
        self.parts = list(base.parts)
        self.changes = list(base.changes)
        self.marks = dict(base.marks)

    def read(self, low: Any = None, high: Any = None) -> DataFrame:
        """Read the table including staged changes, optionally filtered to a ``grows_by`` range."""
        parts = [part for part in self.parts if part.overlaps(low, high)]
        df = self.table.read(
            Version(0, self.schema, self.base.key, parts, self.changes)
        )
        if low is not None:
            df = df.filter(expr(self.table.grows_by) >= low)
        return df if high is None else df.filter(expr(self.table.grows_by) <= high)

    def write(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage rows (one per key in a keyed table) and return the written data and its metrics.

        Besides ``measures``, the metrics include the row count (``rows``) and the ``grows_by``
        bounds (``low`` and ``high``). Extra columns can be used in metrics, but are not stored.
        """
        self._fit(rows)
        location = f"{self.table.location}/data/{uuid4().hex}"
        _, metrics = measured(
            lambda df: df.select(*self.schema.names).write.parquet(location),
            rows,
            **self._range(lit(True)),
            **measures,
        )
        return self.table.scan(self.schema, self._list(location, metrics)), metrics

    def write_apart(
        self, rows: DataFrame, condition: Column, matched_draft: "Draft"
    ) -> None:
        """Like ``write``, but route rows matching ``condition`` to a part in ``matched_draft``.

        Both parts are written in one pass. ``matched_draft`` may be this draft.
        """
        drafts = {"false": self, "true": matched_draft}
        partition_col = F.col("apart")
        measures = {}
        for partition, draft in drafts.items():
            draft._fit(rows)
            stats = {
                "rows": count_if(partition_col == partition),
                **draft._range(partition_col == partition),
            }
            measures |= {f"{partition}_{stat}": value for stat, value in stats.items()}
        # A write shared by two tables goes outside ``data``, which each table cleans up on its own.
        location = f"{self.table.location}/{'data' if matched_draft is self else 'shared'}/{uuid4().hex}"
        _, metrics = measured(
            lambda df: df.write.partitionBy("apart").parquet(location),
            rows.withColumn("apart", when(condition, "true").otherwise("false")),
            **measures,
        )
        for partition, draft in drafts.items():
            stats = {
                stat: metrics.get(f"{partition}_{stat}")
                for stat in ("rows", "low", "high")
            }
            draft._list(f"{location}/apart={partition}", stats)

    def replace(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``write``, but overwrite all existing rows."""
        self.schema, self.parts, self.changes = self.table.schema, [], []
        return self.write(rows, **measures)

    def revise(self, old: DataFrame, new: DataFrame) -> None:
        """Replace the ``old`` rows of a keyed table with ``new``, writing only the differences."""
        key = list(self.base.key)
        columns = self.schema.names
        self._fit(new)
        before_df = old.select(*key, struct(*columns).alias("_old"))
        joined_df = before_df.join(
            new.select(*columns, struct(*columns).alias("_new")), key, "full"
        )
        diff_df = joined_df.filter("NOT _old <=> _new")
        self._write_changes(diff_df.selectExpr(*columns, "_new IS NULL AS _gone"))

    def take_out(self, low: Any, high: Any = None) -> DataFrame:
        """Remove parts overlapping a ``grows_by`` range from the draft and return all their rows."""
        removed_parts = [part for part in self.parts if part.overlaps(low, high)]
        self.parts = [part for part in self.parts if part not in removed_parts]
        return self.table.scan(self.schema, removed_parts)

    def changed_share(self) -> float:
        """Return the estimated size ratio of pending changes to base data."""
        part_groups = (self.changes, self.parts)
        sizes = [
            estimate_size_bytes(self.table.scan(self.schema, parts))
            for parts in part_groups
        ]
        return sizes[0] / max(sizes[1], 1)

    def mark(self, **marks: Any) -> None:
        """Set progress marks to be committed with the data."""
        self.marks.update(
            {name: _to_json_value(value) for name, value in marks.items()}
        )

    def publish(self, **marks: Any) -> None:
        """Commit the draft as the table's next version, or raise ``PublishConflict``."""
        self.mark(**marks)
        if len(self.changes) > MAX_CHANGES:
            self._merge_changes()
        if len(self.parts) > MAX_PARTS:
            self._merge_smallest_parts()
        manifest = {
            "writer": uuid4().hex,
            "schema": self.schema.jsonValue(),
            "key": self.base.key,
            "marks": self.marks,
            "parts": self.parts,
            "changes": self.changes,
        }
        version_path = f"_versions/{self.base.number + 1}"
        if not self.table.folder.create_once(
            version_path, _MANIFEST, json.dumps(manifest)
        ):
            raise PublishConflict(
                f"{self.table.location}/{version_path} is already taken"
            )

    def _write_changes(self, rows: DataFrame) -> None:
        """Stage one change per key: a delete if ``_gone`` is true, otherwise an upsert."""
        start_index = len(self.changes)
        self.write_apart(rows, F.col("_gone"), self)
        self.changes[start_index:] = [
            part._replace(is_deletion=part.location.endswith("apart=true"))
            for part in self.changes[start_index:]
        ]

    def _merge_changes(self) -> None:
        if self.changed_share() >= COMPACTION_RATIO:
            df, sort_expr = self.read(), self.table.grows_by
            self.replace(df.sortWithinPartitions(expr(sort_expr)) if sort_expr else df)
            return
        changes_df = union_all(
            self.table.layer(self.schema, [part]).withColumn("_layer", lit(index))
            for index, part in enumerate(self.changes)
        )
        self.changes = []
        self._write_changes(
            latest_per_key(changes_df, self.base.key, ["_layer"]).drop("_layer")
        )

    def _merge_smallest_parts(self) -> None:
        """Compact only adjacent parts to keep ranges narrow. Treat unknown sizes as very large."""
        width = max(MAX_PARTS // 8, 2)
        sizes = [part.rows or 2**63 for part in self.parts]
        start = min(range(len(sizes) - width), key=lambda i: sum(sizes[i : i + width]))
        parts_to_merge = self.parts[start : start + width]
        trailing_parts = self.parts[start + width :]
        self.parts = self.parts[:start]
        self.write(self.table.scan(self.schema, parts_to_merge))
        self.parts += trailing_parts

    def _fit(self, rows: DataFrame) -> None:
        self.schema = self.schema or rows.schema
        require_schema(rows.schema, self.schema, allow_extra=True)

    def _range(self, condition: Column) -> dict[str, Column]:
        if not self.table.grows_by:
            return {}
        value = when(condition, expr(self.table.grows_by))
        return {"low": F.min(value), "high": F.max(value)}

    def _list(self, location: str, metrics: Mapping[str, Any]) -> list[Part]:
        if not metrics["rows"]:
            return []
        part = Part(
            location,
            _to_json_value(metrics.get("low")),
            _to_json_value(metrics.get("high")),
            metrics["rows"],
        )
        (self.changes if self.base.key and self.parts else self.parts).append(part)
        return [part]


def _extends_version(version: Version, base: Version) -> bool:
    """Return whether ``version`` only appends changes to ``base``."""
    has_base_changes = list(version.changes[: len(base.changes)]) == list(base.changes)
    return list(version.parts) == list(base.parts) and has_base_changes


def _to_json_value(value: Any) -> Any:
    """Serialize dates as ISO strings, which preserve sort order."""
    return value.isoformat() if isinstance(value, date) else value
