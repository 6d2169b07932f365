"""Tests for versioned tables: atomic publishing, upserts, compaction and range reads."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, raise_error

from filmloom import schemas
from filmloom.session import run_concurrently
from filmloom.storage import table as table_module
from filmloom.storage.scratch import materialize, get_shared_folder, tidy_scratch
from filmloom.storage.table import PublishConflict, SchemaMismatch
from tests.support import create_df, to_sorted_tuples

ITEM_SCHEMA = schemas.struct(k=schemas.INT, v=schemas.STRING)


@pytest.fixture
def items(spark):
    return lambda *rows: create_df(spark, ITEM_SCHEMA, rows)


@pytest.fixture
def table(warehouse):
    return warehouse.table("raw.items", ITEM_SCHEMA, ["k"])


def test_missing_table_reads_empty_if_declared_and_raises_otherwise(warehouse, table):
    assert table.read().schema == ITEM_SCHEMA and table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.read("raw.items")


def test_upsert_keeps_latest_values_and_compaction_preserves_rows(
    warehouse, table, items
):
    table.upsert(items((1, "a"), (2, "b"), (3, "it's")))
    table.upsert(items((2, "x"), (4, "d")))
    table.upsert(items((2, None), (1, "y")))
    expected = [(1, "y"), (2, None), (3, "it's"), (4, "d")]
    assert to_sorted_tuples(warehouse.read("raw.items")) == expected
    assert table.head().parts == table.version(1).parts
    table.compact()
    assert to_sorted_tuples(table.read()) == expected and not table.head().changes


def test_pending_upserts_do_not_exceed_max_changes(table, items, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_CHANGES", 2)
    for i in range(6):
        table.upsert(items((i, "own"), (-1, f"v{i}")))
    versions = table.versions()
    assert max(len(version.changes) for version in versions) == 2
    all_versions_df = table.read_versions(versions).select(
        explode("versions"), "k", "v"
    )
    expected = [
        (v.number, *row) for v in versions for row in to_sorted_tuples(table.read(v))
    ]
    assert to_sorted_tuples(all_versions_df) == expected
    assert to_sorted_tuples(table.read()) == [
        (-1, "v5"),
        *[(i, "own") for i in range(6)],
    ]


def test_small_changes_and_deletes_merge_without_rewrite(
    spark, table, items, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_CHANGES", 3)
    table.upsert(spark.range(20_000).selectExpr("int(id) AS k", "md5(string(id)) AS v"))
    for new_rows in ([(0, "a"), (1, "a")], [(0, "b")], [(0, "b"), (2, "c")]):
        draft = table.draft()
        draft.revise(draft.read().filter("k < 3"), items(*new_rows))
        draft.publish()
        assert to_sorted_tuples(table.read().filter("k < 3")) == new_rows
    assert (
        table.head().parts == table.version(1).parts and len(table.head().changes) == 3
    )
    assert to_sorted_tuples(table.written_since(table.version(3))) == [(2, "c")]
    versions_df = (
        table.read_versions(table.versions())
        .filter("k = 2")
        .select(explode("versions"))
    )
    assert to_sorted_tuples(versions_df) == [(1,), (4,)]


def test_empty_upsert_does_not_publish_new_version(table, items):
    table.upsert(items((1, "a")))
    table.upsert(items())
    assert table.head().number == 1


@pytest.mark.parametrize("layout", ["k int", "k long, v string"])
def test_upsert_rejects_mismatched_schema(spark, table, layout):
    with pytest.raises(SchemaMismatch):
        table.upsert(create_df(spark, layout, []))


def test_reads_are_isolated_from_drafts_and_later_versions(table, items):
    table.upsert(items((1, "a")))
    original_df, draft = table.read(), table.draft()
    draft.replace(items((2, "b")))
    assert to_sorted_tuples(table.read()) == [(1, "a")]
    draft.publish(step=1)
    assert (to_sorted_tuples(original_df), to_sorted_tuples(table.read())) == (
        [(1, "a")],
        [(2, "b")],
    )


def test_failed_write_leaves_table_unchanged(table, items):
    table.upsert(items((1, "a")))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            items((2, "b")).withColumn("v", raise_error("on purpose").cast("string"))
        )
    assert to_sorted_tuples(table.read()) == [(1, "a")]


def test_exactly_one_concurrent_publish_succeeds(spark, table):
    def make_publish_task(draft, writer_name):
        def publish():
            try:
                draft.publish(winner=writer_name)
            except PublishConflict:
                return None
            return writer_name

        return publish

    for _ in range(25):
        results = run_concurrently(
            spark, *[make_publish_task(table.draft(), name) for name in "abcd"]
        )
        assert [name for name in results if name] == [table.head().marks["winner"]]
    assert table.head().number == 25


def test_draft_step_skips_steps_up_to_last_published(table):
    table.draft_step("week", 2).publish()
    assert table.draft_step("week", 1) is None and table.draft_step("week", 2) is None
    assert table.draft_step("week", 3) is not None


def test_range_read_prunes_non_overlapping_parts(warehouse, items):
    draft = warehouse.table("raw.log", ITEM_SCHEMA, grows_by="k").draft()
    draft.write_apart(
        items((1, "a"), (2, "b"), (8, "c"), (9, "d")), col("k") > 5, draft
    )
    range_df = draft.read(low=9)
    assert to_sorted_tuples(range_df) == [(9, "d")]
    assert all("apart=true" in file for file in range_df.inputFiles())
    assert to_sorted_tuples(draft.take_out(9)) == [(8, "c"), (9, "d")]
    assert to_sorted_tuples(draft.read()) == [(1, "a"), (2, "b")]


def test_unused_folders_lists_expired_versions_and_abandoned_drafts(table, items):
    table.upsert(items((1, "a")))
    abandoned_draft = table.draft()
    abandoned_draft.write(items((2, "b")))
    table.replace(items((3, "c")))
    old_path = table.version(1).parts[0].location
    orphan_path = abandoned_draft.changes[0].location
    assert table.unused_folders(versions_kept=2) == [orphan_path]
    assert table.unused_folders(versions_kept=1) == sorted([old_path, orphan_path])
    with pytest.raises(ValueError):
        table.unused_folders(versions_kept=0)


def test_table_created_from_existing_files_does_not_modify_them(tmp_path, table, items):
    source_dir = tmp_path / "old files"
    items((1, "a"), (2, "b")).drop("v").write.parquet(str(source_dir))
    original_contents = {file: file.read_bytes() for file in source_dir.iterdir()}
    table.create(str(source_dir))
    table.upsert(items((2, "x")))
    table.compact()
    assert to_sorted_tuples(table.read()) == [(1, None), (2, "x")]
    assert {
        file: file.read_bytes() for file in source_dir.iterdir()
    } == original_contents


def test_materialize_writes_to_configured_checkpoint_dir(spark, items):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_shared_folder(spark) == checkpoint_dir
    files = materialize(items((1, "a"))).inputFiles()
    assert files and all(
        file.startswith(Path(checkpoint_dir).as_uri()) for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_cleanup_removes_only_data_materialized_in_context(spark, items):
    existing_df = materialize(items((1, "a")))
    scratch_dir = Path(get_shared_folder(spark), "filmloom")
    existing_paths = set(scratch_dir.iterdir())
    with tidy_scratch():
        materialize(items((2, "b")))
        (scratch_dir / "of-another-job").mkdir()
    assert set(scratch_dir.iterdir()) == existing_paths | {
        scratch_dir / "of-another-job"
    }
    assert to_sorted_tuples(existing_df) == [(1, "a")]
