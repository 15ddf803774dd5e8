"""Tests for catalog tables, versioned tables and shared storage."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from quire.operators.changes import filter_newer_changes
from quire.operators.ingestion import ChunkTable
from quire.session import session_settings
from quire.sources.buckets import BUCKET_COLUMN, get_bucket_count, get_bucket_ids
from quire.sources.catalog import Namespace
from quire.sources.storage import (
    Location,
    materialize,
    new_storage_path,
    get_shared_root,
)
from quire.sources.tables import SCHEMAS
from quire.sources.versioned import VersionedTable
from tests.odd_tables import START
from tests.support import assert_rows, create_df, get_physical_plan
from tests.word_builder import text_docx

CHANGE_SCHEMA = "id int, value string, seq int, deleted boolean"


def inject_failure(df):
    return df.filter(expr("assert_true(rand() < 0, 'stopped midway') IS NULL"))


def get_current_namespace(spark):
    return spark.catalog.currentCatalog(), spark.catalog.currentDatabase()


def test_storage_paths_are_under_configured_shared_root(spark):
    assert new_storage_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x_"
    )


def test_materialize_uses_checkpoint_dir_set_at_runtime(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert_rows(materialize(spark.range(1)), [(0,)])
    assert list(tmp_path.glob("*/rdd-*"))


def test_cluster_requires_checkpoint_dir():
    for master in ("yarn", "local-cluster[2,1,1024]"):
        fake_spark = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_root(fake_spark)


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, f"{tmp_path}/a/文書.json")
    file.create_text("一")
    with pytest.raises(FileExistsError):
        file.create_text("二")
    assert file.read_text() == "一"


def test_save_overwrites_table_only_with_replace(spark):
    namespace = Namespace.fresh(spark)
    original_namespace = get_current_namespace(spark)
    namespace.save(spark.range(1), "other")
    namespace.save(spark.range(2), "chunks")
    with pytest.raises(ValueError, match="already exists"):
        namespace.save(spark.range(3), "chunks")
    assert_rows(namespace.save(spark.range(2), "chunks", replace=True), [(0,), (1,)])
    assert_rows(
        namespace.save(
            spark.range(1).selectExpr("'a' AS text"), "chunks", replace=True
        ),
        [("a",)],
    )
    assert_rows(Namespace(spark, namespace.schema).table("other"), [(0,)])
    assert get_current_namespace(spark) == original_namespace


def test_save_replaces_table_in_different_format(spark):
    namespace = Namespace.fresh(spark)
    with namespace.as_default():
        spark.range(5).write.format("json").saveAsTable("chunks")
    assert_rows(namespace.save(spark.range(1), "chunks", replace=True), [(0,)])


def test_failed_replace_preserves_existing_table(spark, tmp_path):
    namespace = Namespace(spark, "awkward_place", location=f"{tmp_path}/it's 文書 100%")
    original_namespace = get_current_namespace(spark)
    namespace.save(spark.range(1), "chunks")
    with pytest.raises(Exception, match="stopped midway"):
        namespace.save(inject_failure(spark.range(5)), "chunks", replace=True)
    assert_rows(namespace.table("chunks"), [(0,)])
    assert_rows(
        namespace.upsert(spark.range(1, 2), "chunks", spark.range(1, 2)), [(0,), (1,)]
    )
    assert get_current_namespace(spark) == original_namespace and [
        path.name for path in tmp_path.iterdir()
    ] == ["it's 文書 100%"]


@pytest.mark.parametrize(
    "name", ["", "a-b", "a.b", "a`b", "x; DROP TABLE y", "文書", "_hidden"]
)
def test_rejects_invalid_schema_and_table_names(spark, name):
    with pytest.raises(ValueError, match="invalid schema name"):
        Namespace(spark, name)
    with pytest.raises(ValueError, match="invalid table name"):
        Namespace(spark, "never_created").save(spark.range(1), name)
    assert not spark.catalog.databaseExists("never_created")


def test_rejects_unknown_catalog_before_writing(spark, tmp_path):
    original_namespace = get_current_namespace(spark)
    with pytest.raises(Exception, match="CATALOG_NOT_FOUND"):
        Namespace(spark, "never_created", "no_such_catalog", str(tmp_path)).save(
            spark.range(1), "chunks"
        )
    assert get_current_namespace(spark) == original_namespace and not list(
        tmp_path.iterdir()
    )


def test_readers_see_only_committed_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    first_version_df = table.read(table.publish(spark.range(2)))
    with pytest.raises(Exception, match="stopped midway"):
        table.upsert(inject_failure(spark.range(9)), ["id"])
    staged_manifest = table.stage(spark.range(5, 6))
    assert_rows(VersionedTable(spark, str(tmp_path)).read(), [(0,), (1,)])
    assert table.commit(staged_manifest) == 2
    assert_rows(table.read(), [(5,)])
    assert_rows(first_version_df, [(0,), (1,)])
    with pytest.raises(LookupError):
        table.read(3)


def test_stale_upsert_fails_without_overwriting_concurrent_commit(
    spark, tmp_path, monkeypatch
):
    stale_writer = VersionedTable(spark, str(tmp_path))
    concurrent_writer = VersionedTable(spark, str(tmp_path))
    stale_writer.publish(spark.range(1))
    concurrent_writer.upsert(spark.range(1, 2), ["id"])
    monkeypatch.setattr(stale_writer, "latest_version", lambda: 1)
    with pytest.raises(FileExistsError):
        stale_writer.upsert(spark.range(2, 3), ["id"])
    assert_rows(concurrent_writer.read(), [(0,), (1,)])


def test_new_reader_finds_latest_version(spark, tmp_path):
    for version in range(1, 20):
        assert VersionedTable(spark, str(tmp_path)).note(seen=version) == version
        assert VersionedTable(spark, str(tmp_path)).properties() == {"seen": version}


@pytest.mark.parametrize("base_rows", [1, 20_000])
def test_compaction_preserves_tombstones(spark, tmp_path, base_rows):
    table = VersionedTable(spark, str(tmp_path), max_patches=2)
    table.publish(
        spark.range(base_rows, numPartitions=1).selectExpr(
            "int(id)", "md5(string(id)) AS value", "0 AS seq"
        )
    )
    batches = [
        [(0, None, 5, True), (-1, "a", 1, False), (-1, "b", 1, False)],
        [(-1, "c", 2, False), (-2, "d", 2, False)],
        [(-2, "late", 1, False), (-3, "e", 1, False)],
        [(0, "late", 4, False)],
    ]
    for batch in batches:
        table.upsert(
            filter_newer_changes(
                table, create_df(spark, batch, CHANGE_SCHEMA), ["id"], ["seq"]
            ),
            ["id"],
        )
        assert len(table.manifest().patches) <= 2
    assert (table.manifest().base == table.manifest(1).base) == (base_rows > 1)
    table.compact()
    table.compact()
    assert "Join" not in get_physical_plan(table.read())
    assert filter_newer_changes(
        table, create_df(spark, batches[-1], CHANGE_SCHEMA), ["id"], ["seq"]
    ).isEmpty()
    assert_rows(
        table.read().filter("id <= 0"), [(-1, "c", 2), (-2, "d", 2), (-3, "e", 1)]
    )
    assert table.read().count() == base_rows + 2


def test_filter_newer_changes_pushes_down_sequence_predicate(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(
        create_df(
            spark, [(1, "a", None), (2, "b", 3), (3, "c", 5)], CHANGE_SCHEMA
        ).drop("deleted")
    )
    table.upsert(create_df(spark, [(4, None, 9, True)], CHANGE_SCHEMA), ["id"])
    newer_df = filter_newer_changes(
        table,
        create_df(spark, [(n, "new", 5, False) for n in range(1, 5)], CHANGE_SCHEMA),
        ["id"],
        ["seq"],
    )
    assert (
        get_physical_plan(newer_df).count("GreaterThanOrEqual(seq,5)")
        == get_physical_plan(newer_df).count("FileScan")
        == 2
    )
    assert_rows(newer_df.select("id"), [(1,), (2,)])
    with_null_seq_df = create_df(
        spark, [(2, "undated", None, False), (3, "new", 7, False)], CHANGE_SCHEMA
    )
    assert_rows(
        filter_newer_changes(table, with_null_seq_df, ["id"], ["seq"]).select("id"),
        [(3,)],
    )


def corrupt_other_buckets(root, df, column):
    """Corrupt the Parquet files outside the bucket that ``df`` maps to, so any read of them fails."""
    [bucket_id] = get_bucket_ids(df, column, get_bucket_count(df.sparkSession))
    original_files = {file: file.read_bytes() for file in root.rglob("*.parquet")}
    other_bucket_files = [
        file
        for file in original_files
        if file.parent.name != f"{BUCKET_COLUMN}={bucket_id}"
    ]
    for file in other_bucket_files:
        file.write_bytes(b"x" * len(original_files[file]))
    assert other_bucket_files
    return f"{BUCKET_COLUMN}={bucket_id}", original_files


def test_single_key_upsert_reads_and_writes_one_bucket(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), bucket_by="id")
    change_df = create_df(spark, [(7, "new", 2, False)], CHANGE_SCHEMA)
    table.publish(spark.range(200).selectExpr("int(id)", "'old' AS value", "0 AS seq"))
    table.upsert(
        spark.range(100).selectExpr("int(id)", "'later' AS value", "1 AS seq"), ["id"]
    )
    bucket_dir, original_files = corrupt_other_buckets(tmp_path, change_df, "id")
    table.upsert(filter_newer_changes(table, change_df, ["id"], ["seq"]), ["id"])
    assert {
        file.parent.name
        for file in tmp_path.rglob("*.parquet")
        if file not in original_files
    } == {bucket_dir}
    assert_rows(table.read(among=change_df.select("id")), [(7, "new", 2)])


def test_upload_touches_one_bucket_and_stale_upload_is_ignored(spark, tmp_path):
    files_df = create_df(
        spark,
        [(f"{n}.docx", START, 1, text_docx("old")) for n in range(30)],
        SCHEMAS["word_files"],
    )
    table = ChunkTable(
        Namespace(spark, "one_bucket", location=f"{tmp_path}/it's 文書 100%")
    )

    def make_upload_df(minutes, text):
        row = (
            minutes,
            "7.docx",
            "put",
            START + timedelta(minutes=minutes),
            START,
            text_docx(text),
        )
        return create_df(spark, [row], SCHEMAS["file_events"])

    table.ingest(files_df)
    bucket_dir, original_files = corrupt_other_buckets(
        tmp_path, make_upload_df(9, "newer"), "path"
    )
    table.apply(make_upload_df(9, "newer"), files_df)
    assert {
        file.parent.name
        for file in tmp_path.rglob("*.parquet")
        if file not in original_files
    } == {bucket_dir}
    for file, content in original_files.items():
        file.write_bytes(content)
    # Simulate a restart without a metastore: catalog entries are lost, but data files remain.
    for name in (table.name, table.quarantine_name, table.events_name):
        spark.sql(f"DROP TABLE one_bucket.{name}")
    assert table.exists()
    assert_rows(
        table.refresh(make_upload_df(5, "late"), files_df).select("status").distinct(),
        [("unchanged",)],
    )
    assert_rows(
        table.namespace.table(table.name).select("content"),
        [("old",)] * 29 + [("newer",)],
    )
