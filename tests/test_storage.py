"""Tests for versioned tables, the ledger of ingested files, and the scratch directory."""

import gzip
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stargauge import scratch
from stargauge.sources import versioned
from stargauge.sources.ledger import ChangedFileError, new_files
from stargauge.sources.lines import read_lines
from stargauge.sources.versioned import DELETED, VersionedTable
from tests.support import assert_rows_equal, create_df, collect_rows, write_file

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize(
    "bucket_bytes", [10**9, 200], ids=["one bucket", "several buckets"]
)
def test_upserts_are_merged_on_read_and_compacted(
    spark, tmp_path, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(versioned, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
    batches = [
        [("a", 1, False), ("b", 1, False), (None, 1, False)],
        [("a", 9, False), ("b", None, True)],
        [("a", None, False), ("b", 3, False), (None, None, True)],
        [("a", 0, True), ("c", 4, False)],
    ]
    expected = {}
    for changes in batches:
        changes_df = create_df(spark, changes, f"{KEY_VALUE_SCHEMA}, {DELETED} boolean")
        VersionedTable(spark, str(tmp_path)).upsert(changes_df, ["key"])
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        table = VersionedTable(spark, str(tmp_path))
        assert_rows_equal(table.read(), expected.items())
        matched_df = table.read(create_df(spark, [("b",), (None,)], "key string"))
        assert_rows_equal(
            matched_df, [row for row in expected.items() if row[0] in ("b", None)]
        )
    unused = table.unused_folders()
    assert len(unused) >= 4
    assert not any(
        f"{folder}/" in file for folder in unused for file in table.read().inputFiles()
    )


def test_single_key_lookup_and_upsert_touch_only_one_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "BUCKET_BYTES", 10_000)
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 1)
    table = VersionedTable(spark, str(tmp_path))
    table.replace(
        create_df(spark, [(str(n), n) for n in range(20_000)], KEY_VALUE_SCHEMA),
        keys=["key"],
    )
    original_files = set(table.read().inputFiles())
    matched_df = table.read(create_df(spark, [("7",)], "key string"))
    assert_rows_equal(matched_df, [("7", 7)])
    assert len(original_files) >= 10 and len(matched_df.inputFiles()) == 1

    for value in (-1, -2):
        table.upsert(create_df(spark, [("7", value)], KEY_VALUE_SCHEMA), ["key"])
    updated_df = VersionedTable(spark, str(tmp_path)).read()
    assert original_files - set(updated_df.inputFiles()) == set(matched_df.inputFiles())
    assert len(updated_df.inputFiles()) == len(original_files)
    assert_rows_equal(
        updated_df, [(str(n), -2 if n == 7 else n) for n in range(20_000)]
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), {"step": 1})
    failing_df = table.read().withColumn(
        "value", F.raise_error(F.col("key")).cast("int")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, {"step": 2})

    reopened = VersionedTable(spark, str(tmp_path))
    assert reopened.last_note() == {"step": 1}
    assert_rows_equal(reopened.read(), [("a", 1)])
    reopened.replace(create_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert_rows_equal(reopened.read(), [("b", 2)])


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.append(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(FileExistsError):
        second_writer.append(create_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))


def test_ledger_tracks_files_by_path_and_rejects_modified_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))

    def ingest_files(folder, contents):
        for name, text in contents.items():
            write_file(tmp_path / folder / name, text)
        pending = new_files(table, str(tmp_path / folder))
        table.append(create_df(spark, [], KEY_VALUE_SCHEMA), pending.files)
        return sorted(Path(path).name for path, *_ in collect_rows(pending.files))

    assert ingest_files("first day", {"a.txt": "1\n", "b.txt": "1\n"}) == [
        "a.txt",
        "b.txt",
    ]
    assert ingest_files("second day", {"a.txt": "1\n"}) == ["a.txt"]
    table.compact()
    assert ingest_files("first day", {"a.txt": "1\n"}) == []
    with pytest.raises(ChangedFileError, match="a.txt"):
        ingest_files("first day", {"a.txt": "3\n"})


def test_reads_new_files_with_glob_characters_in_names(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    input_dir = tmp_path / "in box"
    write_file(input_dir / "a1.txt", "old\n")
    table.append(
        create_df(spark, [], KEY_VALUE_SCHEMA), new_files(table, str(input_dir)).files
    )
    names = ["a[1].txt", "a*.txt", "{a1,b}.txt", "50%25 é+.txt"]
    for name in names:
        write_file(input_dir / name, name)
    lines = new_files(table, str(input_dir)).read(read_lines)
    assert_rows_equal(lines.select("line"), [(name,) for name in names])


def test_ingested_files_are_not_reopened(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    old_file = tmp_path / "inbox" / "old.txt.gz"

    def write_with_fixed_mtime(content):
        old_file.write_bytes(content)
        os.utime(old_file, (1e9, 1e9))

    old_file.parent.mkdir()
    write_with_fixed_mtime(gzip.compress(b"old\n"))
    table.append(
        create_df(spark, [], KEY_VALUE_SCHEMA),
        new_files(table, str(old_file.parent)).files,
    )
    # Corrupt the file so that any read would fail, keeping its size and mtime unchanged.
    write_with_fixed_mtime(b"?" * old_file.stat().st_size)
    write_file(old_file.parent / "new.txt", "new\n")
    assert_rows_equal(
        new_files(table, str(old_file.parent)).read(read_lines).select("line"),
        [("new",)],
    )


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = scratch.IterationCheckpoint("numbers")
    initial_df = checkpoint.store(spark.range(3))
    files = [Path(file.removeprefix("file://")) for file in initial_df.inputFiles()]
    assert_rows_equal(checkpoint.store(initial_df.filter("id > 1")), [(2,)])
    assert files and not any(file.exists() for file in files)


def test_materialize_writes_to_configured_scratch_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert all(
        path.startswith(f"file://{shared_dir}/")
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_scratch_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
