"""Tests for WARC archiving and fixity audits. All pages and archive corruption are synthetic."""

import gzip
import io
import shutil
from datetime import UTC, datetime

import pytest

from stargauge.llm.fixity import (
    audit_replicas,
    build_forest,
    locate_damage,
    find_suspect_records,
)
from stargauge.llm.tables import SCHEMAS
from stargauge.llm.warc import encode_record, scan_records, write_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_rows

DATE = datetime(2024, 1, 1, tzinfo=UTC)
RECORDS = [
    encode_record(f"<{n}>", None, random_text(n, 60).encode(), DATE) for n in range(300)
]
FINDING_COLUMNS = ("replica", "file", "offset", "status", "record_id", "repair_from")


def record_offset(index):
    return sum(map(len, RECORDS[:index]))


def flip_bit(record, offset=40):
    return record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]


def store(directory, name, records):
    (directory / name).parent.mkdir(parents=True, exist_ok=True)
    (directory / name).write_bytes(b"".join(records))


def test_pages_round_trip_through_identical_replicas(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\nContent-Length: 3\r\n\r\n",
        random_text(1, 300_000),
    ]
    rows = [(n, f"http://a.example/é {n}\r\n", html) for n, html in enumerate(bodies)]
    rows += [(None, None, "twice")] * 2
    pages = with_conflicting_columns(create_df(spark, rows, SCHEMAS["pages"]))
    replica_dirs = [tmp_path / "one copy", tmp_path / "100% two"]
    index = collect_rows(
        write_warc(pages, [str(path) for path in replica_dirs], DATE, 500_000)
    )
    actual = []
    for file, offset, length, page_id, _ in index:
        record = gzip.decompress(
            (replica_dirs[1] / file).read_bytes()[offset : offset + length]
        )
        actual.append((page_id, record.partition(b"\r\n\r\n")[2][:-4].decode()))
    assert sorted(actual, key=repr) == sorted(
        [(n, html or "") for n, _, html in rows], key=repr
    )
    assert len({row[-1] for row in index}) == len(rows)
    audit_df = audit_replicas(
        spark, [str(replica_dirs[0]), f"file://{replica_dirs[1]}"]
    )
    files = [
        (file.name, file.stat().st_size, "intact") for file in replica_dirs[0].iterdir()
    ]
    assert len(files) > 1
    assert_rows_equal(audit_df.select("file", "length", "status"), files)


def test_scan_covers_all_bytes_with_corruption_at_any_offset():
    for offset in range(len(RECORDS[1])):
        content = RECORDS[0] + flip_bit(RECORDS[1], offset) + RECORDS[2]
        scanned = list(scan_records(io.BytesIO(content), len(content)))
        assert [record.length for record in scanned] == [
            len(record) for record in RECORDS[:3]
        ]
        assert scanned[0].is_sound and scanned[2].record_id == "<2>"


@pytest.mark.parametrize("split_bytes", [1, 97, len(RECORDS[0]), 1000])
def test_split_scans_match_full_scan(split_bytes):
    content = b"".join(
        [*RECORDS[:2], flip_bit(RECORDS[2]), b"junk" * 300, *RECORDS[3:6], b"tail"]
    )
    stream, size = io.BytesIO(content), len(content)
    starts = range(0, size, split_bytes)
    actual = [
        record
        for start in starts
        for record in scan_records(stream, size, start, start + split_bytes)
    ]
    assert actual == list(scan_records(stream, size))


def test_splits_large_file_with_nested_archive_across_tasks(spark, tmp_path):
    nested = gzip.decompress(
        encode_record("<archive>", None, b"".join(RECORDS[50:90]), DATE)
    )
    store(
        tmp_path,
        "one.warc.gz",
        [*RECORDS[:9], gzip.compress(nested, 0), *RECORDS[9:30]],
    )
    unsplit, split = (
        build_forest(spark, [str(tmp_path)], split_bytes=n) for n in (1 << 20, 4000)
    )
    assert unsplit.records.count() == 31
    assert_rows_equal(split.records, collect_rows(unsplit.records))
    assert_rows_equal(split.levels[0], collect_rows(unsplit.levels[0]))


def test_audit_locates_each_corruption_type(spark, tmp_path):
    intact = RECORDS[:4]
    forged = encode_record("<3>", "http://a.example/3", b"forged", DATE)
    records_by_file = {
        "fine": intact,
        "deep/flipped": [intact[0], flip_bit(intact[1]), *intact[2:]],
        "forged": [*intact[:3], forged],
        "cut": [*intact[:2], intact[2][:50]],
        "gap": [*intact[:2], intact[3]],
        "tail": [*intact, b"junk"],
    }
    replica_dirs = [tmp_path / name for name in "abc"]
    for name, records in records_by_file.items():
        for path in replica_dirs:
            store(
                path, f"{name}.warc.gz", records if path == replica_dirs[0] else intact
            )
    for path in replica_dirs[:2]:
        store(path, "lost.warc.gz", intact[:1])
    expected = [
        ("deep/flipped", 1, "corrupt"),
        ("forged", 3, "altered"),
        ("cut", 2, "corrupt"),
    ]
    expected += [("cut", 3, "missing"), ("gap", 2, "altered"), ("gap", 3, "shifted")]
    assert_rows_equal(
        audit_replicas(spark, [str(path) for path in replica_dirs]).select(
            *FINDING_COLUMNS
        ),
        [
            *(
                (0, f"{name}.warc.gz", record_offset(n), status, f"<{n}>", 1)
                for name, n, status in expected
            ),
            (0, "tail.warc.gz", record_offset(4), "corrupt", None, None),
            (2, "lost.warc.gz", 0, "missing", "<0>", 0),
            (None, "fine.warc.gz", 0, "intact", None, None),
        ],
    )


@pytest.mark.parametrize("height", [1, 3])
def test_traverses_only_mismatched_merkle_branch(spark, tmp_path, height):
    store(tmp_path / "a", "one.warc.gz", RECORDS)
    store(tmp_path / "a", "two.warc.gz", RECORDS)
    shutil.copytree(tmp_path / "a", tmp_path / "b")
    store(
        tmp_path / "a",
        "two.warc.gz",
        [*RECORDS[:200], flip_bit(RECORDS[200]), *RECORDS[201:]],
    )
    forest = build_forest(
        spark, [str(tmp_path / "a"), str(tmp_path / "b")], 1024, 4, height
    )
    assert forest.levels[0].count() == 4
    assert find_suspect_records(forest).count() <= 6
    expected = (0, "two.warc.gz", record_offset(200), "corrupt", "<200>", 1)
    assert_rows_equal(locate_damage(forest).select(*FINDING_COLUMNS), [expected])


def test_empty_input_produces_no_files_or_findings(spark, tmp_path):
    replica_dirs = [str(tmp_path), str(tmp_path / "never made")]
    assert (
        collect_rows(
            write_warc(create_df(spark, [], SCHEMAS["pages"]), replica_dirs, DATE)
        )
        == []
    )
    assert collect_rows(audit_replicas(spark, replica_dirs)) == []
