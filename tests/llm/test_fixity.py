"""Tests for WARC archives and fixity audits. All pages and corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import shutil

import pytest

from loadloom.functions.time import utc
from loadloom.llm.__main__ import main
from loadloom.llm.fixity import MerkleForest
from loadloom.llm.warc import scan_archive, scan_file, write_archive
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import in_order, generate_text

SCHEMA = "page_id long, url string, html string, file string"
FIRST = "pages-000000.warc.gz"
SECOND = "pages-000001.warc.gz"
PAGES = [
    *[
        (n, f"https://example.org/{n}", generate_text(n, 200), "mine")
        for n in range(40)
    ],
    *[(40, "https://example.org/twice", "WARC/1.1\r\n\r\n\x1f", None)] * 2,
    (
        41,
        "https://example.org/a b\r\nContent-Length: 0",
        generate_text(41, 60_000),
        None,
    ),
    (42, "", "", None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    write_archive(
        make_df(spark, SCHEMA, PAGES).repartition(2), str(archive_dir), utc(2025, 1, 1)
    )
    return archive_dir


def scan_byte_ranges(data):
    return list(scan_file(io.BytesIO(data)))


def make_gzip_member(block, *header_fields):
    header = "\r\n".join(["WARC/1.0", *header_fields]).encode()
    return gzip.compress(header + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_each_page_is_written_as_one_valid_gzip_record(original):
    blocks = []
    for file in (FIRST, SECOND):
        data = (original / file).read_bytes()
        for record in scan_byte_ranges(data):
            member = data[record.offset : record.offset + record.length]
            assert (record.fault, record.digest) == (
                None,
                hashlib.sha256(member).digest(),
            )
            blocks.append(
                gzip.decompress(member).partition(b"\r\n\r\n")[2][:-4].decode()
            )
    assert sorted(blocks) == sorted(html or "" for _, _, html, _ in PAGES)


def test_scan_reports_each_fault_and_continues():
    sha1 = f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(b'abc').digest()).decode()}"
    valid_member = make_gzip_member(b"abc", "Content-Length: 3", sha1)
    segments = [
        (valid_member, None),
        (b"noise\x1f\x8b\x08noise", "unreadable"),
        (make_gzip_member(b"abd", "Content-Length: 3", sha1), "wrong_digest"),
        (make_gzip_member(b"abc", "Content-Length: 2"), "malformed"),
        (gzip.compress(b"no record"), "malformed"),
        (valid_member, None),
        (valid_member[:-3], "unreadable"),
    ]
    records = scan_byte_ranges(b"".join(data for data, _ in segments))
    assert [(r.length, r.fault) for r in records] == [
        (len(data), f) for data, f in segments
    ]


def test_identical_replicas_have_same_merkle_root_and_no_findings(
    spark, original, tmp_path
):
    replica_dirs = {
        "a": original,
        "b": shutil.copytree(original, tmp_path / "with space"),
    }
    scans = {
        name: scan_archive(spark, str(path)) for name, path in replica_dirs.items()
    }
    forest = MerkleForest.build(scans)
    assert forest.roots()["a"] == forest.roots()["b"] is not None
    assert forest.findings().collect() == []


def test_audit_locates_all_corruption_using_majority_vote(spark, original, tmp_path):
    dirs = {name: shutil.copytree(original, tmp_path / name) for name in "ab"}
    dirs["c"] = shutil.copytree(
        original, tmp_path / "c", ignore=shutil.ignore_patterns(SECOND)
    )
    data = (original / FIRST).read_bytes()
    _, bit_flipped, _, mtime_changed, *_, last = scan_byte_ranges(data)
    corrupted = bytearray(data)
    corrupted[bit_flipped.offset + bit_flipped.length // 2] ^= 1
    corrupted[mtime_changed.offset + 4] ^= 1
    (dirs["a"] / FIRST).write_bytes(corrupted)
    (dirs["b"] / FIRST).write_bytes(data[: last.offset])

    def make_finding(replica, file, record, kind, source):
        return (
            replica,
            file,
            record.offset,
            record.length,
            record.target_uri,
            kind,
            source,
        )

    missing_records = scan_byte_ranges((original / SECOND).read_bytes())
    scans = {name: scan_archive(spark, str(path)) for name, path in dirs.items()}
    assert collect_sorted_rows(
        MerkleForest.build(scans, range_bytes=2048).findings()
    ) == in_order(
        [
            make_finding("a", FIRST, bit_flipped, "unreadable", "b"),
            make_finding("a", FIRST, mtime_changed, "differs", "b"),
            make_finding("b", FIRST, last, "missing", "a"),
            *[
                make_finding("c", SECOND, record, "missing", "a")
                for record in missing_records
            ],
        ]
    )


def test_empty_input_produces_no_files_or_findings(spark, tmp_path):
    replica_dirs = {"a": f"{tmp_path}/a", "b": str(tmp_path)}
    assert write_archive(
        make_df(spark, SCHEMA, []), replica_dirs["a"], utc(2025, 1, 1)
    ).isEmpty()
    main(["audit", *replica_dirs.values(), "--output", f"{tmp_path}/findings"])
    assert spark.read.parquet(f"{tmp_path}/findings").collect() == []
