"""Write and scan WARC web archives (ISO 28500) with one gzip member per record.

Tasks stream files through Arrow filesystems, holding one record in memory rather than a whole file.
Files are the unit of work, and by convention are limited to about a gigabyte.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.llm.shuffles import materialize_and_free_shuffles
from loadloom.sources.task_files import BUFFER_BYTES, resolve_filesystem, published

WARC_SUFFIX = ".warc.gz"
RECORD_SCHEMA = "file string, offset long, length long, digest binary, target_uri string, fault string"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 13
_RECORDS_PER_BATCH = 4096


class ArchiveRange(NamedTuple):
    """A byte range holding a record or unreadable data. ``fault`` is null for a valid record."""

    offset: int
    length: int
    digest: bytes
    target_uri: str | None
    fault: str | None


def write_archive(
    pages: DataFrame, archive_dir: str, captured_at: datetime
) -> DataFrame:
    """Write ``(page_id, url, html)`` as resource records, and return each ``file`` with its size.

    Each non-empty partition becomes one file that is visible only once complete, so task retries
    are safe. Null html is stored as empty, a page without a URL uses its record id as the target
    URI, and duplicate rows produce duplicate records.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page.as_py() for batch in batches for page in batch.to_struct_array())
        for first_row in rows:
            file_name = f"pages-{TaskContext.get().partitionId():06d}{WARC_SUFFIX}"
            records = (_record(**page, date=date) for page in chain([first_row], rows))
            members = (zlib.compress(record, 1, _GZIP_FORMAT) for record in records)
            with published(archive_dir, file_name) as stream:
                n_bytes = sum(map(stream.write, members))
            yield pa.record_batch({"file": [file_name], "n_bytes": [n_bytes]})

    content = pages.select("page_id", "url", F.col("html").cast("binary"))
    return materialize_and_free_shuffles(
        content.mapInArrow(write_partition, "file string, n_bytes long"),
        "archive-files",
    )


def list_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the ``file`` name and ``uri`` of each archive, packed into partitions by file size."""
    file_system, path = resolve_filesystem(archive_dir)
    if file_system.get_file_info(path).type == fs.FileType.NotFound:
        return spark.createDataFrame([], "file string, uri string")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{WARC_SUFFIX}")
        .load(archive_dir)
    )
    return files.selectExpr("_metadata.file_name AS file", "_metadata.file_path AS uri")


def open_file(uri: str) -> BinaryIO:
    """Open a URI returned by ``list_files`` for buffered reading."""
    file_system, path = resolve_filesystem(uri)
    return io.BufferedReader(file_system.open_input_file(path), BUFFER_BYTES)


def scan_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each file's byte ranges as ``RECORD_SCHEMA`` rows. A missing directory yields none."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(file_info["uri"]) as stream:
                for ranges in batched(scan_file(stream), _RECORDS_PER_BATCH):
                    file_names = [file_info["file"]] * len(ranges)
                    yield pa.record_batch([file_names, *zip(*ranges)], schema=schema)

    return list_files(spark, archive_dir).mapInArrow(scan_partition, RECORD_SCHEMA)


def scan_file(stream: BinaryIO) -> Iterator[ArchiveRange]:
    """Split a file into contiguous ranges. Corrupt ranges end at the next readable gzip member."""
    offset, size = 0, stream.seek(0, io.SEEK_END)
    while offset < size:
        byte_range = _read_member(stream, offset)
        if byte_range is None:
            starts = (
                pos
                for pos in _find_gzip_offsets(stream, offset)
                if _read_member(stream, pos)
            )
            end = next(starts, size)
            byte_range = ArchiveRange(
                offset,
                end - offset,
                _hash_byte_range(stream, offset, end),
                None,
                "unreadable",
            )
        yield byte_range
        offset += byte_range.length


class _RecordValidator:
    """Incrementally validates a record's block against the length and digest in its header."""

    def __init__(self) -> None:
        self.header: dict[str, str] = {}
        self._pending = b""
        self._block_hash = None
        self._n_missing = 0

    def update(self, data: bytes) -> None:
        """Consume the next chunk of decompressed bytes."""
        if self._block_hash is None:
            header_bytes, separator, data = (self._pending + data).partition(
                _BLANK_LINE
            )
            self._pending = b"" if separator else header_bytes[:_MAX_HEADER_BYTES]
            if not separator:
                return
            self._begin_block(header_bytes.decode(errors="replace"))
        block = data[: self._n_missing]
        trailer = data[self._n_missing :]
        self._block_hash.update(block)
        self._n_missing -= len(block)
        self._pending = (self._pending + trailer)[: len(_BLANK_LINE) + 1]

    def fault(self) -> str | None:
        """Return the validation error, if any. Call only after consuming the whole record."""
        if (
            not self.header.get("content-length", "").isdecimal()
            or self._pending != _BLANK_LINE
        ):
            return "malformed"
        algorithm, _, declared = (
            self.header.get("warc-block-digest", "").lower().partition(":")
        )
        digest = self._block_hash.digest()
        encodings = digest.hex(), base64.b32encode(digest).decode().lower().rstrip("=")
        is_mismatch = (
            algorithm == self._block_hash.name and declared.rstrip("=") not in encodings
        )
        return "wrong_digest" if is_mismatch else None

    def _begin_block(self, header_text: str) -> None:
        version, *lines = header_text.split("\r\n")
        fields = (line.partition(":") for line in lines if version.startswith("WARC/"))
        self.header = {name.lower(): value.strip() for name, _, value in fields}
        length = self.header.get("content-length", "")
        self._n_missing = int(length) if length.isdecimal() else 0
        is_sha1 = self.header.get("warc-block-digest", "").lower().startswith("sha1:")
        self._block_hash = hashlib.sha1() if is_sha1 else hashlib.sha256()


def _read_member(stream: BinaryIO, offset: int) -> ArchiveRange | None:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    member_hash = hashlib.sha256()
    validator = _RecordValidator()
    stream.seek(offset)
    while not decompressor.eof:
        data = stream.read(_READ_BYTES)
        if not data:
            return None
        try:
            validator.update(decompressor.decompress(data))
        except zlib.error:
            return None
        member_hash.update(data[: len(data) - len(decompressor.unused_data)])
    length = stream.tell() - len(decompressor.unused_data) - offset
    target_uri = validator.header.get("warc-target-uri")
    return ArchiveRange(
        offset, length, member_hash.digest(), target_uri, validator.fault()
    )


def _find_gzip_offsets(stream: BinaryIO, offset: int) -> Iterator[int]:
    """Yield the offsets after ``offset`` at which a gzip member could start."""
    for start in range(offset + 1, stream.seek(0, io.SEEK_END), _READ_BYTES):
        stream.seek(start)
        data = stream.read(_READ_BYTES + len(_GZIP_MAGIC) - 1)
        yield from (start + match.start() for match in re.finditer(_GZIP_MAGIC, data))


def _hash_byte_range(stream: BinaryIO, start: int, end: int) -> bytes:
    digest = hashlib.sha256()
    stream.seek(start)
    for offset in range(start, end, BUFFER_BYTES):
        digest.update(stream.read(min(BUFFER_BYTES, end - offset)))
    return digest.digest()


def _record(
    page_id: int | None, url: str | None, html: bytes | None, date: str
) -> bytes:
    block = html or b""
    digest = hashlib.sha256(block).hexdigest()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url} {digest}").urn
    target_uri = re.sub(
        r"[\s\x00-\x1f]", lambda match: quote(match[0]), url or record_id
    )
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + block + _BLANK_LINE
