"""Write pages to WARC files (ISO 28500) and recover records from corrupt files.

Files ending in ``.gz`` contain one gzip member per record; all others are uncompressed.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
)

from sheetmill import storage
from sheetmill.execution import materialize
from sheetmill.rendering.files import Folder

_GZIP_MAGIC = b"\x1f\x8b\x08"
_PLAIN_MAGIC = b"WARC/1."
_CRLF_CRLF = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_READ_CHUNK_BYTES = 1 << 14


def build_resource_record(
    key: Column, url: Column, html: Column, date: Column
) -> Column:
    """Serialize a page as a WARC resource record, with an ID derived from its key, URL and HTML.

    A null URL or HTML is treated as empty. Line breaks in the URL are percent-encoded.
    """
    block = coalesce(html, lit(""))
    target_uri = regexp_replace(coalesce(url, lit("")), r"[\r\n]", "%0A")
    digest = sha2(block, 256)
    header = format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:md5:%s>\r\nWARC-Date: %s\r\n"
        "WARC-Target-URI: %s\r\nWARC-Block-Digest: sha256:%s\r\n"
        "Content-Type: text/html\r\nContent-Length: %d\r\n\r\n",
        md5(concat_ws(" ", key, target_uri, digest)),
        date,
        target_uri,
        digest,
        octet_length(block),
    )
    return concat(header, block, lit(_CRLF_CRLF.decode())).cast("binary")


def write_archives(
    records: DataFrame, folder: str, max_bytes: int = 128 << 20
) -> DataFrame:
    """Write the ``record`` column to gzipped files and return each ``archive`` name and size.

    Each partition writes its own files, rolling over to a new one on reaching ``max_bytes``.
    """
    uri = storage.to_uri(records.sparkSession, str(folder))

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[bytearray]:
        content = bytearray()
        for record in (record for batch in batches for record in batch["record"]):
            content += gzip.compress(record.as_py(), compresslevel=6, mtime=0)
            if len(content) >= max_bytes:
                yield content
                content = bytearray()
        if content:
            yield content

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, content in enumerate(build_archives(batches)):
            name = f"{TaskContext.get().partitionId():06d}-{file_index:05d}.warc.gz"
            Folder(uri).write(name, content)
            yield pa.record_batch({"archive": [name], "n_bytes": [len(content)]})

    return materialize(
        records.select("record").mapInArrow(
            write_partition, "archive string, n_bytes bigint"
        )
    )


class RecordSpan(NamedTuple):
    """Byte range of a valid record or, without a ``record_id``, of corrupt data up to the next."""

    offset: int
    length: int
    record_id: str | None = None
    target_uri: str | None = None


class ArchiveReader:
    """Reader for an open WARC file that holds one record in memory at a time."""

    def __init__(self, stream: BinaryIO, is_compressed: bool) -> None:
        self._stream = stream
        self._is_compressed = is_compressed
        self._size = stream.seek(0, io.SEEK_END)

    def spans(self, start: int, end: int) -> Iterator[RecordSpan]:
        """Yield spans for the records starting in ``[start, end)`` and any corrupt data after each.

        A record is valid if its framing, checksum and block digest are correct. Ranges that cover
        the whole file yield spans that also cover it. An empty file yields one zero-length span.
        """
        offset = self._next_record(start, end if start else self._size)
        if start == 0 and (offset or not self._size):
            yield RecordSpan(0, offset)
        while offset < min(end, self._size):
            span = self._record_at(offset) or self._gap_at(offset)
            yield span
            offset += span.length
            if end <= offset < self._size and not self._record_at(offset):
                yield self._gap_at(offset)

    def digest(self, span: RecordSpan) -> bytes:
        """Return the SHA-256 digest of a span's raw stored bytes."""
        digest = hashlib.sha256()
        self._stream.seek(span.offset)
        for remaining in range(span.length, 0, -_READ_CHUNK_BYTES):
            digest.update(self._stream.read(min(remaining, _READ_CHUNK_BYTES)))
        return digest.digest()

    def _gap_at(self, offset: int) -> RecordSpan:
        return RecordSpan(offset, self._next_record(offset + 1, self._size) - offset)

    def _next_record(self, start: int, end: int) -> int:
        """Return the offset of the first valid record in ``[start, end)``, or ``end`` if none."""
        magic = _GZIP_MAGIC if self._is_compressed else _PLAIN_MAGIC
        for offset in range(start, end, _READ_CHUNK_BYTES):
            self._stream.seek(offset)
            window = self._stream.read(
                min(_READ_CHUNK_BYTES, end - offset) + len(magic) - 1
            )
            pos = -1
            while (pos := window.find(magic, pos + 1)) >= 0:
                if self._record_at(offset + pos):
                    return offset + pos
        return end

    def _record_at(self, offset: int) -> RecordSpan | None:
        self._stream.seek(offset)
        try:
            if self._is_compressed:
                content = _decompress_member(self._stream)
                fields = _read_record(io.BytesIO(content), len(content))
            else:
                fields = _read_record(self._stream, self._size)
            length = self._stream.tell() - offset
            return RecordSpan(
                offset, length, fields["warc-record-id"], fields.get("warc-target-uri")
            )
        except (KeyError, ValueError, zlib.error):
            return None


def _decompress_member(stream: BinaryIO) -> bytes:
    """Decompress one gzip member, leaving the stream positioned just after it."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    parts = []
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_CHUNK_BYTES)):
            raise ValueError("the member is cut off")
        parts.append(decompressor.decompress(chunk))
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(parts)


def _read_record(stream: BinaryIO, size: int) -> dict[str, str]:
    """Validate one record and return its header fields, keyed by lowercase name.

    Leaves the stream positioned just after the record.
    """
    if not stream.readline(_MAX_HEADER_BYTES).startswith(_PLAIN_MAGIC):
        raise ValueError("no record starts here")
    fields = {}
    limit = stream.tell() + _MAX_HEADER_BYTES
    while (line := stream.readline(limit - stream.tell())) != b"\r\n":
        name, colon, value = line.decode(errors="replace").partition(":")
        if not colon and not line.startswith((b" ", b"\t")):
            raise ValueError("the header is broken")
        fields[name.lower()] = value.strip()

    n_bytes = int(fields["content-length"])
    if not 0 <= n_bytes <= size - stream.tell():
        raise ValueError("the block is cut off")
    block = stream.read(n_bytes)
    terminator = stream.read(len(_CRLF_CRLF))
    if terminator != _CRLF_CRLF or not _matches_digest(
        block, fields.get("warc-block-digest", "")
    ):
        raise ValueError("the block is damaged")
    return fields


def _matches_digest(block: bytes, digest_header: str) -> bool:
    """Check a block against a hex or base32 digest. Missing or unsupported digests pass."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (digest.hex(), base32.rstrip("="))
