"""Parsing and serialization of web archive records: ARC versions 1 and 2, and WARC 1.1."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple

import pyarrow as pa

from rigbooks.llm.raw_files import open_file

# ARC record header patterns by version. URLs may contain spaces, which old crawlers did not escape.
_ARC_HEADER_PREFIX = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<content_type>\S+(?: \S+=\S+)*)"
_ARC_HEADER_SUFFIX = rb" (?P<length>\d{1,18})\r?\n"
_ARC_HEADER_PATTERNS = {
    1: re.compile(_ARC_HEADER_PREFIX + _ARC_HEADER_SUFFIX),
    2: re.compile(
        _ARC_HEADER_PREFIX
        + rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<file>\S+)"
        + _ARC_HEADER_SUFFIX
    ),
}
_FILE_HEADER = b"filedesc:"
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\n\r?\n")
_CHUNK_BYTES = 1 << 20


class ArcRecord(NamedTuple):
    """A parsed ARC record, or a placeholder for a malformed section of the file."""

    url: str = ""
    ip: str = ""
    date: datetime | None = None
    """``None`` if the header or its date could not be parsed."""
    content_type: str = ""
    block: bytes = b""
    problem: str | None = None
    """The parse error, if any: ``bad_header``, ``bad_date`` or ``truncated``."""


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open an archive as a stream. It may be uncompressed, or gzipped per file or per record."""
    with open_file(uri) as file:
        is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        stream = pa.CompressedInputStream(file, "gzip") if is_compressed else file
        yield io.BufferedReader(stream, 1 << 16)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_arc_date(digits: bytes) -> datetime | None:
    digits = digits.ljust(14, b"0")
    try:
        return datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        return None


def iter_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield ARC records, reading by declared length so content is never mistaken for a header.

    A ``filedesc`` record sets the version of subsequent headers. Until one is seen, both versions
    are accepted. After a malformed header, parsing resumes at the next valid header line.
    """
    patterns = list(_ARC_HEADER_PATTERNS.values())
    is_resyncing = False
    while line := stream.readline(_CHUNK_BYTES):
        is_file_header = line.startswith(_FILE_HEADER)
        candidates = _ARC_HEADER_PATTERNS.values() if is_file_header else patterns
        header = next(
            filter(None, (pattern.fullmatch(line) for pattern in candidates)), None
        )
        if header is None:
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield ArcRecord(problem="bad_header")
            continue
        is_resyncing = False
        length = int(header["length"])
        date = _parse_arc_date(header["date"])
        block = _read_up_to(stream, length)
        if is_file_header:
            version = int(block[:1]) if block[:1].isdigit() else None
            patterns = [_ARC_HEADER_PATTERNS.get(version, header.re)]
        error = (
            "bad_date" if date is None else "truncated" if len(block) < length else None
        )
        url, ip, content_type = (
            field.decode(errors="replace")
            for field in header.group("url", "ip", "content_type")
        )
        yield ArcRecord(url, ip, date, content_type, block, error)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the terminating blank line) and payload."""
    separator = _BLANK_LINE.search(block)
    header_end = separator.end() if separator else len(block)
    return block[:header_end], block[header_end:]


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<Base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warc_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest to the headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each WARC record, with header names lowercased."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot begin with {line[:40]!r}.")
        headers = {}
        while field := stream.readline().strip():
            name, _, value = field.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, _read_up_to(stream, int(headers["content-length"]))
