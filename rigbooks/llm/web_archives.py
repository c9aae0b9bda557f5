"""Convert legacy ARC files to WARC, and read WARC files.

ARC has no record ids, types or digests, so the converter derives them from each record's position,
URL and content. Every file is read twice. The first pass collects payload digests, which Spark uses
to select the original record for each duplicated payload. The second writes one WARC file per ARC
file, with ``revisit`` records for the duplicates. Payloads are never shuffled, and a task holds
only one record in memory at a time.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, collect_list, count, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rigbooks.cluster import folders
from rigbooks.cluster.distribution import salted_join, repartition_for_explode
from rigbooks.llm import archive_records
from rigbooks.llm.archive_records import ArcRecord, open_archive, split_http_response
from rigbooks.llm.batches import TARGET_BATCH_BYTES, Batches, map_batches
from rigbooks.llm.raw_files import new_file

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
OUTCOMES = (
    "warcinfo",
    "response",
    "resource",
    "revisit",
    "truncated",
    "bad_header",
    "bad_date",
)

_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_ROW_BYTES = 256


@dataclass(frozen=True)
class ConversionOptions:
    """Options for ARC to WARC conversion."""

    min_revisit_bytes: int = 1000
    """Smaller payloads are always stored, since a revisit record would save no space."""
    rank_header: str | None = None
    """An integer-valued HTTP header. Among duplicates, the record with the highest value is stored.

    Records without it rank last. Ties are broken by earliest capture, then by lowest record id.
    """
    compression_level: int = 1


def _flat_map_files(
    files: DataFrame, read_file: Callable[[dict], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Distribute the files across tasks and return the rows that ``read_file`` yields for each."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for index in range(len(batch)):
                for row in read_file(batch.slice(index, 1).to_pylist()[0]):
                    rows.append(row)
                    buffered_bytes += _ROW_BYTES + (
                        len(row[-1]) if isinstance(row[-1], bytes) else 0
                    )
                    if buffered_bytes >= TARGET_BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return repartition_for_explode(files, ["path"]).transform(
        map_batches, read_partition, schema_ddl
    )


def _distinct_paths(files: DataFrame) -> DataFrame:
    return files.select("path").dropna().distinct()


def _infer_record_type(record: ArcRecord) -> str:
    if record.url.startswith("filedesc:"):
        return "warcinfo"
    return "response" if record.block.startswith(b"HTTP/") else "resource"


def _record_identity(
    path: str, record_index: int, record: ArcRecord
) -> tuple[str, str, str]:
    """Return a record's WARC date, id and target URI, deterministic across passes and retries."""
    record_uuid = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{record_index}")
    uri = _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), record.url)
    return f"{record.date.isoformat()}Z", f"<{record_uuid.urn}>", uri


def _read_captures(path: str, options: ConversionOptions) -> Iterator[tuple]:
    """Yield metadata for each complete response in a file that is large enough to deduplicate."""
    header_name = re.escape(options.rank_header or "").encode()
    rank_pattern = re.compile(rb"\n%b:[ \t]*(\S+)" % header_name, re.IGNORECASE)
    with open_archive(path) as stream:
        for record_index, record in enumerate(archive_records.iter_arc_records(stream)):
            if record.problem or _infer_record_type(record) != "response":
                continue
            http_head, payload = split_http_response(record.block)
            if len(payload) >= options.min_revisit_bytes:
                rank_match = options.rank_header and rank_pattern.search(http_head)
                rank = rank_match[1].decode(errors="replace") if rank_match else None
                # Deduplicate on SHA-256, since SHA-1 collisions can be forged.
                content_hash = hashlib.sha256(payload).digest()
                yield path, record_index, rank, *_record_identity(
                    path, record_index, record
                ), content_hash


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return each file's ``revisits``: duplicate record indices and their originals' identities."""
    rank = col("rank").try_cast("long")
    sort_key = struct(rank.isNull(), bitwise_not(rank), "date", "record_id", "uri")
    originals = (
        captures.groupBy("content")
        .agg(F.min(sort_key).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    revisit = struct("number", "original.date", "original.record_id", "original.uri")
    return (
        salted_join(captures, originals, ["content"], ["record_id"])
        .where(col("record_id") != col("original.record_id"))
        .groupBy("path")
        .agg(collect_list(revisit).alias("revisits"))
    )


def _to_warc_record(
    path: str, record_index: int, record: ArcRecord, original: dict | None
) -> tuple[dict[str, str], bytes]:
    """Convert an ARC record to the headers and block of a WARC record."""
    record_type = _infer_record_type(record)
    block = record.block
    date, record_id, uri = _record_identity(path, record_index, record)
    headers = {"WARC-Type": record_type, "WARC-Record-ID": record_id, "WARC-Date": date}
    if record_type == "warcinfo":
        version_line = block.partition(b"\n")[0].strip()
        block = b"format: WARC File Format 1.1\r\narc-file: %b\r\narc-version: %b\r\n"
        return headers | {"Content-Type": "application/warc-fields"}, block % (
            uri.encode(),
            version_line,
        )
    http_head, payload = (
        split_http_response(block) if record_type == "response" else (b"", block)
    )
    headers |= {
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": archive_records.digest(payload),
        "Content-Type": (
            _HTTP_RESPONSE_CONTENT_TYPE if http_head else record.content_type
        ),
    }
    if record.ip not in ("-", "0.0.0.0"):
        headers["WARC-IP-Address"] = record.ip
    if record.problem:
        headers["WARC-Truncated"] = "unspecified"
    if original is None:
        return headers, block
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["uri"],
            "WARC-Refers-To-Date": original["date"],
        },
        http_head,
    )


def _convert_file(
    file: dict, output_dir: str, options: ConversionOptions
) -> Iterator[tuple]:
    path, counts = file["path"], Counter()
    originals = {revisit["number"]: revisit for revisit in file["revisits"] or ()}
    stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".arc")
    filename = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    output_path = folders.join_path(output_dir, filename)
    with open_archive(path) as stream, new_file(output_path) as out:
        for record_index, record in enumerate(archive_records.iter_arc_records(stream)):
            counts[record.problem] += 1
            if record.date is not None:
                headers, block = _to_warc_record(
                    path, record_index, record, originals.get(record_index)
                )
                counts[headers["WARC-Type"]] += 1
                record_bytes = archive_records.build_warc_record(headers, block)
                out.write(
                    gzip.compress(record_bytes, options.compression_level, mtime=0)
                )
    yield path, output_path, *(counts[outcome] for outcome in OUTCOMES)


def convert_arc(
    files: DataFrame, output_dir: str, options: ConversionOptions = ConversionOptions()
) -> DataFrame:
    """Convert the ARC file at each ``path`` to a WARC file in ``output_dir``, gzipped per record.

    Returns each ``source``, its output ``path`` and a count for each of ``OUTCOMES``. The file
    header becomes ``warcinfo``, an HTTP response ``response`` or ``revisit``, and anything else
    ``resource``. Payloads may be empty or very large, and each duplicate still gets its own record.

    A record shorter than its declared length is marked as truncated. Records with an invalid date
    and sections without a valid header line are skipped and counted. Corrupt gzip data raises an
    error. Duplicate paths are converted once, null paths and other columns are ignored, and empty
    input produces no rows.
    """
    paths = _distinct_paths(files)
    capture_ddl = "path string, number long, rank string, date string, record_id string"
    captures = _flat_map_files(
        paths,
        lambda file: _read_captures(file["path"], options),
        f"{capture_ddl}, uri string, content binary",
    )
    with folders.staged(captures) as staged_captures:
        conversion_stats = _flat_map_files(
            paths.join(_find_revisits(staged_captures).hint("merge"), "path", "left"),
            lambda file: _convert_file(file, output_dir, options),
            ", ".join(
                ["source string", "path string", *(f"{name} long" for name in OUTCOMES)]
            ),
        )
        return folders.checkpoint(conversion_stats)


def _read_warc_file(file: dict) -> Iterator[tuple]:
    fields = ("record-id", "type", "date", "target-uri", "refers-to", "payload-digest")
    with open_archive(file["path"]) as stream:
        for headers, block in archive_records.iter_warc_records(stream):
            is_http = headers.get("content-type", "").startswith("application/http")
            http_head, payload = split_http_response(block) if is_http else (b"", block)
            declared_digest = headers.get("warc-block-digest", "")
            is_intact = (
                declared_digest == archive_records.digest(block)
                if declared_digest[:5] == "sha1:"
                else None
            )
            values = (headers.get(f"warc-{name}") for name in fields)
            yield file["path"], *values, is_intact, http_head.decode("latin-1"), payload


def read_warc(files: DataFrame) -> DataFrame:
    """Read the WARC file at each ``path`` as one row per record, with its HTTP head and payload.

    ``intact`` indicates whether the block matches its declared SHA-1. Missing headers are null, and
    revisit records have an empty payload. Input paths are handled as in :func:`convert_arc`.
    """
    return _flat_map_files(
        _distinct_paths(files),
        _read_warc_file,
        "path string, record_id string, record_type string, date string, target_uri string, "
        "refers_to string, payload_digest string, intact boolean, http_head string, payload binary",
    )
