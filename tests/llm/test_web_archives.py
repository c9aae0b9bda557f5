"""Test ARC-to-WARC conversion and WARC reading with synthetic captures, some deliberately corrupt."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rigbooks.llm.archive_records import (
    iter_arc_records,
    build_warc_record,
    iter_warc_records,
)
from rigbooks.llm.raw_files import list_files, new_file
from rigbooks.llm.web_archives import (
    OUTCOMES,
    ConversionOptions,
    convert_arc,
    read_warc,
)
from tests.support import collect_tuples


def make_arc_record(
    block, url="http://example.com/", version=1, date="20010203040506", length=None
):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    header_line = (
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {length or len(block)}\n"
    )
    return header_line.encode() + block + b"\n"


def make_arc_header(version):
    return make_arc_record(
        b"%d 0 Test\nURL IP-address\n" % version, "filedesc://old.arc", version
    )


def make_http_response(payload, rank=""):
    return f"HTTP/1.0 200 OK\r\nX-Rank: {rank}\r\n\r\n".encode() + payload


@pytest.fixture
def convert(spark, tmp_path):
    def write_and_convert(options=ConversionOptions(), **files):
        for name, content in files.items():
            (tmp_path / f"{name}.arc").write_bytes(content)
        files_df = list_files(spark, str(tmp_path), "*.arc")
        return convert_arc(files_df, str(tmp_path / "warc files"), options)

    return write_and_convert


@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 2]), st.binary() | st.just(make_arc_record(b"inner"))
        )
    )
)
def test_parses_arc_records_by_declared_length_and_file_version(parts):
    arc_bytes = b"".join(
        make_arc_header(v) + make_arc_record(block, "http://a/b c", v)
        for v, block in parts
    )
    records = list(iter_arc_records(io.BytesIO(arc_bytes)))[1::2]
    captured_at = datetime(2001, 2, 3, 4, 5, 6)
    assert records == [
        ("http://a/b c", "192.0.2.7", captured_at, "text/html", b, None)
        for _, b in parts
    ]


@given(st.lists(st.binary() | st.just(b"\r\n\r\nWARC/1.1\r\n")))
def test_warc_records_round_trip(blocks):
    warc_bytes = b"".join(
        build_warc_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    assert [block for _, block in iter_warc_records(io.BytesIO(warc_bytes))] == blocks


def test_converts_both_arc_versions_with_types_dates_digests_and_stable_ids(convert):
    page = "<p>é\r\n\r\n</p>".encode()
    v1_bytes = (
        make_arc_header(1)
        + make_arc_record(make_http_response(page), "http://a/b c")
        + make_arc_record(b"1.2.3.4", "dns:a")
    )
    v2_records = [
        make_arc_header(2),
        make_arc_record(make_http_response(b""), "http://d/", 2, "199912312359"),
    ]
    converted_df = convert(
        plain=v1_bytes, zipped=b"".join(map(gzip.compress, v2_records))
    )
    records_df = read_warc(converted_df)
    assert collect_tuples(
        records_df, "record_type", "target_uri", "date", "intact"
    ) == [
        ("resource", "dns:a", "2001-02-03T04:05:06Z", True),
        ("response", "http://a/b%20c", "2001-02-03T04:05:06Z", True),
        ("response", "http://d/", "1999-12-31T23:59:00Z", True),
        *[("warcinfo", None, "2001-02-03T04:05:06Z", True)] * 2,
    ]
    assert collect_tuples(
        records_df.dropna(subset="target_uri"), "payload", "payload_digest"
    ) == [
        (payload, "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode())
        for payload in (b"", b"1.2.3.4", page)
    ]
    record_ids = collect_tuples(records_df, "record_id")
    assert (
        len(set(record_ids)) == 5
        and collect_tuples(read_warc(convert()), "record_id") == record_ids
    )


def test_writes_each_record_as_separate_gzip_member(convert, tmp_path):
    convert(only=make_arc_header(1) + make_arc_record(make_http_response(b"page")))
    (warc_path,) = (tmp_path / "warc files").iterdir()
    decompressor = zlib.decompressobj(wbits=31)
    assert decompressor.decompress(warc_path.read_bytes()).count(b"WARC/1.1") == 1
    assert gzip.decompress(decompressor.unused_data).endswith(b"\r\n\r\npage\r\n\r\n")


def test_duplicate_large_payloads_become_revisits_of_highest_ranked_capture(convert):
    large, small = b"x" * 1000, b"x" * 999

    def make_captures(*ranks):
        pages = [
            (make_http_response(body, rank), rank)
            for rank in ranks
            for body in (large, small)
        ]
        return b"".join(
            make_arc_record(page, f"http://a/{rank}") for page, rank in pages
        )

    options = ConversionOptions(rank_header="x-rank")
    records = read_warc(
        convert(options, one=make_captures(9, "", 10), two=make_captures(-11, 9))
    ).collect()
    (canonical,) = [row for row in records if row.payload == large]
    revisits = [
        (row.refers_to, row.payload_digest) for row in records if not row.payload
    ]
    assert canonical.target_uri == "http://a/10"
    assert revisits == [(canonical.record_id, canonical.payload_digest)] * 4
    assert (
        sorted(row.record_type for row in records) == ["response"] * 6 + ["revisit"] * 4
    )


def test_keeps_earliest_capture_of_very_large_payload_when_unranked(convert):
    page = make_http_response(b"long " * 1_000_000)
    duplicates = (
        make_arc_record(page, date=f"{year}0101000000") for year in (2003, 2001, 2002)
    )
    responses_df = read_warc(convert(only=b"".join(duplicates))).filter(
        "record_type = 'response'"
    )
    assert collect_tuples(responses_df.select("date", F.length("payload"))) == [
        ("2001-01-01T00:00:00Z", 5e6)
    ]


def test_counts_corrupt_records_without_affecting_valid_ones(convert):
    arc_chunks = [
        make_arc_header(2),
        b"no header\nnor this\n",
        make_arc_record(b"after the noise", version=2),
        make_arc_record(b"of the wrong version"),
        make_arc_record(b"of no real day", version=2, date="20010230000000"),
        make_arc_record(b"cut short", version=2, length=10**15),
    ]
    converted_df = convert(only=b"".join(arc_chunks))
    counts = {
        name: n
        for name, n in converted_df.select(*OUTCOMES).first().asDict().items()
        if n
    }
    assert counts == {
        "warcinfo": 1,
        "resource": 2,
        "truncated": 1,
        "bad_header": 2,
        "bad_date": 1,
    }
    resources_df = read_warc(converted_df).filter("record_type = 'resource'")
    assert collect_tuples(resources_df, "payload") == [
        (b"after the noise",),
        (b"cut short\n",),
    ]


def test_handles_edge_case_and_empty_file_listings(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(make_arc_record(make_http_response(b"x" * 1000)))
    files_df = spark.createDataFrame(
        [(str(tmp_path / "a.arc"),)] * 2 + [(None,)], ["path"]
    )
    files_df = files_df.withColumns(
        dict.fromkeys(["revisits", "number", "source"], lit("clash"))
    )
    assert collect_tuples(
        convert_arc(files_df, str(tmp_path / "out")), "response", "revisit"
    ) == [(1, 0)]
    assert (
        read_warc(convert_arc(files_df.limit(0), str(tmp_path / "none"))).collect()
        == []
    )


def test_partial_file_from_failed_write_is_not_listed(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), new_file(str(tmp_path / "torn")) as out:
        out.write(b"half")
        raise ZeroDivisionError
    assert list_files(spark, str(tmp_path)).collect() == []
