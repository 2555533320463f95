"""Tests for WARC writing, reading and capture assembly, using synthetic pages."""

import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest

from fareline.llm import http_bodies
from fareline.llm.captures import assemble_captures, resolve_revisits, with_capture_id
from fareline.llm.warc_format import format_record, parse_records
from fareline.llm.warc_reader import read_warc
from fareline.llm.warc_writer import write_warc
from fareline.sources.workspace import BROADCAST_LIMIT_SETTING
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import create_df, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "a\r\n\r\n\r\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0é\r\n"


def make_warc_record(
    record_type, record_id, *concurrent_ids, block=b"", date="2024-01-01T00:00:00Z"
):
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": "<http://example.org/>",
    }
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n {concurrent_id}\r\n"
        for concurrent_id in concurrent_ids
    ).encode()
    return format_record(fields, block).replace(
        b"Content-Length", concurrent_headers + b"Content-Length", 1
    )


def read_resolved_captures(spark, path):
    return resolve_revisits(assemble_captures(read_warc(spark, str(path))))


def test_round_trip_preserves_pages_and_deduplicates_large_payloads(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "long " * 4_000_000
    html_by_id = {
        1: large_html,
        9: large_html,
        5: large_html,
        2: small_html,
        3: small_html,
        4: None,
        6: "",
        7: WARC_LIKE_PAYLOAD,
        8: huge_html,
        None: large_html,
    }
    rows = [
        (input_id, None if input_id == 4 else "http://example.org/a b\r\nX: é", html)
        for input_id, html in html_by_id.items()
    ]
    write_warc(
        with_conflicting_columns(create_df(spark, rows + rows[:2], PAGES_SCHEMA)),
        str(tmp_path / "archives"),
    )

    actual = {}
    for capture in read_resolved_captures(spark, tmp_path / "archives").collect():
        page_id = capture.metadata.head.removeprefix("page-id:").strip()
        response = capture.response
        assert page_id not in actual and capture.request.head.startswith("GET /")
        assert capture.target_uri == (
            "about:blank"
            if page_id == "4"
            else "http://example.org/a%20b%0D%0AX:%20%C3%A9"
        )
        assert (response.payload_bytes, response.payload_digest) == (
            len(response.payload),
            hashlib.sha1(response.payload).hexdigest(),
        )
        actual[page_id] = (
            bytes(response.payload).decode(),
            capture.original_metadata and capture.original_metadata.head,
        )
    revisits = dict.fromkeys([1, 5, None], "page-id: 9\r\n")
    assert actual == {
        str(input_id or ""): (html or "", revisits.get(input_id))
        for input_id, html in html_by_id.items()
    }


def test_streaming_reader_preserves_arbitrary_line_endings(spark, tmp_path):
    blocks = [
        bytes(random.Random(seed).choices(b"\r\n\r\n\xff", k=100_000 + seed))
        for seed in range(30)
    ]
    members = [
        gzip.compress(make_warc_record("resource", "<r>", block=block), 1)
        for block in blocks
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    assert [row.payload for row in read_warc(spark, str(tmp_path)).collect()] == blocks


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    write_warc(
        create_df(
            spark, [(1, "https://user@example.org/a?b#c", "<p>One")], PAGES_SCHEMA
        ),
        str(tmp_path / "archives"),
    )
    compressed = b"".join(
        path.read_bytes() for path in Path(tmp_path, "archives").glob("*.warc.gz")
    )
    members = []
    while compressed:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(compressed))
        compressed = decompressor.unused_data
    assert [content.split(b"\r\n")[1] for content in members] == [
        b"WARC-Type: " + record_type
        for record_type in (b"request", b"response", b"metadata")
    ]
    assert b"GET /a?b HTTP/1.1\r\nHost: example.org\r\n" in members[0] and members[
        1
    ].endswith(b"\r\n\r\n<p>One\r\n\r\n")


@pytest.mark.parametrize("chunk", [1, 7, 10_000])
def test_parser_recovers_from_corrupt_records_at_any_chunk_size(chunk):
    blocks = [WARC_LIKE_PAYLOAD.encode(), b"", bytes(range(256))]
    valid_records = [
        make_warc_record("resource", "<r>", block=block) for block in blocks
    ]
    # Deliberately corrupt input: stray bytes, an incorrect Content-Length and a truncated record.
    data = (
        valid_records[0]
        + b"stray\r\n"
        + valid_records[1]
        + valid_records[2].replace(b": 256", b": 200")
        + valid_records[2]
        + valid_records[2][:-9]
    )
    parsed = list(
        parse_records(
            data[start : start + chunk] for start in range(0, len(data), chunk)
        )
    )
    assert [record.block if record.fields else None for record in parsed] == [
        blocks[0],
        None,
        blocks[1],
        None,
        blocks[2],
        None,
    ]


def test_assembles_captures_across_files_regardless_of_link_direction(spark, tmp_path):
    first_file_records = [
        make_warc_record("warcinfo", "<i>"),
        make_warc_record("request", "<a?>"),
        make_warc_record("metadata", "<b+>", "<b?>"),
        make_warc_record("request", "<lone>", "<gone>"),
    ]
    second_file_records = [
        make_warc_record("response", "<a>", "<a?>", "<a+>", block=b"\xff\xfe\r\n\r\n"),
        make_warc_record("metadata", "<a+>"),
        make_warc_record("metadata", "<a++>", "<a>", date="2024-01-02T00:00:00Z"),
        make_warc_record("response", "<b>"),
        make_warc_record("request", "<b?>", "<b>"),
        make_warc_record("revisit", "<c>"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_file_records) + b"junk")
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(b"".join(second_file_records))
    )
    columns = (
        "capture_id",
        "request.record_id",
        "response.payload",
        "metadata.record_id",
        "n_metadata",
    )
    assert collect_sorted_rows(read_resolved_captures(spark, tmp_path), *columns) == [
        ("<a>", "<a?>", b"\xff\xfe\r\n\r\n", "<a+>", 2),
        ("<b>", "<b?>", b"", "<b+>", 1),
        ("<c>", None, None, None, 0),
        ("<lone>", "<lone>", None, None, 0),
    ]
    capture_records_df = with_capture_id(read_warc(spark, str(tmp_path))).filter(
        "capture_id = '<a>'"
    )
    assert collect_sorted_rows(capture_records_df, "record_id") == sort_rows(
        [("<a>",), ("<a?>",), ("<a+>",), ("<a++>",)]
    )


def test_deduplicates_payloads_with_broadcast_disabled(spark, tmp_path, configure):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    rows = [
        (1, "a", "x" * 1000),
        (2, "b", "x" * 1000),
        (3, "c", "y" * 1000),
        (4, "d", None),
    ]
    write_warc(create_df(spark, rows, PAGES_SCHEMA), str(tmp_path / "archives"))
    records_df = read_warc(spark, str(tmp_path / "archives")).filter(
        "record_type IN ('response', 'revisit')"
    )
    assert collect_sorted_rows(records_df, "target_uri", "record_type") == [
        ("a", "revisit"),
        *((uri, "response") for uri in "bcd"),
    ]


def test_decodes_http_bodies_and_reports_remaining_encodings(spark, tmp_path):
    page = b"<p>0\r\n\r\nA page</p>" * 40
    compressed = gzip.compress(page)

    def encode_chunked(body):
        chunks = [body[start : start + 26] for start in range(0, len(body), 26)]
        return (
            b"".join(b"%X;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
            + b"0\r\nExpires: 0\r\n\r\n"
        )

    cases = [
        ("Content-Encoding: identity", page, page, []),
        ("Transfer-Encoding: chunked", encode_chunked(page), page, []),
        (
            "transfer-encoding: Chunked\r\nCONTENT-ENCODING: gzip",
            encode_chunked(compressed),
            page,
            [],
        ),
        ("Content-Encoding: deflate", zlib.compress(page)[2:-4], page, []),
        ("Content-Encoding: gzip, deflate", zlib.compress(compressed), page, []),
        ("Content-Encoding: gzip", b"", b"", []),
        ("X-Content-Encoding: gzip", compressed, compressed, []),
        (
            "Content-Encoding: br\r\nTransfer-Encoding: chunked",
            encode_chunked(b"\x0b\x01"),
            b"\x0b\x01",
            ["br"],
        ),
        # Deliberately corrupt input: two truncated bodies and one that does not match its declared encoding.
        ("Content-Encoding: gzip", compressed[:-9], compressed[:-9], ["gzip"]),
        (
            "Transfer-Encoding: chunked",
            encode_chunked(page)[:50],
            encode_chunked(page)[:50],
            ["chunked"],
        ),
        ("Content-Encoding: gzip", page, page, ["gzip"]),
    ]
    fields = {
        "WARC-Type": "response",
        "Content-Type": "application/http; msgtype=response",
    }
    blocks = [
        f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + raw_body
        for headers, raw_body, _, _ in cases
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(format_record(fields, block) for block in blocks)
    )
    result_rows = (
        read_warc(spark, str(tmp_path))
        .select("payload", "payload_bytes", "payload_codings")
        .collect()
    )
    assert [tuple(row) for row in result_rows] == [
        (payload, len(payload), remaining_encodings)
        for _, _, payload, remaining_encodings in cases
    ]


def test_body_exceeding_decompression_limit_stays_compressed(monkeypatch):
    monkeypatch.setattr(http_bodies, "MAX_BODY_BYTES", 1000)
    compressed = gzip.compress(bytes(100_000))
    assert http_bodies.decode_body("Content-Encoding: gzip", compressed) == (
        compressed,
        ["gzip"],
    )


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_warc(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert read_resolved_captures(spark, tmp_path / "archives").collect() == []
