"""Write pages as WARC files, deduplicating large payloads."""

import gzip
import re
import uuid
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.lookups import join_lookup
from fareline.llm.tasks import flat_map_texts, sanitize_text
from fareline.llm.warc_format import BLANK_LINE, format_record, format_digest
from fareline.sources import storage
from fareline.sources.workspace import materialize

PAGE_ID_FIELD = "page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Each slice holds about 0.5 MB of pages, so a file is about 1 GB before compression.
SLICES_PER_FILE = 2000

_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_URI_PARTS = re.compile(r"(?:[^:/?#]*://(?:[^/?#@]*@)?([^/?#]*))?/?([^#]*)")


def write_warc(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 1,
) -> None:
    """Write pages (page_id, url, html) as ``.warc.gz`` files to the new directory ``path``.

    Each page produces a request, a response and a metadata record holding its ID. These are linked by
    WARC-Concurrent-To and compressed individually at gzip ``level``. Payloads of at least ``revisit_bytes`` are
    deduplicated: the page with the largest ID gets the response, and the others get revisit records that refer to it.

    A null html becomes an empty payload and a null url becomes ``about:blank``. Null IDs sort lowest, and ties are
    broken by url. Record IDs are derived from the page, so duplicate rows produce identical records. Other columns
    are ignored, and empty input produces a directory with no records.
    """
    url = F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank"))
    page_key = F.struct(F.col("page_id").alias("id"), url.alias("url"))
    keyed_df = pages.select(page_key.alias("page"), sanitize_text("html").alias("text"))
    keyed_df = keyed_df.withColumn("digest", F.unhex(F.sha1("text")))
    large_payload_groups = keyed_df.filter(
        F.octet_length("text") >= revisit_bytes
    ).groupBy("digest")
    counts_df = large_payload_groups.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    )
    duplicates_df = counts_df.filter("copies > 1").drop("copies")
    joined_df = join_lookup(
        keyed_df, materialize(duplicates_df, "repeated-payloads"), "digest", "left"
    )

    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunks_df = flat_map_texts(
        joined_df, partial(_archive_slice, date, level), "bytes binary"
    )
    # Spark's text writer passes bytes through unchanged and commits each file exactly once, even if executors fail.
    writer = chunks_df.select(F.col("bytes").cast("string")).write.option(
        "maxRecordsPerFile", SLICES_PER_FILE
    )
    writer.text(path, compression="none", lineSep="\0")
    for name in storage.children(pages.sparkSession, path):
        if name.endswith(".txt"):
            storage.rename(
                pages.sparkSession,
                f"{path}/{name}",
                f"{path}/{name.removesuffix('.txt')}.warc.gz",
            )


def _archive_slice(date: str, level: int, pages: pa.RecordBatch) -> pa.RecordBatch:
    """Compress the pages' records into one row, omitting the trailing zero byte that the text writer adds back.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB.
    If the last byte is nonzero, an empty member is appended so that the data still ends in zero.
    """
    payloads = pages["text"].cast(pa.binary()).to_pylist()
    rows = zip(
        *(pages[name].to_pylist() for name in ("page", "original", "digest")),
        payloads,
        strict=True,
    )
    compressed = b"".join(
        gzip.compress(record, level, mtime=0)
        for row in rows
        for record in _build_page_records(date, *row)
    )
    if not compressed.endswith(b"\0"):
        compressed += gzip.compress(b"", mtime=0)
    return pa.record_batch({"bytes": [compressed[:-1]]})


def _build_page_records(
    date: str, page: dict, original: dict | None, digest: bytes, payload: bytes
) -> list[bytes]:
    uri = quote(page["url"], _URI_SAFE_CHARS)
    response_id = _record_id("response", page, digest)
    host, target = _URI_PARTS.match(uri).groups("")

    def build_record(
        warc_type: str,
        record_id: str,
        content_type: str,
        fields: dict[str, str],
        block: bytes,
    ) -> bytes:
        common_fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return format_record(
            {**common_fields, **fields, "Content-Type": content_type}, block
        )

    warc_type, body, fields = (
        "response",
        payload,
        {"WARC-Payload-Digest": format_digest(digest)},
    )
    if original not in (None, page):
        warc_type, body = "revisit", b""
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id("response", original, digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
        }
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}".encode() + BLANK_LINE
    response_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    metadata = (
        b""
        if page["id"] is None
        else f"{PAGE_ID_FIELD}: {quote(str(page['id']))}\r\n".encode()
    )
    concurrent_to = {"WARC-Concurrent-To": response_id}
    return [
        build_record(
            "request",
            _record_id("request", page, digest),
            "application/http; msgtype=request",
            concurrent_to,
            request,
        ),
        build_record(
            warc_type,
            response_id,
            "application/http; msgtype=response",
            fields,
            response_head + BLANK_LINE + body,
        ),
        build_record(
            "metadata",
            _record_id("metadata", page, digest),
            "application/warc-fields",
            concurrent_to,
            metadata,
        ),
    ]


def _record_id(role: str, page: dict, digest: bytes) -> str:
    name = f"{page['url']} {page['id']} {digest.hex()} {role}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
