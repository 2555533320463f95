"""Read WARC files into a DataFrame of records."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fareline.llm.http_bodies import decode_body
from fareline.llm.tasks import prepare_workers
from fareline.llm.warc_format import BLANK_LINE, Record, parse_records

BATCH_BYTES = 1 << 22

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload_codings": pa.list_(pa.string()),
    }
)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files at a path or glob, with one row per record and one task per file.

    ``head`` holds the HTTP headers of a request or response, or the fields of a metadata record. ``payload`` is the
    rest of the block after chunked, gzip and deflate decoding; ``payload_codings`` lists any encodings that could not
    be decoded. The payload's size and hex SHA-1 are always computed from its bytes, but the bytes are dropped if
    ``payloads`` is false. Malformed or truncated data becomes a row with the record type "damaged".

    Compressed files of any size are streamed. An uncompressed file is loaded into memory and must be under 2 GB.
    """
    prepare_workers(spark)
    text_df = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    streamed_df = text_df.select(
        "_metadata.file_path",
        F.concat(F.col("value").cast("binary"), F.lit(BLANK_LINE)),
    )
    whole_files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc"
    ).select("path", "content")
    chunks_df = streamed_df.union(whole_files_df).toDF("file", "bytes")
    return chunks_df.mapInArrow(
        partial(_parse_files, payloads), from_arrow_schema(_RECORD_SCHEMA)
    )


def _parse_files(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file, chunks in groupby(_file_chunks(batches), itemgetter(0)):
        for record in parse_records(chunk for _, chunk in chunks):
            head, payload, codings = _extract_contents(record)
            size_and_digest = len(payload), hashlib.sha1(payload).hexdigest()
            rows.append(
                (
                    file,
                    *_extract_header_fields(record),
                    head,
                    payload if payloads else None,
                    *size_and_digest,
                    codings,
                )
            )
            buffered_bytes += len(head) + len(payload) + 512
            if buffered_bytes > BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_RECORD_SCHEMA))
                )
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))


def _file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Concatenate each file's chunks within a batch. This relies on the rows still being in scan order."""
    for batch in filter(len, batches):
        files = pc.run_end_encode(batch["file"])
        runs = pairwise([0, *files.run_ends.to_pylist()])
        for file, (start, end) in zip(files.values.to_pylist(), runs, strict=True):
            yield file, b"".join(batch["bytes"][start:end].to_pylist())


def _extract_contents(record: Record) -> tuple[str, bytes, list[str]]:
    """Return a block's headers, its decoded payload, and any encodings that could not be decoded."""
    content_type = record.field("content-type") or ""
    head = b""
    body = record.block
    if content_type.startswith("application/http"):
        head, _, body = record.block.partition(BLANK_LINE)
    elif content_type.startswith("application/warc-fields"):
        head, body = record.block, b""
    headers = head.decode(errors="replace")
    return headers, *decode_body(headers, body)


def _extract_header_fields(record: Record) -> tuple:
    target_uri = record.field("warc-target-uri")
    return (
        record.field("warc-record-id"),
        record.field("warc-type") or "damaged",
        record.field("warc-date"),
        target_uri and target_uri.strip("<>"),
        record.fields.get("warc-concurrent-to", []),
        record.field("warc-refers-to"),
    )
