"""Serialization and parsing of WARC (ISO 28500) records."""

import base64
from collections.abc import Generator, Iterable, Iterator
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."


class Record(NamedTuple):
    """A record's header values, keyed by lowercase field name, and content block. A damaged record has no fields."""

    fields: dict[str, list[str]]
    block: bytes

    def field(self, name: str) -> str | None:
        """Return the first value of a header field, or None if it is absent."""
        return self.fields.get(name, [None])[0]


def format_record(fields: dict[str, str], block: bytes) -> bytes:
    """Serialize one record, adding its Content-Length header and trailing blank lines."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join(
        [
            f"WARC/1.1\r\n{header}Content-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest in the WARC notation ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse the records of an uncompressed archive streamed in chunks of any size.

    Blocks are delimited by Content-Length, so they may contain arbitrary bytes. Malformed or truncated data is
    yielded as a damaged record, and parsing resumes at the next record.
    """
    remainder = b""
    for chunk in chunks:
        remainder = yield from _parse_available(remainder + chunk, is_last=False)
    yield from _parse_available(remainder, is_last=True)


def _parse_available(data: bytes, is_last: bool) -> Generator[Record, None, bytes]:
    """Yield the complete records in ``data`` and return the unconsumed bytes."""
    start = 0
    while start < len(data):
        header_end = data.find(BLANK_LINE, start)
        fields = _parse_header(data[start:header_end]) if header_end >= 0 else {}
        length = fields.get("content-length", [""])[0]
        if length.isdecimal() and len(length) < 19:
            block_end = header_end + len(BLANK_LINE) + int(length)
            if data.startswith(BLANK_LINE, block_end):
                yield Record(fields, data[header_end + len(BLANK_LINE) : block_end])
                start = block_end + len(BLANK_LINE)
                continue
            if block_end + len(BLANK_LINE) > len(data) and not is_last:
                break
        next_start = data.find(b"\n" + _VERSION_PREFIX, start) + 1
        if not next_start and not is_last:
            break
        skipped = data[start : next_start or len(data)]
        start = next_start or len(data)
        if skipped.strip():
            yield Record({}, skipped)
    return data[start:]


def _parse_header(header: bytes) -> dict[str, list[str]]:
    fields = {}
    if header.startswith(_VERSION_PREFIX):
        unfolded = (
            header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
        )
        for line in unfolded.split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields.setdefault(name.lower(), []).append(value.strip())
    return fields
