"""Decode the content and transfer encodings of HTTP bodies (RFC 9110 and 9112), which crawlers store as received."""

import re
import zlib

# Limit on decompressed size, since a larger body could exhaust a task's memory.
MAX_BODY_BYTES = 1 << 28

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
# zlib wbits values to try for each encoding. Some servers send raw "deflate" data without the zlib wrapper.
_CONTAINERS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}


def decode_body(head: str, body: bytes) -> tuple[bytes, list[str]]:
    """Dechunk and decompress a body according to its headers, and return it with any remaining encodings.

    Decoding stops at the first layer that is unsupported, corrupt, truncated or decompresses beyond ``MAX_BODY_BYTES``.
    An empty body has no encodings.
    """
    encodings = (
        [
            *_parse_codings(head, "content-encoding"),
            *_parse_codings(head, "transfer-encoding"),
        ]
        if body
        else []
    )
    while encodings:
        decoded = (
            _decode_chunked(body)
            if encodings[-1] == "chunked"
            else _decompress(body, encodings[-1])
        )
        if decoded is None:
            break
        body, encodings = decoded, encodings[:-1]
    return body, encodings


def _parse_codings(head: str, header_name: str) -> list[str]:
    header_values = ",".join(
        re.findall(f"^{header_name}:(.*)", head.lower(), re.MULTILINE)
    )
    return [
        encoding
        for encoding in re.findall(r"[^\s,]+", header_values)
        if encoding != "identity"
    ]


def _decode_chunked(body: bytes) -> bytes | None:
    chunks, start = [], 0
    while header := _CHUNK_HEADER.match(body, start):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if not body.startswith(b"\r\n", end):
            break
        chunks.append(body[header.end() : end])
        start = end + 2
    return None


def _decompress(body: bytes, encoding: str) -> bytes | None:
    for wbits in _CONTAINERS.get(encoding, ()):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, MAX_BODY_BYTES)
        except zlib.error:
            continue
        if decompressor.eof and not decompressor.unused_data.strip():
            return decompressed
    return None
