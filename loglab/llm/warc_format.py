"""Parse and serialize WARC records (ISO 28500) and decode the HTTP messages they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable
from typing import NamedTuple

VERSION = "WARC/1.1"
TERMINATOR = b"\r\n\r\n"
END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
# Spark caps a single value at 2 GiB. Blocks and payloads over MAX_BLOCK_BYTES are reported instead of read.
MAX_BLOCK_BYTES = 1 << 28


class PayloadTooLargeError(ValueError):
    """Raised when a decompressed payload exceeds `MAX_BLOCK_BYTES`."""


class Message(NamedTuple):
    """A parsed WARC record or HTTP response: start line, header fields and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_message(data: bytes) -> Message:
    """Split a message at the first blank line, preserving header order, case and duplicates."""
    head, *body = END_OF_HEADERS.split(data, 1)
    first_line, *lines = FOLDED_LINE.sub(" ", head.decode("utf-8", "replace")).split(
        "\n"
    )
    fields = [
        (name.strip(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]
    return Message(first_line.strip(), fields, b"".join(body))


def parse_content_length(fields: dict[str, str]) -> int | None:
    """Return the record's Content-Length, or None if it is missing or invalid."""
    value = fields.get("content-length", "")
    return int(value) if CONTENT_LENGTH_PATTERN.fullmatch(value) else None


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, adding Content-Length and omitting fields with no value."""
    lines = [
        VERSION,
        *(f"{name}: {value}" for name, value in fields if value),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(
        (
            "\r\n".join(line.replace("\r", " ") for line in lines).encode(),
            TERMINATOR,
            block,
            TERMINATOR,
        )
    )


def gzip_record(record: bytes) -> bytes:
    """Compress a record into one gzip member. The output is deterministic and always ends in a zero byte.

    A member ends with the most significant byte of its uncompressed size, which is nonzero for records
    of 16 MiB or more. In that case an empty member is appended.
    """
    member = gzip.compress(record, zlib.Z_DEFAULT_COMPRESSION, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def digest(data: bytes) -> str:
    """Return the digest of `data` in the conventional WARC format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Verify `data` against a hex or base32 digest. Return None if the digest is missing or its algorithm unknown."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def dechunk(body: bytes) -> bytes:
    """Decode chunked transfer encoding. Raises ValueError if the body is not chunked."""
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(min(abs(size), len(body))))
        stream.readline()
    return b"".join(chunks)


def decompress(body: bytes, content_encoding: str) -> bytes:
    """Decompress a body according to its Content-Encoding.

    Raises ValueError if the encoding is unsupported or the data is corrupt, and `PayloadTooLargeError`
    if the output exceeds `MAX_BLOCK_BYTES`.
    """
    if content_encoding in ("", "identity"):
        return body
    # Servers send "deflate" both with and without a zlib header.
    for wbits in {"gzip": (47,), "x-gzip": (47,), "deflate": (47, -15)}.get(
        content_encoding, ()
    ):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, MAX_BLOCK_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return content
        if len(content) == MAX_BLOCK_BYTES:
            raise PayloadTooLargeError
    raise ValueError(f"Cannot undo the content coding {content_encoding!r}.")
