"""Stream records from a WARC file, recovering from corrupt data."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from loglab.llm import warc_format

RECORD_START = b"WARC/"
# Start of a gzip member header: the magic number followed by the deflate method byte.
GZIP_MEMBER_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
READ_BYTES = 1 << 16
CHUNK_BYTES = 1 << 20


class DecompressionError(Exception):
    """Emitted in a chunk stream in place of bytes that could not be decompressed."""


def split_archive(file: io.BufferedReader) -> Iterator[bytes]:
    """Yield the records of an uncompressed or gzipped archive, with any non-record data as separate chunks.

    Records in a corrupt gzip member are lost, and reading resumes at the next member that starts with
    a record. If a record's block exceeds `MAX_BLOCK_BYTES`, the block is skipped and only the headers are yielded.
    """
    head = file.read(READ_BYTES)
    looks_uncompressed = re.search(b"^" + RECORD_START, head, re.M)
    is_gzipped = (
        head.startswith(GZIP_MEMBER_MAGIC)
        or not looks_uncompressed
        and _seek_record_member(file, 0)
    )
    if not is_gzipped:
        file.seek(0)
        yield from _split_records(file)
        return
    for _, chunks in groupby(_iter_inflated_segments(file), itemgetter(0)):
        yield from _split_records(
            io.BufferedReader(_ChunkReader(map(itemgetter(1), chunks)))
        )


def _split_records(stream: io.BufferedReader) -> Iterator[bytes]:
    pending = bytearray()
    try:
        while line := stream.readline(CHUNK_BYTES):
            is_record_start = line.startswith(RECORD_START)
            if is_record_start or len(pending) >= CHUNK_BYTES:
                if pending.strip():
                    yield bytes(pending)
                pending.clear()
            pending += line
            if is_record_start:
                while line.strip() and len(pending) < CHUNK_BYTES:
                    pending += (line := stream.readline(CHUNK_BYTES))
                yield bytes(pending) + _read_block(stream, bytes(pending))
                pending.clear()
    except DecompressionError as error:
        pending[:0] = f"[{error}]\r\n".encode()
    if pending.strip():
        yield bytes(pending)


def _read_block(stream: io.BufferedReader, headers: bytes) -> bytes:
    length = (
        warc_format.parse_content_length(warc_format.parse_message(headers).by_name())
        or 0
    )
    if length <= warc_format.MAX_BLOCK_BYTES:
        block = stream.read(length)
        return block + warc_format.TERMINATOR * (len(block) == length)
    while length and (skipped := stream.read(min(length, CHUNK_BYTES))):
        length -= len(skipped)
    return b""


def _iter_inflated_segments(
    file: io.BufferedReader,
) -> Iterator[tuple[int, bytes | DecompressionError]]:
    """Yield (segment ID, decompressed chunk or error) pairs.

    Each gzip member that starts with a record begins a new segment, so the previous record cannot overrun into it.
    """
    segment_id = 0
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    while (start := file.tell()) < file_size:
        # Buffer the member's last chunk until its checksum is verified.
        pending = b""
        try:
            for chunk in _inflate_member(file):
                if pending:
                    yield segment_id, pending
                elif chunk.startswith(RECORD_START):
                    segment_id += 1
                pending = chunk
            yield segment_id, pending
        except (EOFError, zlib.error) as error:
            if not _seek_record_member(file, start + 1) and isinstance(error, EOFError):
                # The file is truncated, but the records before the last one are still valid.
                yield segment_id, pending.rpartition(
                    warc_format.TERMINATOR + RECORD_START
                )[0]
            yield segment_id, DecompressionError(
                f"unreadable within bytes {start} to {file.tell()}, {error}"
            )


def _inflate_member(file: io.BufferedReader) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or file.read(READ_BYTES)
        if chunk := decompressor.decompress(compressed, CHUNK_BYTES):
            yield chunk
        elif not compressed and not decompressor.eof:
            raise EOFError("the file ends inside a member")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _seek_record_member(file: io.BufferedReader, position: int) -> bool:
    """Seek to the first gzip member at or after `position` that starts with a record.

    Return False and leave the file at EOF if there is none.
    """
    while True:
        file.seek(position)
        window = file.read(2 * READ_BYTES)
        for match in re.finditer(
            GZIP_MEMBER_MAGIC, window[: READ_BYTES + len(GZIP_MEMBER_MAGIC) - 1]
        ):
            try:
                prefix = zlib.decompressobj(GZIP_WBITS).decompress(
                    window[match.start() :], len(RECORD_START)
                )
            except zlib.error:
                continue
            if prefix == RECORD_START:
                file.seek(position + match.start())
                return True
        if len(window) <= READ_BYTES:
            return False
        position += READ_BYTES


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterable[bytes | DecompressionError]) -> None:
        self.pieces = iter(chunks)
        self.current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (size := self.current.readinto(buffer))
            and (chunk := next(self.pieces, None)) is not None
        ):
            if isinstance(chunk, DecompressionError):
                raise chunk
            self.current = io.BytesIO(chunk)
        return size
