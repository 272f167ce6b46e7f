"""Derive a metadata record and a plain-text conversion record from each response in a WARC archive.

Input DataFrames have a `record` column containing the bytes of one complete WARC record.
Derivation takes a single pass with no shuffle. Derived record IDs depend only on the source record,
so task retries produce identical output.
"""

from __future__ import annotations

import io
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from loglab.llm import warc_format
from loglab.llm.corpus import Batches, map_arrays, map_batches, pack_row, unpack_row
from loglab.llm.html_text import Page, decode_page, extract_page_content
from loglab.llm.warc_format import (
    TERMINATOR,
    Message,
    digest,
    digest_matches,
    parse_message,
)
from loglab.llm.warc_stream import split_archive

HTML_TYPES = ("text/html", "application/xhtml+xml")
# Used to detect HTML when a payload has no Content-Type.
HTML_START_PATTERN = re.compile(
    rb"(?:\xef\xbb\xbf)?\s*<(?:!doctype html|!--|html|head|body|title|div|h1|p)[\s>]",
    re.I,
)
BYTES_PER_BATCH = 1 << 22
DERIVED_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in (
                "warc_type",
                "record_id",
                "refers_to",
                "target_uri",
                "block_digest",
            )
        ),
        ("problem", pa.string()),
        ("record", pa.binary()),
    ]
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the uncompressed or gzipped archives at `path` into the columns `file`, `record_no` and `record`.

    Each file is streamed through PyArrow by a single task, with only a few records in memory at a time.
    Corrupt segments and the headers of oversized records are also emitted as rows for `derive_records`
    to report. Subsequent records are read normally.
    """

    def read_records(uri: str) -> Iterator[tuple[int, bytes]]:
        filesystem, file_path = fs.FileSystem.from_uri(
            quote(unquote(re.sub("^s3a:", "s3:", uri)), safe="/:@")
        )
        with filesystem.open_input_file(file_path) as file:
            yield from enumerate(
                split_archive(io.BufferedReader(file, BYTES_PER_BATCH))
            )

    # Spark lists the files and bin-packs them into tasks by size. It never opens them, as `content` is not selected.
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    paths_df = files_df.select(
        F.struct(F.col("path").alias("file")).alias("row"), "_metadata.file_path"
    )
    return _flat_map_rows(
        paths_df,
        read_records,
        pa.schema([("record_no", pa.int64()), ("record", pa.binary())]),
    )


def derive_records(records_df: DataFrame) -> DataFrame:
    """Replace each response with its derived records (`DERIVED_SCHEMA`), passing other columns through.

    The `metadata` record is JSON containing all WARC and HTTP headers of the source, its digests and
    their verification results, and the page title and links. The `conversion` record contains the text
    and is produced for HTML and plain text, even if empty. Both refer to the response, and the metadata
    record also links to the conversion record. A payload with no Content-Type is converted if it starts like HTML.

    `problem` is null, `digest_mismatch`, or the reason text extraction failed: `undecodable` for an invalid
    transfer or content encoding, or `too_large` if the decompressed payload exceeds the size limit.
    A record that is null, truncated or missing its ID yields one `malformed` row with a null `record`.
    A record that was too large to read yields the same kind of row, marked `too_large`.
    Non-response records are dropped. Responses are not deduplicated.
    """
    packed_df = records_df.select(
        pack_row().withField("record", F.lit(0)).alias("row"),
        F.col("record").cast("binary"),
    )
    return _flat_map_rows(packed_df, derive, DERIVED_SCHEMA)


def write_archives(
    records_df: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write non-null records to a new directory, with one archive per task and `warc_type`.

    `compression` is `none` or `gzip`. With `gzip`, each record is a separate member, so readers can start
    at any record. Spark always names the files `part-*.txt`, so readers detect compression from the content.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(
            f"Archives are compressed by 'gzip' or 'none', not {compression!r}."
        )

    def gzip_records(values: pa.Array) -> pa.Array:
        return pa.array(
            [warc_format.gzip_record(value or b"") for value in values.to_pylist()],
            pa.binary(),
        )

    df = records_df.where("record IS NOT NULL").select("warc_type", "record")
    line_sep = TERMINATOR
    if compression == "gzip":
        df = df.withColumn(
            "record", map_arrays(gzip_records, "BINARY", F.col("record"))
        )
        line_sep = b"\0"
    # The text writer preserves raw bytes. Strip the common suffix here, as it is written back as the line separator.
    body = F.substring("record", 1, F.length("record") - len(line_sep)).cast("string")
    df.select("warc_type", body).write.partitionBy("warc_type").text(
        output_dir, "none", line_sep.decode()
    )


def derive(data: bytes | None) -> Iterator[tuple]:
    """Yield the `DERIVED_SCHEMA` rows for one WARC record."""
    source = parse_message(data or b"")
    fields = source.by_name()
    source_id = fields.get("warc-record-id")
    length = warc_format.parse_content_length(fields)
    target_uri = fields.get("warc-target-uri")
    date = fields.get("warc-date")
    if (
        not source.first_line.startswith("WARC/")
        or not source_id
        or length is None
        or length > len(source.body)
    ):
        is_oversized = (
            source.first_line.startswith("WARC/")
            and (length or 0) > warc_format.MAX_BLOCK_BYTES
        )
        yield None, None, source_id, target_uri, None, (
            "too_large" if is_oversized else "malformed"
        ), None
        return
    if fields.get("warc-type", "").lower() != "response":
        return

    metadata, text, problem = _extract_response_metadata(
        source, fields, source.body[:length]
    )
    blocks = {
        "metadata": (
            "application/json",
            json.dumps(metadata, ensure_ascii=False, separators=(",", ":")),
        )
    }
    if text is not None:
        blocks["conversion"] = "text/plain; charset=utf-8", text
    ids = {
        warc_type: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}')}>"
        for warc_type in blocks
    }
    for warc_type, (content_type, content) in blocks.items():
        block = content.encode(errors="replace")
        block_digest = digest(block)
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", ids[warc_type]),
            ("WARC-Date", date),
            ("WARC-Target-URI", target_uri),
            ("WARC-Refers-To", source_id),
            # The WARC standard allows this header on metadata records but not on conversion records.
            (
                "WARC-Concurrent-To",
                ids.get("conversion") if warc_type == "metadata" else None,
            ),
            ("WARC-Block-Digest", block_digest),
            ("Content-Type", content_type),
        ]
        yield warc_type, ids[
            warc_type
        ], source_id, target_uri, block_digest, problem, warc_format.format_record(
            headers, block
        )


def _extract_response_metadata(
    source: Message, fields: dict[str, str], block: bytes
) -> tuple[dict, str | None, str | None]:
    """Return a response's metadata, extracted text (or None) and `problem` code (or None)."""
    is_http = block.startswith(b"HTTP/")
    response = parse_message(block) if is_http else Message("", [], block)
    headers = response.by_name() if is_http else fields
    payload = response.body
    page = None
    problem = None
    try:
        if "chunked" in headers.get("transfer-encoding", "").lower():
            payload = warc_format.dechunk(payload)
        page = _parse_payload(payload, headers)
    except warc_format.PayloadTooLargeError:
        problem = "too_large"
    except ValueError:
        problem = "undecodable"

    block_digest = fields.get("warc-block-digest")
    payload_digest = fields.get("warc-payload-digest")
    block_ok = digest_matches(block_digest, block)
    # Crawlers may compute the payload digest before or after dechunking, so accept either.
    payload_ok = digest_matches(payload_digest, payload) or digest_matches(
        payload_digest, response.body
    )
    metadata = {
        "warc_headers": source.fields,
        "http_status_line": response.first_line,
        "http_headers": response.fields,
        "block": {
            "length": len(block),
            "digest": block_digest or digest(block),
            "verified": block_ok,
        },
        "payload": {
            "length": len(payload),
            "digest": payload_digest or digest(payload),
            "verified": payload_ok,
        },
        "title": page and page.title,
        "links": page.links if page else [],
    }
    return (
        metadata,
        page and page.text,
        "digest_mismatch" if False in (block_ok, payload_ok) else problem,
    )


def _parse_payload(payload: bytes, headers: dict[str, str]) -> Page | None:
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain", ""):
        return None
    content = warc_format.decompress(
        payload, headers.get("content-encoding", "").lower()
    )
    if not media_type and not HTML_START_PATTERN.match(content):
        return None
    text = decode_page(content, content_type)
    return (
        Page(None, text, [])
        if media_type == "text/plain"
        else extract_page_content(text)
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Flat-map `func` over the second column of `df`, keeping the `row` struct's fields on each output row.

    Each tuple from `func` must end with its bytes (or None), which are used to size the output batches.
    """

    def flat_map_batches(batches: Batches) -> Batches:
        for packed_rows, values in (batch.columns for batch in batches):
            results = (
                (row_idx, *result)
                for row_idx, value in enumerate(values)
                for result in func(value.as_py())
            )
            while output_batch := _next_batch(results):
                row_indices, *columns = zip(*output_batch)
                arrays = [
                    packed_rows.take(pa.array(row_indices)),
                    *map(pa.array, columns, schema.types),
                ]
                yield pa.record_batch(arrays, ["row", *schema.names])

    mapped_df = map_batches(
        df, flat_map_batches, StructType([df.schema["row"], *from_arrow_schema(schema)])
    )
    return unpack_row(mapped_df, **{name: F.col(name) for name in schema.names})


def _next_batch(results: Iterator[tuple]) -> list[tuple]:
    batch, batch_bytes = [], 0
    for result in results:
        batch.append(result)
        batch_bytes += len(result[-1] or b"")
        if batch_bytes >= BYTES_PER_BATCH:
            break
    return batch
