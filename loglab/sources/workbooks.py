"""Parallel readers for .xlsx files, with one file as the unit of work."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglab.operators.joins import estimate_bytes
from loglab.session import truncate_lineage, get_shuffle_partitions, temporary_spools
from loglab.sources import xlsx
from loglab.sources.files import file_stream_options
from loglab.sources.folders import read_file_content, list_files, qualify_path

# Pickle the xlsx module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
FOLDER_OPTIONS = {"pathGlobFilter": "*.[xX][lL][sS][xX]", "recursiveFileLookup": "true"}
# Spark's file readers skip paths matching this pattern, as well as zero-byte files.
HIDDEN_PATH_PATTERN = r"/(\.|_[^/=]*(/|$))"
# Metadata key for the folder that a `content` column is read from, one file per row.
SOURCE_FOLDER_KEY = "loglab.from_folder"
# A table with fewer bytes per core than this would leave cores idle.
SPLIT_BYTES = 128 * 1024 * 1024


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all .xlsx files under a folder as `workbook_id`, `file_name`, `received_at` and `content`.

    A top-level file named `delivery-<number>.xlsx` uses that number as its ID; any other file uses
    a hash of its path and modification time. Empty and hidden files are included.

    The folder is listed once, eagerly, on the executors. Content is read lazily, so filtering on
    the other columns avoids opening the excluded files.
    """
    with temporary_spools():
        files_df = _as_deliveries(list_files(spark, folder, ".xlsx"), folder)
        return _with_content(truncate_lineage(_repartition_by_file(files_df)), folder)


def load_workbook_content(files_df: DataFrame, folder: str) -> DataFrame:
    """Repartition by `file_name` and add each file's `content`. The files must be under `folder`."""
    return _with_content(_repartition_by_file(files_df), folder)


def get_source_folder(files_df: DataFrame) -> str | None:
    """Return the folder that `content` is read from, or None if it does not come from a folder."""
    return (
        files_df.schema["content"].metadata.get(SOURCE_FOLDER_KEY)
        if "content" in files_df.columns
        else None
    )


def stream_workbook_folder(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream each file once, regardless of age, except those returned by `overlooked_workbooks`."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    files_df = reader.load(
        folder, **FOLDER_OPTIONS, **file_stream_options(max_files_per_batch)
    )
    content = F.col("content").alias("content", metadata={SOURCE_FOLDER_KEY: folder})
    return _as_deliveries(
        files_df.withColumnRenamed("modificationTime", "modified"), folder, content
    )


def overlooked_workbooks(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the `read_workbook_folder` rows for files that Spark's readers skip, or None if there are none."""
    files_df = list_files(spark, folder, ".xlsx")
    skipped_df = files_df.filter(
        (F.col("size") == 0) | _relative_path(spark, folder).rlike(HIDDEN_PATH_PATTERN)
    )
    return (
        None
        if skipped_df.isEmpty()
        else _with_content(_as_deliveries(skipped_df, folder), folder)
    )


def scan_workbooks(
    spark: SparkSession, folder: str, sheet: str, columns: Mapping[str, str | int]
) -> DataFrame:
    """Read the named sheet from every readable file in a folder, including source file and row number."""
    cells_df = read_sheets(
        read_workbook_folder(spark, folder).drop("received_at"), sheet, columns
    )
    return cells_df.filter("row_no IS NOT NULL").drop("status")


def read_sheets(
    files_df: DataFrame, sheet: str, columns: Mapping[str, str | int]
) -> DataFrame:
    """Parse one sheet from each file's `content` into string columns.

    `columns` maps output names to headers or positions. Each file yields one row with a null
    `row_no`, so that unreadable and empty files are not lost, followed by one row per sheet row.
    All rows include the file's `status` and its other columns.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    output_cols = [*passthrough_cols, "status", "row_no", *columns]
    source_cols = list(columns.values())
    schema = (
        StructType([files_df.schema[name] for name in passthrough_cols])
        .add("status", "string")
        .add("row_no", "integer")
    )
    for name in columns:
        schema.add(name, "string")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                status, rows = xlsx.read_sheet(content.as_py(), sheet, source_cols)
                row_numbers, *cells = zip((None,) * (len(source_cols) + 1), *rows)
                n_rows = len(row_numbers)
                arrays = [
                    pa.repeat(batch[name][index], n_rows) for name in passthrough_cols
                ]
                arrays += [pa.repeat(status, n_rows), pa.array(row_numbers, pa.int32())]
                yield pa.record_batch(
                    arrays + [pa.array(values, pa.string()) for values in cells],
                    output_cols,
                )

    return _repartition_if_small(files_df).mapInArrow(parse_batches, schema)


def _relative_path(spark: SparkSession, folder: str) -> Column:
    return F.substr("path", F.lit(len(qualify_path(spark, folder)) + 1))


def _as_deliveries(
    files_df: DataFrame, folder: str, *passthrough_cols: Column
) -> DataFrame:
    relative_path = _relative_path(files_df.sparkSession, folder)
    delivery_id = F.regexp_extract(
        relative_path, r"^/delivery-(0|-?[1-9][0-9]*)\.xlsx\z", 1
    ).try_cast("bigint")
    return files_df.select(
        F.coalesce(delivery_id, F.xxhash64("path", "modified")).alias("workbook_id"),
        F.col("path").alias("file_name"),
        F.col("modified").cast("timestamp_ntz").alias("received_at"),
        *passthrough_cols,
    )


def _repartition_by_file(files_df: DataFrame) -> DataFrame:
    # Use an explicit partition count, because a small listing row can refer to a large file.
    return files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "file_name"
    )


def _with_content(files_df: DataFrame, folder: str) -> DataFrame:
    content = read_file_content(files_df.sparkSession, folder, "file_name")
    return files_df.select(
        "*", content.alias("content", metadata={SOURCE_FOLDER_KEY: folder})
    )


def _repartition_if_small(files_df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores. Folder sources and large tables keep their partitioning."""
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    if (
        get_source_folder(files_df) is not None
        or estimate_bytes(files_df) >= n_cores * SPLIT_BYTES
    ):
        return files_df
    return files_df.repartition(
        n_cores, *(name for name in files_df.columns if name != "content")
    )
