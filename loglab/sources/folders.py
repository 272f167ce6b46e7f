"""Distributed directory listing and file reads on executors.

Spark's built-in readers hold the entire listing on the driver and skip empty and hidden files.
Here the listing is a DataFrame, and the driver only tracks whether directories remain to be listed.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglab.session import (
    resolve_hadoop_path,
    materialize_with_metrics,
    get_shuffle_partitions,
    spool,
)

# Maximum directories a task lists beyond those assigned to it; the rest are redistributed in the next round.
FOLDERS_PER_TASK = 32
MAX_NAMES_PER_BATCH = 2000
MAX_BYTES_PER_BATCH = 4 * 1024 * 1024
# Hadoop's staging directory for uncommitted job output.
TEMPORARY_FOLDER = "_temporary"
MISSING_FILES_SETTING = "spark.sql.files.ignoreMissingFiles"


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Qualify a path as Spark does, defaulting to the cluster's file system when it has no scheme."""
    return resolve_hadoop_path(spark, folder)[1].toString()


def resolve_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path that tasks use for a `file:`, `hdfs:`, `s3a:` or `gs:` directory."""
    uri = quote(qualify_path(spark, folder), safe="/:@")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def list_files(
    spark: SparkSession, folder: str, suffix: str = "", recursive: bool = True
) -> DataFrame:
    """Return the qualified `path`, `size` and `modified` time of each file ending in `suffix` (case-insensitive).

    Directories are listed in rounds: a small tree needs one task, and a large one quickly fans out to all.
    A single directory cannot be split across tasks. The result is a snapshot materialized as Parquet.
    Directory symlinks are followed unless they form a cycle.
    """
    filesystem, root = resolve_filesystem(spark, folder)
    if filesystem.get_file_info(root).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"There is no folder {folder}.")
    schema = pa.schema(
        {"inside": pa.string(), "size": pa.int64(), "millis": pa.int64()}
    )

    def list_entries(relative_path: str) -> Iterator[fs.FileInfo]:
        if not relative_path and (root_info := filesystem.get_file_info(root)).is_file:
            yield root_info
        elif filesystem.type_name == "local":
            # Arrow returns all directory entries at once, whereas a locally mounted directory can be scanned lazily.
            with suppress(FileNotFoundError), os.scandir(
                root + relative_path
            ) as dir_entries:
                yield from (
                    filesystem.get_file_info(entry.path) for entry in dir_entries
                )
        else:
            yield from filesystem.get_file_info(
                fs.FileSelector(root + relative_path, allow_not_found=True)
            )

    def should_traverse(entry: fs.FileInfo) -> bool:
        if entry.type != fs.FileType.Directory or entry.base_name == TEMPORARY_FOLDER:
            return False
        if (
            filesystem.type_name != "local"
            or not (link := Path(entry.path)).is_symlink()
        ):
            return True
        return not any(
            ancestor.resolve().is_relative_to(link.resolve())
            for ancestor in link.parents
        )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = deque(
            relative_path
            for batch in batches
            for relative_path in batch["inside"].to_pylist()
        )
        folder_budget = len(queue) + FOLDERS_PER_TASK
        while queue and folder_budget:
            files, folder_budget = [], folder_budget - 1
            for entry in list_entries(queue.popleft()):
                if entry.is_file and entry.base_name.lower().endswith(suffix.lower()):
                    files.append(
                        (
                            entry.path.removeprefix(root),
                            entry.size,
                            entry.mtime_ns // 1_000_000,
                        )
                    )
                elif recursive and should_traverse(entry):
                    queue.append(entry.path.removeprefix(root))
                if len(files) == MAX_NAMES_PER_BATCH:
                    yield pa.record_batch(list(map(list, zip(*files))), schema)
                    files = []
            if files:
                yield pa.record_batch(list(map(list, zip(*files))), schema)
        yield pa.RecordBatch.from_pylist(
            [{"inside": relative_path} for relative_path in queue], schema
        )

    file_listings = []
    pending_folders = spark.range(1).select(F.lit("").alias("inside")).coalesce(1)
    n_pending = 1
    while n_pending:
        listing = pending_folders.mapInArrow(
            walk, "inside STRING, size BIGINT, millis BIGINT"
        )
        entries, (n_pending,) = materialize_with_metrics(
            spool, listing, F.count_if(F.isnull("size"))
        )
        file_listings.append(entries.filter("size IS NOT NULL"))
        pending_folders = (
            entries.filter("size IS NULL")
            .select("inside")
            .repartition(get_shuffle_partitions(spark), "inside")
        )
    path = F.concat(F.lit(qualify_path(spark, folder)), "inside").alias("path")
    return reduce(DataFrame.union, file_listings).select(
        path, "size", F.timestamp_millis("millis").alias("modified")
    )


def read_file_content(spark: SparkSession, folder: str, path: Column | str) -> Column:
    """Return a binary column with the content of the file at a qualified `path` under `folder`.

    A missing file fails the query. If `spark.sql.files.ignoreMissingFiles` is enabled, the content
    is null instead, so that the row is kept and can be reported.
    """
    (filesystem, root), prefix = resolve_filesystem(spark, folder), qualify_path(
        spark, folder
    )
    ignore_missing = spark.conf.get(MISSING_FILES_SETTING).lower() == "true"

    def read_file(file_path: str) -> bytes | None:
        try:
            with filesystem.open_input_file(
                root + file_path.removeprefix(prefix)
            ) as file:
                return file.read()
        except FileNotFoundError:
            if ignore_missing:
                return None
            raise

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            contents, buffered_bytes = [], 0
            for position, file_path in enumerate(paths.to_pylist(), 1):
                contents.append(read_file(file_path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= MAX_BYTES_PER_BATCH or position == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    return F.arrow_udf(read_files, "BINARY")(path)
