"""Exactly-once ingestion of deliveries, reading only the files that are not yet fully processed."""

from __future__ import annotations

import re
from datetime import datetime
from typing import Literal, get_args
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglab.functions.common import quoted
from loglab.operators.gates import assert_no_reasons
from loglab.operators.joins import lookup_join
from loglab.sources.runs import Run, ensure_run_table
from loglab.sources.workbooks import load_workbook_content, get_source_folder

# One row per part, where a part is the subset of a delivery's rows stored in a single file.
LEDGER_SCHEMA = (
    "delivery_id BIGINT, received_at TIMESTAMP_NTZ, file BIGINT, "
    "n_rows BIGINT, digest DECIMAL(38, 0), outcome STRING, file_finished BOOLEAN"
)
DELIVERY_KEY = ["delivery_id", "received_at"]
NO_FILE_VERSION = 0
# Above this many pending files, a run scans all files instead of building an IN-list filter.
MAX_NAMED_FILES = 50_000

LateRowPolicy = Literal["refuse", "append", "quarantine"]


def land_deliveries(deliveries: DataFrame, folder: str) -> DataFrame:
    """Append rows to a landing directory partitioned by arrival date, and return its full contents."""
    dated = deliveries.withColumn("received_date", F.to_date("received_at"))
    dated.hint("rebalance", "received_date").write.parquet(
        folder, "append", ["received_date"]
    )
    return (
        deliveries.sparkSession.read.schema(dated.schema)
        .parquet(folder)
        .drop("received_date")
    )


def claim_new_deliveries(
    run: Run,
    deliveries: DataFrame,
    id_column: str,
    received_before: datetime | None = None,
    late_rows: LateRowPolicy = "refuse",
) -> DataFrame:
    """Return the rows of deliveries not yet ingested by a completed run, up to an optional arrival cutoff.

    A delivery is keyed by its id and `received_at`. The run records its row count and digest in
    `<main table>_deliveries`, so ingestion tolerates out-of-order deliveries and the same rows
    reappearing in other files. Fully processed files are never read again.

    If an ingested delivery reappears with different rows, they may be late-arriving data or a modified
    copy. `late_rows` sets the policy: `refuse` raises `DataQualityError`, `append` ingests them as
    additional rows, and `quarantine` writes them to `<main table>_late_rows`.
    """
    if late_rows not in get_args(LateRowPolicy):
        raise ValueError(
            f"late_rows must be one of {get_args(LateRowPolicy)}, not {late_rows!r}."
        )
    if (folder := get_source_folder(deliveries)) is not None:
        return load_workbook_content(
            claim_new_deliveries(
                run, deliveries.drop("content"), id_column, received_before, late_rows
            ),
            folder,
        )
    ledger_table = f"{run.main_table}_deliveries"
    ensure_run_table(run.spark, ledger_table, LEDGER_SCHEMA)
    previous_parts = run.earlier_rows(ledger_table)
    rows = _read_unprocessed_files(deliveries, previous_parts if run.id > 1 else None)

    cutoff = (
        f"received_at < TIMESTAMP_NTZ '{received_before.isoformat()}'"
        if received_before
        else "true"
    )
    is_due = F.expr(f"{cutoff} OR received_at IS NULL")
    due_parts = _summarize_due_parts(
        rows, id_column, is_due, _is_projection_only(deliveries)
    )
    run.append(_classify_parts(due_parts, previous_parts, late_rows), ledger_table)
    parts = run.own_rows(ledger_table)
    reason = F.when(
        F.expr("delivery_id IS NULL OR received_at IS NULL"),
        f"one lacks {id_column} or received_at",
    ).when(
        F.col("outcome") == "refuse",
        "one that was taken has returned with other rows; choose what late_rows does",
    )
    assert_no_reasons(parts.withColumn("reason", reason), "The deliveries")

    def filter_by_outcome(*outcomes: str) -> DataFrame:
        keys = parts.filter(F.col("outcome").isin(*outcomes)).select(
            *DELIVERY_KEY, "file"
        )
        keys = keys.toDF(id_column, "received_at", "_file")
        return lookup_join(rows.filter(is_due), keys, keys.columns, "left_semi").select(
            *deliveries.columns
        )

    if late_rows == "quarantine":
        run.store(filter_by_outcome("quarantine"), f"{run.main_table}_late_rows")
    return filter_by_outcome("new", "append")


def _summarize_due_parts(
    df: DataFrame, id_column: str, is_due: Column, is_unfiltered: bool
) -> DataFrame:
    """Summarize the parts due for ingestion. A digest sums row hashes, so part digests add up to the delivery's."""
    row_hash = F.xxhash64(*map(quoted, sorted(df.drop("_file").columns))).cast(
        "decimal(28, 0)"
    )
    parts = df.groupBy(id_column, "received_at", "_file").agg(
        F.count("*"), F.sum(row_hash)
    )
    file_window = Window.partitionBy(
        "file", F.when(F.col("file") == NO_FILE_VERSION, F.col("delivery_id"))
    )
    parts = parts.toDF(*DELIVERY_KEY, "file", "n_rows", "digest")
    return parts.withColumn(
        "file_finished", F.bool_and(is_due).over(file_window) & is_unfiltered
    ).filter(is_due)


def _classify_parts(
    parts: DataFrame, previous_parts: DataFrame, late_rows: LateRowPolicy
) -> DataFrame:
    """Label each part `new`, `copy` (it or its whole delivery is a duplicate), or else with the `late_rows` policy."""
    fingerprint = F.struct("n_rows", "digest")
    delivery_window = Window.partitionBy(*DELIVERY_KEY)
    known_deliveries = previous_parts.groupBy(*DELIVERY_KEY).agg(
        F.collect_set(fingerprint).alias("known_parts"),
        *(
            F.expr(f"sum({name}) FILTER (WHERE outcome <> 'copy') AS known_{name}")
            for name in ("n_rows", "digest")
        ),
    )
    count_matches, digest_matches = (
        F.sum(n).over(delivery_window) == F.col(f"known_{n}")
        for n in ("n_rows", "digest")
    )
    is_duplicate = (
        F.array_contains("known_parts", fingerprint) | count_matches & digest_matches
    )
    outcome = (
        F.when(F.isnull("known_parts"), "new")
        .when(is_duplicate, "copy")
        .otherwise(late_rows)
    )
    # A non-file source returns its old rows on every run, so those duplicates are not recorded in the ledger.
    classified = parts.join(known_deliveries, DELIVERY_KEY, "left").withColumn(
        "outcome", outcome
    )
    return classified.filter(f"outcome <> 'copy' OR file <> {NO_FILE_VERSION}")


def _read_unprocessed_files(
    deliveries: DataFrame, ledger: DataFrame | None
) -> DataFrame:
    """Return rows with their file version in `_file`, skipping files that the ledger marks as finished.

    The file listing is anti-joined with the ledger. Only the pending files are collected to the
    driver, to build a filter that Spark applies before opening any file.
    """
    try:
        metadata = deliveries.metadataColumn("_metadata")
        df = deliveries.select(
            "*",
            _file_version(metadata).alias("_file"),
            metadata["file_path"].alias("_path"),
        )
    except AnalysisException:
        return deliveries.withColumn("_file", F.lit(NO_FILE_VERSION).cast("bigint"))
    if ledger is not None and (listing := _list_file_versions(deliveries)) is not None:
        pending_files = listing.join(
            ledger.filter("file_finished"), "file", "left_anti"
        ).take(MAX_NAMED_FILES + 1)
        if len(pending_files) <= MAX_NAMED_FILES:
            in_list = ", ".join(
                f"{version}L"
                for version in (NO_FILE_VERSION, *(row.file for row in pending_files))
            )
            # The listing skips hidden directories, which the caller may have specified explicitly.
            df = df.filter(f"_file IN ({in_list}) OR _path RLIKE '/[._]'")
    return df.drop("_path")


def _is_projection_only(deliveries: DataFrame) -> bool:
    """Return whether the plan only projects columns. A filter may hide rows of a file that a later run needs."""
    plan = deliveries._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.children().isEmpty()


def _list_file_versions(deliveries: DataFrame) -> DataFrame | None:
    """List the version of each `file` under the deepest common directory of the input files, if there are several."""
    spark = deliveries.sparkSession
    paths = deliveries._jdf.inputFiles()
    if len(paths) < 2:
        return None
    folder = spark._jvm.org.apache.commons.lang3.StringUtils.getCommonPrefix(
        paths
    ).rpartition("/")[0]
    if not urlsplit(folder).path.strip("/"):
        return None
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(folder))
    files = spark.read.load(escaped_path, "binaryFile", recursiveFileLookup=True)
    return files.select(_file_version(F.col("_metadata")).alias("file"))


def _file_version(metadata: Column) -> Column:
    """Hash a file's path, size and modification time into a version that changes on every rewrite."""
    return F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
