"""Readers for Parquet input tables and raw text files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

INPUT_SCHEMAS = {
    "log_lines": "data STRING, batch_id BIGINT, received_at TIMESTAMP_NTZ",
    "ip_lines": "data STRING",
    "lab_results": (
        "patient_id BIGINT, test_code STRING, raw_value STRING, "
        "sheet_id BIGINT, row_no INT, received_at TIMESTAMP_NTZ"
    ),
    "test_catalog": "id STRING, name STRING, unused STRING, min_value DOUBLE, max_value DOUBLE",
    "patients": "id BIGINT, name STRING, phone STRING",
    "lab_workbooks": "workbook_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, content BINARY",
    "mirror_log_lines": "data STRING, batch_id BIGINT, received_at TIMESTAMP_NTZ",
    "address_reviews": "review_id BIGINT, ip STRING, is_robot BOOLEAN, reviewed_at TIMESTAMP_NTZ",
    "desk_contacts": "id BIGINT, name STRING, phone STRING",
    "duplicate_reviews": "review_id BIGINT, id_a BIGINT, id_b BIGINT, same_person BOOLEAN, reviewed_at TIMESTAMP_NTZ",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_parquet(
    spark: SparkSession, path: str, name: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the input table `name` from files as they arrive at `path`, oldest first."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        **file_stream_options(max_files_per_batch)
    )
    # Use a glob pattern, since a literal streaming path must be a directory.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def file_stream_options(max_files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options. By default, Spark skips files more than a week older than the newest one."""
    limit = (
        {}
        if max_files_per_batch is None
        else {"maxFilesPerTrigger": str(max_files_per_batch)}
    )
    return {"maxFileAge": "36500d", **limit}


def is_existing_table(spark: SparkSession, source: str) -> bool:
    """Return whether `source` is the name of an existing table rather than a path."""
    try:
        return "/" not in source and spark.catalog.tableExists(source)
    except AnalysisException:
        return False


def scan_raw_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read raw lines into a `data` column from the table `source` if it exists, otherwise from text files."""
    if is_existing_table(spark, source):
        return spark.table(source).select("data")
    return spark.read.text(source, recursiveFileLookup=True).toDF("data")
