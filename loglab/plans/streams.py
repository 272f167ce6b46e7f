"""Trial runs of the streaming jobs: each loads all available input into a scratch schema and returns the output.

To maintain permanent tables, call the functions in `loglab.streaming` with your own tables and checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglab.plans.labs import LAB_INPUTS, REPORT_INPUTS
from loglab.plans.weblogs import LOG_INPUTS
from loglab.session import (
    SHUFFLE_SETTING,
    default_settings,
    new_scratch_folder,
    new_scratch_tables,
    get_shuffle_partitions,
)
from loglab.sources.files import read_inputs, stream_parquet
from loglab.sources.tables import read_table
from loglab.streaming import labs, weblogs
from loglab.streaming.sink import StreamOptions


def stream_log_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the detail table; return the table."""
    tables = new_scratch_tables(spark, "detail", "quarantine")
    _run_stream_to_completion(
        spark, data_dir, weblogs.stream_log_detail, LOG_INPUTS, tables
    )
    return read_table(spark, tables["detail_table"]).select(
        "batch_id", "dt", "link", "user_agent", "region"
    )


def stream_browser_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the report of each region's most popular browser; return the report."""
    tables = new_scratch_tables(spark, "report", "count")
    _run_stream_to_completion(
        spark, data_dir, weblogs.stream_browser_report, LOG_INPUTS, tables
    )
    return read_table(spark, tables["report_table"])


def stream_region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into hourly hit and visitor counts per region; return the counts."""
    tables = new_scratch_tables(spark, "traffic", "set_aside")
    _run_stream_to_completion(
        spark, data_dir, weblogs.stream_region_traffic, LOG_INPUTS, tables
    )
    return read_table(spark, tables["traffic_table"])


def stream_lab_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lab results into daily data quality metrics; return the metrics."""
    tables = new_scratch_tables(spark, "quality")
    _run_stream_to_completion(
        spark, data_dir, labs.stream_lab_quality, LAB_INPUTS, tables
    )
    return read_table(spark, tables["quality_table"])


def stream_patient_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lab results, alerting on each patient's second abnormal result; return the alerts."""
    tables = new_scratch_tables(spark, "alert", "evidence", "quarantine")
    _run_stream_to_completion(
        spark, data_dir, labs.stream_patient_alerts, REPORT_INPUTS, tables
    )
    return read_table(spark, tables["alert_table"]).drop("run_id")


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    inputs: Sequence[str],
    tables: Mapping[str, str],
) -> None:
    """Run a job with its first input as the streaming source until all available data is processed."""
    stream_name, *static_names = inputs
    stream_df = stream_parquet(spark, f"{data_dir}/{stream_name}.parquet", stream_name)
    static_dfs = read_inputs(spark, data_dir, *static_names)
    # State partitions are not coalesced at runtime, so the default shuffle setting would create 200 state stores.
    with default_settings(spark, {SHUFFLE_SETTING: str(get_shuffle_partitions(spark))}):
        job(
            stream_df,
            *static_dfs,
            StreamOptions(new_scratch_folder(spark, "stream")),
            **tables,
        ).awaitTermination()
