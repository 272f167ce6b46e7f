"""Streaming jobs for lab results and workbooks. The test catalog and patient contacts are static tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglab.jobs.workbook_loads import RESULT_TABLE, only_accepted, register_workbooks
from loglab.labs.audits import compute_daily_quality
from loglab.labs.decoding import get_abnormal_results, decode_strict
from loglab.labs.intake import judge_workbooks, result_rows, store_result_cells
from loglab.labs.reports import filter_invalid_results, get_min_phone_per_patient
from loglab.labs.retests import ARRIVAL_ORDER
from loglab.labs.tallies import MIN_BAD
from loglab.operators.joins import prefilter_history
from loglab.session import spool, temporary_spools
from loglab.sources.deliveries import claim_new_deliveries
from loglab.sources.files import INPUT_SCHEMAS
from loglab.sources.keyed import KeyedTable
from loglab.sources.runs import Run, ensure_run_table
from loglab.sources.tables import get_schema_ddl
from loglab.sources.workbooks import overlooked_workbooks, stream_workbook_folder
from loglab.streaming.sink import StreamOptions, start_stream

ALERT_SCHEMA = "patient_id BIGINT, alerted_at TIMESTAMP_NTZ, sheet_id BIGINT, row_no INT, phone STRING"
EVIDENCE_SCHEMA = "patient_id BIGINT, received_at TIMESTAMP_NTZ, sheet_id BIGINT, row_no INT, position INT"
DECODED_SCHEMA = f"{RESULT_TABLE}, test_name STRING, measurement DOUBLE, verdict STRING"


def stream_lab_quality(
    result_stream: DataFrame,
    catalog: DataFrame,
    options: StreamOptions,
    *,
    quality_table: str,
) -> StreamingQuery:
    """Maintain daily data quality metrics. State is only one row per day, so it is never evicted."""
    metrics_df = compute_daily_quality(result_stream, catalog)
    table = KeyedTable(quality_table, ["received_date"]).ensure(
        result_stream.sparkSession, get_schema_ddl(metrics_df)
    )
    return start_stream(
        metrics_df,
        options,
        table.changes,
        "lab_quality_stream",
        table.merge,
        "update",
        [table],
    )


def stream_patient_alerts(
    result_stream: DataFrame,
    catalog: DataFrame,
    patients: DataFrame,
    options: StreamOptions,
    *,
    alert_table: str,
    evidence_table: str,
    quarantine_table: str,
    min_bad: int = MIN_BAD,
) -> StreamingQuery:
    """Write one alert per patient, for the abnormal result that brings their count to `min_bad`.

    `evidence_table` holds each patient's first `min_bad` abnormal results with their `position`.
    It is the stream's only state, and it never expires.
    """
    spark = result_stream.sparkSession
    ensure_run_table(spark, alert_table, ALERT_SCHEMA)
    state_table = KeyedTable(evidence_table, ("patient_id", "position")).ensure(
        spark, EVIDENCE_SCHEMA
    )
    ensure_run_table(
        spark, quarantine_table, f"{INPUT_SCHEMAS['lab_results']}, reason STRING"
    )
    all_phones_df = spool(get_min_phone_per_patient(patients))
    batch_rank = F.row_number().over(
        Window.partitionBy("patient_id").orderBy(*ARRIVAL_ORDER)
    )

    def write_batch(batch_df: DataFrame, run: Run) -> None:
        run.append(
            filter_invalid_results(decode_strict(batch_df, catalog)), quarantine_table
        )
        # Spark applies this limit in each task before the shuffle, which mitigates skew on patient_id.
        earliest_df = (
            get_abnormal_results(batch_df, catalog)
            .withColumn("in_batch", batch_rank)
            .filter(f"in_batch <= {min_bad}")
        )
        earliest_df, history_df = prefilter_history(
            earliest_df, run.earlier_rows(state_table.changes), ["patient_id"]
        )
        prior_counts_df = history_df.groupBy("patient_id").agg(
            F.max("position").alias("seen")
        )
        position = F.expr("coalesce(seen, 0) + in_batch")
        evidence_df = earliest_df.join(
            prior_counts_df, "patient_id", "left"
        ).withColumn("position", position)
        state_table.merge(evidence_df.filter(f"position <= {min_bad}"), run)
        triggering_df = run.own_rows(state_table.changes).filter(
            f"position = {min_bad}"
        )
        triggering_df, phones_df = prefilter_history(
            triggering_df, all_phones_df, ["patient_id"]
        )
        alerts_df = triggering_df.withColumnRenamed("received_at", "alerted_at").join(
            phones_df, "patient_id", "left"
        )
        run.append(alerts_df, alert_table)

    return start_stream(
        result_stream,
        options,
        alert_table,
        "patient_alert_stream",
        write_batch,
        compacted=[state_table],
    )


def stream_workbook_ingest(
    folder: str,
    catalog: DataFrame,
    options: StreamOptions,
    *,
    decoded_table: str,
    register_table: str,
    max_files_per_batch: int | None = None,
    sweep_seconds: int = 600,
) -> StreamingQuery:
    """Append strictly decoded rows from files arriving in a folder, rejecting invalid files entirely.

    Spark's file source skips empty and hidden files. Executors scan the folder for those when the
    stream starts, and again with the next micro-batch once `sweep_seconds` have elapsed.
    """
    spark = catalog.sparkSession
    ensure_run_table(spark, decoded_table, DECODED_SCHEMA)

    def ingest_workbooks(workbooks_df: DataFrame, run: Run) -> None:
        cells_df = store_result_cells(workbooks_df, spool)
        decoded_df = decode_strict(result_rows(cells_df), catalog)
        accepted_df = register_workbooks(
            judge_workbooks(cells_df, filter_invalid_results(decoded_df)),
            register_table,
            run,
        )
        run.append(only_accepted(decoded_df, accepted_df), decoded_table)

    def write_batch(batch_df: DataFrame, run: Run) -> None:
        nonlocal last_scan_time
        if time.monotonic() - last_scan_time >= sweep_seconds:
            last_scan_time = time.monotonic()
            if (skipped_df := overlooked_workbooks(run.spark, folder)) is not None:
                batch_df = claim_new_deliveries(
                    run, skipped_df, "workbook_id"
                ).unionByName(batch_df)
        ingest_workbooks(batch_df, run)

    last_scan_time = time.monotonic()
    with temporary_spools():
        if (pending_df := overlooked_workbooks(spark, folder)) is not None:
            scan_run = Run.begin(spark, decoded_table, "workbook_sweep")
            if not (
                pending_df := claim_new_deliveries(scan_run, pending_df, "workbook_id")
            ).isEmpty():
                ingest_workbooks(pending_df, scan_run)
                scan_run.finish()
    workbook_stream = stream_workbook_folder(spark, folder, max_files_per_batch)
    return start_stream(
        workbook_stream, options, decoded_table, "workbook_stream", write_batch
    )
