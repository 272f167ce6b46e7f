"""Incremental upserts into patient tables as result sheets arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.labs.decoding import get_abnormal_results
from loglab.labs.retests import ARRIVAL_ORDER, SERIES_KEY
from loglab.labs.tallies import MIN_BAD
from loglab.operators.relational import count_by, distinct_on, filter_not_null
from loglab.session import temporary_spools
from loglab.sources.deliveries import LateRowPolicy, claim_new_deliveries
from loglab.sources.files import INPUT_SCHEMAS
from loglab.sources.keyed import KeyedTable
from loglab.sources.runs import Run

FLAGGED_SCHEMA = "patient_id BIGINT, n_bad BIGINT, flagged_run INT, changed_run INT"


@temporary_spools()
def update_flagged_patients(
    results: DataFrame,
    catalog: DataFrame,
    *,
    flagged_table: str,
    received_before: datetime | None = None,
    min_bad: int = MIN_BAD,
    late_rows: LateRowPolicy = "refuse",
) -> None:
    """Add abnormal results from new deliveries to each patient's count and flag those who reach `min_bad`.

    The table exposes only flagged patients; counts for the others are kept in its changelog.
    """
    spark = results.sparkSession
    table = KeyedTable(flagged_table, ["patient_id"]).ensure(
        spark, FLAGGED_SCHEMA, shown="flagged_run IS NOT NULL"
    )
    run = Run.begin(spark, table.changes, "flagged_patients")
    new_results = claim_new_deliveries(
        run, results, "sheet_id", received_before, late_rows
    )
    new_counts = count_by(
        get_abnormal_results(new_results, catalog), ["patient_id"], "added"
    )
    n_bad_expr = "added + coalesce(stored.n_bad, 0)"
    updates = table.with_stored(new_counts, run).selectExpr(
        "patient_id",
        f"{n_bad_expr} AS n_bad",
        f"coalesce(stored.flagged_run, if({n_bad_expr} >= {min_bad}, {run.id}, NULL)) AS flagged_run",
        f"{run.id} AS changed_run",
    )
    table.merge(updates, run)
    run.finish()


@temporary_spools()
def merge_latest_results(results: DataFrame, *, latest_table: str) -> None:
    """Upsert the latest result per patient and test. Sheets can be applied in any order and safely replayed."""
    spark = results.sparkSession
    table = KeyedTable(latest_table, SERIES_KEY).ensure(
        spark, INPUT_SCHEMAS["lab_results"]
    )
    run = Run.begin(spark, table.changes, "latest_results")
    incoming = distinct_on(
        filter_not_null(results, *SERIES_KEY),
        SERIES_KEY,
        [*ARRIVAL_ORDER, "raw_value"],
        greatest=True,
    )
    is_newer = F.struct(*ARRIVAL_ORDER) > F.struct(
        *(f"stored.{column}" for column in ARRIVAL_ORDER)
    )
    table.merge(
        table.with_stored(incoming, run).filter(F.isnull("stored") | is_newer), run
    )
    run.finish()
