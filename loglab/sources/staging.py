"""Staging of intermediate results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglab.functions.common import first_matching_rule, quoted
from loglab.operators.gates import assert_no_reasons


def cast_columns_strict(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select the given columns and cast them to the given SQL types.

    Raises `DataQualityError` if any value cannot be cast, regardless of ANSI mode.
    """
    casts = {
        name: F.col(quoted(name)).try_cast(sql_type) for name, sql_type in types.items()
    }
    failures = {
        f"bad_{name}": F.col(quoted(name)).isNotNull() & value.isNull()
        for name, value in casts.items()
    }
    assert_no_reasons(
        df.select(
            F.struct(*map(quoted, types)), first_matching_rule(failures).alias("reason")
        ),
        "Rows",
    )
    return df.select(*casts.values()).toDF(*types)


def register_temp_view(df: DataFrame, name: str, persist: bool = False) -> DataFrame:
    """Register `df` as a session-scoped temp view that later steps and SQL queries can share.

    `spark.catalog.dropTempView(name)` drops the view and releases its cache.
    """
    (df.persist() if persist else df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)
