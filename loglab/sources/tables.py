"""Helpers for creating, appending to and reading catalog tables.

Tables are created as external Parquet tables under their database's location.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from loglab.functions.common import quoted
from loglab.operators.gates import assert_widths
from loglab.session import spooled


def build_varchar_ddl(widths: Mapping[str, int]) -> str:
    """Build the DDL for `VARCHAR` columns of the given widths."""
    return ", ".join(
        f"{quoted(name)} VARCHAR({width})" for name, width in widths.items()
    )


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as DDL column definitions."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in df.dtypes)


def ensure_table(
    spark: SparkSession, name: str, schema_ddl: str, partition_by: Sequence[str] = ()
) -> None:
    """Create a table if it does not exist. Its `VARCHAR(n)` limits apply to every later write."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'static') {partition_clause} LOCATION :folder",
        {"folder": _new_table_location(spark, name)},
    )


def create_table_if_not_exists(df: DataFrame, name: str) -> None:
    """Create a table from `df`, or do nothing if it already exists.

    The table is registered only after its files are written, so an interrupted attempt leaves no table.
    """
    location = _new_table_location(df.sparkSession, name)
    df.write.format("parquet").mode("ignore").option("path", location).saveAsTable(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table, picking up recent writes from streams or other sessions."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_table(
    df: DataFrame, name: str, partition: Mapping[str, int] | None = None
) -> None:
    """Append rows, matching columns by name. `partition` sets static values for leading partition columns."""
    _insert("INTO", df, name, partition or {})


def truncate_partition(
    spark: SparkSession, name: str, partition: Mapping[str, int]
) -> None:
    """Remove all rows from a partition, including any written but never registered in the catalog."""
    _insert("OVERWRITE", spark.range(0).to(spark.table(name).schema), name, partition)


def write_fanout(
    source_df: DataFrame,
    outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
    append: Callable[[DataFrame, str], None] = append_table,
    check_widths: bool = True,
) -> None:
    """Write to multiple tables while computing `source_df` only once.

    `outputs` maps each table to the transform that derives its rows. `source_df` is spooled to
    shared storage, so each output reads only the columns it needs. No transaction spans the
    tables, so all outputs are validated against their `VARCHAR` limits before the first write.
    Callers that have already filtered out oversized rows can disable `check_widths`.
    """
    with spooled(source_df) as spooled_df:
        output_dfs = {
            name: transform(spooled_df) for name, transform in outputs.items()
        }
        if check_widths:
            for name, output_df in output_dfs.items():
                assert_widths(
                    output_df, get_varchar_limits(source_df.sparkSession, name), name
                )
        for name, output_df in output_dfs.items():
            append(output_df, name)


def get_varchar_limits(spark: SparkSession, name: str) -> dict[str, int]:
    """Return the maximum length of each `VARCHAR(n)` column in a table."""
    types, _ = _describe_table(spark, name)
    matches = {
        column: re.fullmatch(r"varchar\((\d+)\)", sql_type)
        for column, sql_type in types.items()
    }
    return {column: int(match[1]) for column, match in matches.items() if match}


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties from the catalog."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def set_table_properties(
    spark: SparkSession, name: str, properties: Mapping[str, str]
) -> None:
    """Set multiple table properties in a single catalog update."""
    assignments = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({assignments})")


def list_partitions(spark: SparkSession, name: str) -> list[dict[str, str]]:
    """List a table's registered partitions as column-to-value mappings."""
    paths = (row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect())
    return [
        dict(segment.split("=", 1) for segment in path.split("/")) for path in paths
    ]


def drop_partitions(
    spark: SparkSession, name: str, partitions: Sequence[Mapping[str, str]]
) -> None:
    """Drop partitions from an external table. Their files remain available to in-flight queries."""
    specs = [
        ", ".join(f"{column} = '{value}'" for column, value in spec.items())
        for spec in partitions
    ]
    if specs:
        spark.sql(
            f"ALTER TABLE {name} DROP IF EXISTS "
            + ", ".join(f"PARTITION ({spec})" for spec in specs)
        )


def _insert(
    mode: str, df: DataFrame, name: str, static_values: Mapping[str, int]
) -> None:
    types, partition_cols = _describe_table(df.sparkSession, name)
    aligned_df = df.select(*(quoted(col) for col in types if col not in static_values))
    spec = ", ".join(
        f"{col} = {static_values[col]}" if col in static_values else col
        for col in partition_cols
    )
    partition_clause = f"PARTITION ({spec})" if static_values else ""
    df.sparkSession.sql(
        f"INSERT {mode} {name} {partition_clause} SELECT * FROM {{rows}}",
        rows=aligned_df,
    )


def _describe_table(spark: SparkSession, name: str) -> tuple[dict[str, str], list[str]]:
    """Return a table's column types and partition columns. `DESCRIBE` lists partition columns twice."""
    rows = [
        (column, sql_type)
        for column, sql_type, _ in spark.sql(f"DESCRIBE {name}").collect()
    ]
    columns = [row for row in rows if not row[0].startswith("# ")]
    types = dict(columns)
    return types, [column for column, _ in columns[len(types) :]]


def _new_table_location(spark: SparkSession, name: str) -> str:
    """Return a unique location, so a new table never picks up files from a dropped table of the same name."""
    database, _, table = name.rpartition(".")
    root = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{root}/{table.strip('`')}-{uuid.uuid4().hex[:12]}"
