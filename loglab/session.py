"""SparkSession defaults and helpers for the shared scratch directory."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

# By default, a file stream launches one task per file just to list a batch of small files.
FILE_LISTING_CONFIG = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}
# When rows contain entire texts or files, default-sized Arrow batches are too large for a Python worker.
ARROW_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)
}

# Performance and housekeeping settings; none of them affect query results.
TUNING_CONFIG = {
    **FILE_LISTING_CONFIG,
    **ARROW_BATCH_CONFIG,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Cleanup stack of the innermost `temporary_spools` block, unwound on exit.
_spool_cleanup: ContextVar[ExitStack | None] = ContextVar("spool_cleanup", default=None)


def session_builder(app_name: str = "loglab") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=TUNING_CONFIG)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if it is unset."""
    return int(
        spark.conf.get(SHUFFLE_SETTING, None) or spark.sparkContext.defaultParallelism
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, accessible to all executors.

    If the setting is missing, a local session uses a temporary directory that is deleted on process
    exit. A cluster session raises `RuntimeError` because its executors do not share a local disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if folder is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="loglab-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def new_scratch_tables(spark: SparkSession, *roles: str) -> dict[str, str]:
    """Create a schema in the shared directory and return table names as `<role>_table` job arguments."""
    schema = f"loglab_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE SCHEMA {schema} LOCATION :folder",
        {"folder": new_scratch_folder(spark, "schema")},
    )
    return {f"{role}_table": f"{schema}.{role}" for role in roles}


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame, **options: str) -> DataFrame:
    """Materialize `df` as Parquet with `options`; unlike `truncate_lineage`, gives column pruning and size stats."""
    if (cleanup := _spool_cleanup.get()) is not None:
        return cleanup.enter_context(spooled(df, **options))
    return _through_parquet(df, new_scratch_folder(df.sparkSession, "spool"), **options)


@contextmanager
def spooled(df: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize `df` as Parquet for the actions inside the block, and delete the files on exit."""
    folder = new_scratch_folder(df.sparkSession, "spool")
    try:
        yield _through_parquet(df, folder, **options)
    finally:
        _delete_spool_dir(df.sparkSession, folder)


def spool_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` in order, materializing each result as Parquet. Only the final result's files are kept."""
    spark, previous_folder = df.sparkSession, None
    for step in steps:
        folder = new_scratch_folder(spark, "spool")
        with temporary_spools():
            df = _through_parquet(step(df), folder)
        if previous_folder is not None:
            _delete_spool_dir(spark, previous_folder)
        previous_folder = folder
    return df


def materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame], df: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize `df` with `spool` or `truncate_lineage` and return it with metrics observed in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation,
            *(metric.alias(f"total{n}") for n, metric in enumerate(metrics)),
        )
    )
    return materialized, list(observation.get.values())


@contextmanager
def temporary_spools() -> Iterator[None]:
    """On exit, delete the files that `spool` wrote inside the block or decorated function."""
    with ExitStack() as cleanup:
        cleanup.callback(_spool_cleanup.reset, _spool_cleanup.set(cleanup))
        yield


@contextmanager
def alongside(spark: SparkSession, work: Callable[[], None]) -> Iterator[None]:
    """Run `work` in a background thread, concurrently with the block's Spark jobs, and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield
        future.result()


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Resolve `location` to a Hadoop file system and qualified path, as Spark's built-in readers do."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(sc._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def _through_parquet(df: DataFrame, folder: str, **options: str) -> DataFrame:
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _delete_spool_dir(spark: SparkSession, folder: str) -> None:
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.delete(path, True)
