"""Utilities for Spark sessions, checkpointing to shared storage and concurrent job execution."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tallyloom.sources.folders import HadoopFileSystem

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCAN_PARALLELISM = "spark.sql.leafNodeDefaultParallelism"

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("tallyloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster with the SQL config of `spark` and the given overrides."""
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # A second `getOrCreate` can leave application-level configs in a session, and those cannot be copied.
        with suppress(AnalysisException):
            new_session.conf.set(name, value)
    for name, value in overrides.items():
        new_session.conf.set(name, value)
    return new_session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a cloned session with `settings`, leaving the original session unchanged."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        new_session = clone_session(df.sparkSession, settings)
        return new_session.table(
            f"{new_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        df.sparkSession.catalog.dropGlobalTempView(view_name)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None) or _get_local_folder(spark)
            )
        return sc.getCheckpointDir()


def _get_local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tallyloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the checkpoint directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Checkpoint one or more DataFrames concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(spark, lambda name: checkpoint(tables[name]), tables)


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Prefer this to `checkpoint` for large results, as it allows column pruning."""
    return _written(df, new_scratch_path(df.sparkSession, "stage"))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like `stage`, but clean up on exit so that jobs and long-running streams leave no temporary files behind."""
    checkpoint_dir = get_shared_folder(df.sparkSession)
    with HadoopFileSystem(df.sparkSession, checkpoint_dir).temporary(
        f"{checkpoint_dir}/stage"
    ) as temp_dir:
        yield _written(df, f"{temp_dir}/rows")


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if it has fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


@contextmanager
def scan_position(df: DataFrame) -> Iterator[Column | None]:
    """Yield a unique row ID column for a plain file scan, stable across reads within the context.

    Yields None for any other DataFrame, since its row order may be nondeterministic.
    """
    spark = df.sparkSession
    with ExitStack() as cleanup:
        # IDs depend on the input splits, so pin the parallelism to keep them stable when executors are added or removed.
        if spark.conf.get(_SCAN_PARALLELISM, None) is None:
            spark.conf.set(_SCAN_PARALLELISM, spark.sparkContext.defaultParallelism)
            cleanup.callback(spark.conf.unset, _SCAN_PARALLELISM)
        yield monotonically_increasing_id() if _is_strict_file_scan(df) else None


def _is_strict_file_scan(df: DataFrame) -> bool:
    """Check for a plain Parquet or FAILFAST file scan. In lenient parse modes, rows depend on the columns read."""
    plan = df._jdf.queryExecution().analyzed()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().getClass().getSimpleName() != "HadoopFsRelation"
    ):
        return False
    return plan.relation().toString() == "parquet" or plan.relation().options().get(
        "mode"
    ).contains("FAILFAST")


def map_concurrently(
    spark: SparkSession, job: Callable[[str], T], names: Iterable[str]
) -> dict[str, T]:
    """Run `job(name)` for each name in a thread pool, since sequential small jobs would underutilize the cluster."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in input order."""
    jobs_by_id = {str(index): job for index, job in enumerate(jobs)}
    return list(
        map_concurrently(
            spark, lambda job_id: jobs_by_id[job_id](), jobs_by_id
        ).values()
    )
