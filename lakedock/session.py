"""Spark session configuration and the shared directory for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakedock.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SPARK_CONF = {
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With isolation enabled, each stream cold-starts its own class loader and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single batch generates more classes than the default cache size of 100, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def session_builder(app_name: str = "lakedock") -> SparkSession.Builder:
    """Return a session builder with the project's default configuration. The caller sets the master."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def use_default_conf(
    spark: SparkSession, setting: str, value: str
) -> AbstractContextManager[None]:
    """Temporarily apply a Spark setting unless the session already sets it."""
    return overriding(spark, setting, spark.conf.get(setting, None) or value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel file listing to one task per core instead of Spark's default of one per directory."""
    num_cores = spark.sparkContext.defaultParallelism
    return use_default_conf(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(num_cores),
    )


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits concurrent jobs. On exit, wait for all of them and raise if any failed."""
    futures: list[Future] = []

    def submit(job: Callable, *args: object) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(job), *args))
        return futures[-1]

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    In local mode, this falls back to a temporary directory. On a cluster the setting is required,
    because a temporary directory would scatter data across the executors' local disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakedock-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return storage.join(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def resolve_output_folder(
    spark: SparkSession, tables: str, output: str | None, purpose: str
) -> str:
    """Return ``output``, which must not contain the input ``tables``, or a new work directory if it is None."""
    if output is None:
        return new_work_folder(spark, purpose)
    storage.require_outside_output(spark, tables, output)
    return output


def _new_temp_path(spark: SparkSession, parent: str | None, purpose: str) -> str:
    return (
        new_work_folder(spark, purpose)
        if parent is None
        else storage.join(parent, f"{purpose}-{uuid.uuid4().hex}")
    )


def _write_and_reload(rows: DataFrame, parent: str | None, purpose: str) -> DataFrame:
    spark = rows.sparkSession
    temp_path = _new_temp_path(spark, parent, purpose)
    # The upstream shuffle files are no longer needed once the table is written.
    with use_default_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(temp_path)
    return spark.read.schema(rows.schema).parquet(storage.escape_glob(temp_path))


class Scratch:
    """Context manager that deletes its intermediate tables on exit, even after a failure.

    Tables materialized in the scope are written to a dedicated directory, and only that directory is deleted.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def __enter__(self) -> Scratch:
        self._outer = _scratch_folder.get()
        self._folder = _new_temp_path(self._spark, self._outer, "scratch")
        self._token = _scratch_folder.set(self._folder)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _scratch_folder.reset(self._token)
        storage.remove_temp_folder(self._spark, self._folder)

    def keep(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``rows`` in the enclosing scope, if any, so the result outlives this one."""
        return _write_and_reload(rows, self._outer, purpose)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a Parquet table under the shared directory and read it back.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it gives the optimizer accurate
    size statistics, so a small result is broadcast and a large one is not. Inside a ``Scratch``,
    the table is deleted when the scope exits.
    """
    return _write_and_reload(rows, _scratch_folder.get(), purpose)


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute ``aggregates`` in the same pass, returning the table and the metrics."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df, purpose), observation.get
