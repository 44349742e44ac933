"""Spark session helpers and shared storage for data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cdcflow.functions.names import quote_sql_string

# These settings only improve performance or reduce console output; job results don't depend on them.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCRATCH_PROPERTY = "cdcflow.scratch"


def build_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = "file://" + tempfile.mkdtemp(prefix="cdcflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the active scratch directory, or the shared directory if there is none."""
    base_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_PROPERTY
    ) or get_shared_folder(spark)
    return f"{base_dir}/interim-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary directory that is deleted on exit.

    Data needed afterwards must be written to another location before the block exits.
    """
    sc = spark.sparkContext
    scratch_dir = new_temp_path(spark)
    previous_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_dir)
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_temp_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse within the block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of the block and restore the previous values on exit.

    A setting that already has the requested value, e.g. from another thread, is neither set nor restored.
    """
    previous_settings = {
        key: old_value
        for key, value in settings.items()
        if (old_value := spark.conf.get(key, None)) != value
    }
    for key in previous_settings:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small Spark jobs share the available cores.

    Waits for all steps to finish before raising any exception. Steps must not apply conflicting session settings.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


class Workspace:
    """A unique directory and catalog database that isolate a run's output from other runs."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.name = f"{label}_{uuid.uuid4().hex[:12]}"
        self.root = f"{get_shared_folder(spark)}/{self.name}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @cached_property
    def database(self) -> str:
        self.spark.sql(
            f"CREATE DATABASE {self.name} LOCATION {quote_sql_string(self.path('database'))}"
        )
        return self.name

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"
