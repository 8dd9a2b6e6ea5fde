"""Spark session setup and shared storage for intermediate results."""

import functools
import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import ParamSpec
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from paperkite.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_ENV_VAR = "PAPERKITE_LOCAL_FOLDER"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark caches only 100 generated classes by default, so a session that alternates between
    # several jobs would repeat compilation and JIT warm-up on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Upstream shuffle files are never read again once a table has been written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_TABLE_SCOPE: ContextVar[ExitStack | None] = ContextVar("table_scope", default=None)
_Arguments = ParamSpec("_Arguments")


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName("paperkite")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local_mode(spark):
        set_defaults(
            spark, {_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
        )
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Without that setting it lies in the session's warehouse. On a cluster that is refused if it is
    on a local file system, as it is by default. On a single machine the environment variable
    ``PAPERKITE_LOCAL_FOLDER`` may name another.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and _is_local_mode(spark):
        folder = os.environ.get(LOCAL_FOLDER_ENV_VAR)
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/paperkite"
        if urlsplit(folder).scheme in ("", "file") and not _is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_folder(spark: SparkSession) -> str:
    """Return a temporary shared folder, deleted when the table scope or application exits."""
    parent = get_shared_folder(spark)
    fs = FileSystem(spark, parent)
    scope = _TABLE_SCOPE.get()
    if scope is None:
        return fs.temporary_folder(parent)
    return scope.enter_context(fs.work_folder(parent))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table in the shared folder and read it back.

    The table survives executor loss and lasts until the table scope or application exits. Unlike a
    checkpoint, it supports column pruning and gives the optimizer its actual size, so estimation
    errors do not compound across steps.
    """
    spark = df.sparkSession
    table_path = f"{new_intermediate_folder(spark)}/rows"
    with with_defaults(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(table_path)
    return spark.read.schema(df.schema).parquet(table_path)


@contextmanager
def _use_table_scope(scope: ExitStack) -> Iterator[None]:
    token = _TABLE_SCOPE.set(scope)
    try:
        yield
    finally:
        _TABLE_SCOPE.reset(token)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete tables materialized within the block on exit. Required for long-running jobs."""
    with ExitStack() as scope, _use_table_scope(scope):
        yield


def keeping_only_result(
    build: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate tables."""

    @functools.wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        with ExitStack() as scope:
            with _use_table_scope(scope):
                result_df = build(*args, **kwargs)
            return materialize(result_df)

    return wrapper
