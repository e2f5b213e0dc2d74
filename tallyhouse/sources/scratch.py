"""Intermediate data, stored in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from inspect import signature
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's configured checkpoint folder.

    A local session falls back to a temporary folder that is deleted when Python exits. On a
    cluster the setting is required, because executors can't access the driver's temporary folder.
    """
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new folder path, cleaned up with the active ``scratch_scope`` or else at exit."""
    if scope := _SCOPE.get():
        return f"{scope}/{purpose}-{uuid4().hex}"
    return Folder(spark, get_checkpoint_folder(spark)).create_until_exit(purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch data on exit, so long-running streams don't accumulate it."""
    with Folder(spark, get_checkpoint_folder(spark)).create_briefly("scope") as folder:
        token = _SCOPE.set(folder)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def cleans_up[**P, T](job: Callable[P, T]) -> Callable[P, T]:
    """Decorate a job to run in a ``scratch_scope``. Its result must not depend on scratch data.

    The job's first argument must be a ``SparkSession`` or a ``Warehouse``.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        first_arg = signature(job).bind(*args, **kwargs).args[0]
        with scratch_scope(
            first_arg if isinstance(first_arg, SparkSession) else first_arg.spark
        ):
            return job(*args, **kwargs)

    return wrapper


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and return a scan of the result.

    Unlike caching, this survives executor loss. Unlike ``checkpoint()``, it gives downstream
    steps column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
