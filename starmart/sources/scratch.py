"""Intermediate tables in the folder that the cluster names in `spark.checkpoint.dir`.

A written table survives the loss of any executor, cuts a long lineage, and has a size that Spark
knows, which is what decides whether it may be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import StarmartError
from starmart.sources import files

_scoped_temp_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, local sessions use a temporary directory and others raise StarmartError.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise StarmartError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(_process_folder().name).as_uri()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/starmart/{label}-{uuid4().hex}"


def temporary_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path that the enclosing `temporary_tables` block, if any, cleans up."""
    folder = new_folder(spark, label)
    if (temp_folders := _scoped_temp_folders.get()) is not None:
        temp_folders.append(folder)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once, write them to Parquet and return a DataFrame that reads them back.

    The files are deleted when the enclosing `temporary_tables` block exits, or on application
    exit if there is no such block.
    """
    spark = rows.sparkSession
    folder = temporary_folder(spark, label)
    rows.write.parquet(folder)
    if _scoped_temp_folders.get() is None:
        file_system, jvm_path = files.hadoop_path(spark, folder)
        file_system.deleteOnExit(jvm_path)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the intermediate tables created inside the block when it exits.

    Yields a `materialize` bound to the outer scope, for results that must outlive the block.
    """
    outer_context = copy_context()
    temp_folders: list[str] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield lambda rows, label: outer_context.copy().run(materialize, rows, label)
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            file_system, jvm_path = files.hadoop_path(spark, folder)
            file_system.delete(jvm_path, True)


@cache
def _process_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="starmart-", ignore_cleanup_errors=True)
