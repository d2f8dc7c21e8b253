"""Work folders and checkpoints under ``spark.checkpoint.dir``, which all executors share."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellmill.errors import CellmillError
from cellmill.runtime.session import session_setting
from cellmill.runtime.storage import hadoop_path

# Folders that this process has named and written. Only these may be removed.
_own_folders: set[str] = set()


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared folder, which must be configured except in local mode.

    A local session falls back to a temporary folder that is removed on process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise CellmillError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="cellmill-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for output that outlives the call writing it."""
    return f"{get_shared_root(spark).rstrip('/')}/cellmill/{label}-{uuid.uuid4().hex}"


def get_session_folder(spark: SparkSession, name: str) -> str:
    """Return a path for ``name`` in the shared folder that is stable within this application."""
    return f"{get_shared_root(spark).rstrip('/')}/cellmill/{spark.sparkContext.applicationId}/{name}"


@contextmanager
def own_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique folder name to write to, and remove the folder if the block raises.

    On success, the folder is registered as owned, so ``remove_owned_folder`` accepts it and its
    direct children.
    """
    name = f"{prefix}{uuid.uuid4().hex}"
    try:
        yield name
    except Exception:
        file_system, jvm_path = hadoop_path(spark, f"{parent}/{name}")
        file_system.delete(jvm_path, True)
        raise
    _own_folders.add(f"{parent}/{name}")


def is_owned_folder(path: str) -> bool:
    """Return whether this process wrote ``path`` or its parent using ``own_folder``."""
    return path in _own_folders or path.rpartition("/")[0] in _own_folders


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder written by this process. Raise ``CellmillError`` for any other path."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not is_owned_folder(jvm_path.toString()):
        raise CellmillError(f"{path} wasn't written by this process")
    file_system.delete(jvm_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder for intermediate files, and remove it when the block exits."""
    path = new_folder_path(spark, label)
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)
    try:
        yield path
    finally:
        file_system.delete(jvm_path, True)


@contextmanager
def scratch_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame to Parquet files, which are removed on exit."""
    with scratch_folder(spark, label) as folder:
        yield lambda df: materialize_to_parquet(df, f"{folder}/{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    # Re-alias the columns to avoid ambiguous references in a join with the original DataFrame.
    return df.checkpoint().toDF(*df.columns)


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back.

    Upstream shuffle files are cleaned up immediately rather than at the next garbage collection.
    """
    spark = df.sparkSession
    with session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
