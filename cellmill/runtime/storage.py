"""Small-file I/O and folder listings on any file system that Spark can access."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from typing import Any

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and the fully qualified Hadoop path for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, independent of the working directory."""
    return hadoop_path(spark, path)[1].toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Convert an existing path to a URI for ``get_arrow_file_system``, resolving any mounts."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.resolvePath(jvm_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths that match a glob, including hidden ones that Spark skips."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or []
    ]


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, jvm_path = hadoop_path(spark, folder)
    return file_system.getContentSummary(jvm_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Parse a small JSON file, or return None if it doesn't exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    with closing(file_system.open(jvm_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON file atomically. An existing file is never overwritten."""
    file_system, jvm_path = hadoop_path(spark, path)
    temp_path = jvm_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(json.dumps(content).encode())
    if file_system.exists(jvm_path) or not file_system.rename(temp_path, jvm_path):
        raise FileExistsError(path)


def get_arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, for use inside Python tasks."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
