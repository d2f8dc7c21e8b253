"""A durable commit log of the writes to a directory."""

from __future__ import annotations

import threading
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cellmill.errors import TableError
from cellmill.runtime.session import empty_frame
from cellmill.runtime.storage import exists, write_json_atomic
from cellmill.sources.files import limit_listing_parallelism, without_wildcards


class Journal:
    """An append-only log of numbered, immutable JSON files under ``<path>/_journal``.

    A Parquet append that fails midway leaves partial output visible, so each write goes to its own
    directory and is committed only once a journal entry references it. A journal is thread-safe,
    but only one process at a time should write to it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._count = 0
        self._lock = threading.RLock()

    def count(self) -> int:
        """Count the entries by exponential search, relying on their numbers being consecutive."""
        with self._lock:
            stride = 1
            while stride:
                if exists(self._spark, self._file(self._count + stride - 1)):
                    self._count += stride
                    stride *= 2
                else:
                    stride //= 2
            return self._count

    def entries(self, schema: str) -> DataFrame:
        """Read all entries with ``schema`` plus a 0-based ``entry_no``. Fail on corrupt entries."""
        if not self.count():
            return empty_frame(self._spark, f"{schema}, entry_no bigint")
        pattern = f"{without_wildcards(self._path)}/_journal/{'[0-9]' * 10}.json"
        # Passing only a glob makes Spark log a stack trace. Recursive lookup deduplicates files.
        paths = [without_wildcards(self._file(0)), pattern]
        reader = self._spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        with limit_listing_parallelism(self._spark):
            entries = reader.json(
                paths, schema, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
            )
        return entries.withColumn(
            "entry_no", expr("bigint(left(_metadata.file_name, 10))")
        )

    def append(self, entry: dict[str, Any]) -> None:
        """Append an entry atomically."""
        with self._lock:
            try:
                write_json_atomic(self._spark, self._file(self.count()), entry)
            except FileExistsError as error:
                raise TableError(
                    f"another process is writing to {self._path}"
                ) from error

    def _file(self, entry_no: int) -> str:
        return f"{self._path}/_journal/{entry_no:010d}.json"
