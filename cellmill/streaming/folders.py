"""Stream files as they arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellmill.runtime.session import TASK_BYTES, core_count

# Config key for the maximum input bytes per micro-batch. A larger file gets its own micro-batch.
MAX_BATCH_BYTES = "spark.cellmill.maxBatchBytes"

# By default, Spark ignores files that are more than a week older than the newest file.
_MAX_FILE_AGE = "10000000d"


def watch_folder(
    spark: SparkSession, folder: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Stream every file in a directory, regardless of age. Files must arrive atomically.

    Micro-batches are limited to ``spark.cellmill.maxBatchBytes``, which defaults to the input size
    of four full tasks per core.
    """
    batch_bytes = spark.conf.get(
        MAX_BATCH_BYTES, str(4 * TASK_BYTES * core_count(spark))
    )
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.load(
        folder,
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=batch_bytes,
    )
