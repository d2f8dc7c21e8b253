"""Deduplicate redelivered rows in a stream."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate a stream by key with no watermark. All keys are kept in state indefinitely.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated row would overload one
    task. To reduce that skew, each task drops exact duplicates locally before the shuffle.

    Unbounded state would outgrow the heap, so the session is configured to use RocksDB unless a
    state store provider is already set.
    """
    conf = stream.sparkSession.conf
    if conf.get(f"{_STATE_STORE}.providerClass", None) is None:
        for name, value in _ROCKSDB_SETTINGS.items():
            conf.set(f"{_STATE_STORE}.{name}", value)
    return stream.mapInArrow(distinct_within_batches, stream.schema).dropDuplicates(
        key_columns
    )


def distinct_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop exact duplicate rows within each Arrow batch."""
    for batch in batches:
        yield from pa.table(batch).group_by(batch.schema.names).aggregate(
            []
        ).to_batches()
