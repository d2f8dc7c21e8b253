"""Convert any batch or streaming DataFrame to records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellmill.functions.text import is_binary
from cellmill.operators.records import split_records


def from_source(
    df: DataFrame,
    record: str = "record",
    *,
    position: str | None = None,
    source_id: str | None = None,
    ts: str | None = None,
) -> DataFrame:
    """Map already split records to the record schema. The arguments name columns of ``df``.

    Null records are dropped. Without a position or source id to order by, ties between writes with
    the same timestamp are broken in favour of the greater value.
    """
    metadata_columns = {"source_id": source_id, "position": position, "ts": ts}
    return df.select(
        col(record).alias("record"),
        *(
            col(column).cast("bigint").alias(name)
            for name, column in metadata_columns.items()
            if column
        ),
    ).filter(col("record").isNotNull())


def records_from_contents(
    chunks: DataFrame, record_sep: str, binary: bool = False
) -> DataFrame:
    """Split file or chunk ``content`` into records, using each end offset as ``position``."""
    if is_binary(chunks, "content") != binary:
        content = col("content").cast("binary" if binary else "string")
        chunks = chunks.withColumn("content", content)
    records = split_records(chunks, record_sep, offsets=True)
    return records.withColumnRenamed("end_offset", "position").drop(
        "record_no", "start_offset"
    )
