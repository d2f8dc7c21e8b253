"""Running counts of bad records by sender and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, try_subtract
from pyspark.sql.streaming import DataStreamWriter

from cellmill.streaming.repeats import deduplicate_stream

_HOUR_MILLIS = 3_600_000
_TOTALS_SCHEMA = (
    "sender string, hour_start bigint, record_count bigint, bad_count bigint"
)


def track_error_rates(
    classified: DataFrame, path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Count a stream of classified records by ``sender`` and hour of ``ts``, writing to ``path``.

    Records are deduplicated by ``record_id`` with no watermark, so all ids are kept in on-disk
    state. Each micro-batch appends the totals it updated. Totals never decrease, so replayed or
    partially written batches are harmless.
    """
    hour_start = try_subtract("ts", pmod("ts", lit(_HOUR_MILLIS)))
    records = classified.select(
        "record_id", "sender", hour_start.alias("hour_start"), "reason"
    )
    totals = (
        deduplicate_stream(records, ["record_id"])
        .groupBy("sender", "hour_start")
        .agg(count("*").alias("record_count"), count("reason").alias("bad_count"))
    )
    return (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch_df, _: batch_df.write.mode("append").parquet(path))
    )


def read_error_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest ``track_error_rates`` totals per sender and hour, and add ``bad_share``."""
    return (
        spark.read.schema(_TOTALS_SCHEMA)
        .parquet(path)
        .groupBy("sender", "hour_start")
        .agg(*(F.max(name).alias(name) for name in ("record_count", "bad_count")))
        .withColumn("bad_share", col("bad_count") / col("record_count"))
    )
