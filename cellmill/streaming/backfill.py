"""Backfill a streaming job's target by replaying historical data through the job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from cellmill.runtime.workspace import scratch_folder
from cellmill.streaming.folders import watch_folder


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_into_batches(
    df: DataFrame, order_col: str, batch_count: int = 3
) -> list[DataFrame]:
    """Split rows into consecutive batches of similar size by a time or sequence column."""
    time = col(order_col).cast("timestamp").cast("double")
    probabilities = [i / batch_count for i in range(1, batch_count)]
    boundaries = df.select(time.alias("time")).approxQuantile(
        "time", probabilities, 0.01
    )
    batch_no = sum(((time > boundary).cast("int") for boundary in boundaries), lit(0))
    return [df.filter(coalesce(batch_no, lit(0)) == i) for i in range(batch_count)]


def backfill(
    df: DataFrame, order_col: str, job: Callable[[DataFrame, str], DataStreamWriter]
) -> None:
    """Replay ``df`` through a streaming job in batches, restarting the job between them.

    ``job`` receives a stream with the schema of ``df`` and a checkpoint path. Each batch is
    processed in as many size-limited micro-batches as needed.
    """
    spark = df.sparkSession
    with scratch_folder(spark, "inbox") as input_dir, scratch_folder(
        spark, "progress"
    ) as checkpoint_path:
        writer = job(
            watch_folder(spark, input_dir, "parquet", df.schema), checkpoint_path
        )
        for batch_df in split_into_batches(df, order_col):
            batch_df.write.mode("append").parquet(input_dir)
            run_available_now(writer)
