"""Write streams to tables with exactly-once semantics, one load per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, current_timestamp, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from cellmill.model import RECORD_ORIGIN_COLUMNS
from cellmill.operators.mapping import Mapper, positional_mapper, to_cells_and_rejects
from cellmill.operators.validation import filter_valid_records, rejects
from cellmill.options import ImportOptions
from cellmill.plans.importing import validate_target, load_mutations, map_records
from cellmill.sources.files import FILE_SCHEMA, read_records
from cellmill.streaming.folders import watch_folder
from cellmill.streaming.repeats import deduplicate_stream
from cellmill.tables.table import CellTable


def stream_import(
    records: DataFrame,
    options: ImportOptions,
    table: CellTable,
    checkpoint_path: str,
    *,
    redelivered: bool = False,
    mapper: Mapper = positional_mapper,
) -> DataStreamWriter:
    """Import a stream of records, producing the same table contents as a single batch import.

    Records without a timestamp default to the micro-batch timestamp.

    Args:
        checkpoint_path: The stream's checkpoint location.
        redelivered: Whether the source may redeliver a record at the same position. Duplicates of
            valid records are harmless, so state is kept only for rejects, to quarantine each once.
    """
    validate_target(table, options)
    ts_columns = ["ts"] if "ts" in records.columns else []
    timestamped = records.withColumn(
        "ts", coalesce(*ts_columns, unix_millis(current_timestamp()))
    )
    mutations = map_records(timestamped, options, mapper)
    rows = to_cells_and_rejects(mutations)
    if redelivered:
        dedup_keys = [name for name in RECORD_ORIGIN_COLUMNS if name in records.columns]
        if "position" not in dedup_keys:
            raise ValueError(
                "redelivered records can only be recognised by their position"
            )
        unique_rejects = deduplicate_stream(
            to_cells_and_rejects(rejects(mutations)), dedup_keys
        )
        rows = to_cells_and_rejects(filter_valid_records(mutations)).union(
            unique_rejects
        )
    return stream_into_table(rows, table, checkpoint_path)


def stream_folder(
    folder: str,
    options: ImportOptions,
    table: CellTable,
    checkpoint_path: str,
    mapper: Mapper = positional_mapper,
) -> DataStreamWriter:
    """Import every file that arrives in a directory, regardless of age or size.

    Files must arrive atomically. The stream contains only paths, which Spark's file source already
    holds on the driver. Each micro-batch of paths is read in the same way as a batch import. Files
    without a timestamp default to the micro-batch timestamp.
    """
    validate_target(table, options)

    def import_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = f"stream {get_query_id(batch_df)}"
        step = str(batch_id)
        paths = (
            [] if table.finished(run, step) else batch_df.toArrow()["path"].to_pylist()
        )
        if paths:
            mutations = map_records(
                read_records(table.spark, paths, options), options, mapper
            )
            load_mutations(table, mutations, run=run, step=step)

    files = watch_folder(table.spark, folder, "binaryFile", FILE_SCHEMA).select("path")
    return files.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        import_batch
    )


def stream_into_table(
    writes: DataFrame, table: CellTable, checkpoint_path: str
) -> DataStreamWriter:
    """Append a stream of writes to a table.

    An existing ``load_id`` is preserved, which keeps a replica consistent with its source. Writes
    without one share a single new id for the lifetime of the stream.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = f"stream {get_query_id(batch_df)}"
        step = str(batch_id)
        if table.finished(run, step):
            # A batch replayed after a crash must still be evaluated to update any streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, run=run, step=step)

    return writes.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(append_batch)


def get_query_id(batch_df: DataFrame) -> str:
    """Return the streaming query id from inside ``foreachBatch``.

    The id is stable across restarts from the same checkpoint.
    """
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
