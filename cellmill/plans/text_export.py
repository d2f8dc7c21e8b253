"""Export table rows as delimited text that can be re-imported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    lit,
    size,
    when,
)

from cellmill.errors import IntegrityError
from cellmill.functions.text import split_on
from cellmill.model import CELL_KEY
from cellmill.operators.mapping import (
    positional_mapper,
    to_cells_and_rejects,
    to_mutations,
)
from cellmill.operators.reads import in_columns
from cellmill.operators.validation import bad_record_reason
from cellmill.operators.versions import aggregate_by, latest_write
from cellmill.options import ImportOptions
from cellmill.runtime.workspace import scratch_folder, materialize_to_parquet
from cellmill.sources.files import read_records


def format_records(writes: DataFrame, options: ImportOptions) -> DataFrame:
    """Format each row's current values as a ``fields`` array and a delimited ``record``.

    The format has no escaping and can't represent a skipped field. ``record`` is null if a missing
    column precedes a populated one, and ``exported`` indicates whether the row would round-trip.
    """
    if options.strip_until is not None:
        raise ValueError("labels were stripped on import and can't be written again")
    spec = options.spec
    values = [
        latest_write(writes, in_columns([column])).value for column in spec.columns
    ]
    values.insert(spec.key_position, col("row_key"))
    rows = aggregate_by(
        writes.filter(in_columns(spec.columns)),
        ["row_key"],
        array(*values).alias("slots"),
    )
    fields, record = col("fields"), col("record")
    has_no_gaps = F.slice("slots", 1, size(fields)) == fields
    terminated = concat(record, lit(options.record_sep))
    can_round_trip = (
        (split_on(terminated, options.record_sep) == array(record, lit("")))
        & (split_on(record, options.field_sep) == fields)
        & bad_record_reason(fields, spec.width, spec.key_position).isNull()
    )
    return (
        rows.withColumn("fields", array_compact("slots"))
        .withColumn("record", when(has_no_gaps, array_join(fields, options.field_sep)))
        .withColumn("exported", record.isNotNull() & can_round_trip)
        .drop("slots")
    )


def export_text(writes: DataFrame, path: str, options: ImportOptions) -> None:
    """Write rows as text to ``<path>/records``, and unexportable rows to ``<path>/held_back``.

    Raises:
        IntegrityError: Re-importing the written files doesn't reproduce the exported cells.
    """
    spark = writes.sparkSession
    with scratch_folder(spark, "export") as scratch_path:
        rows = materialize_to_parquet(
            format_records(writes, options), f"{scratch_path}/rows"
        )
        exported = rows.filter("exported")
        exported.select("record").write.text(
            f"{path}/records", lineSep=options.record_sep
        )
        rows.filter("NOT exported").select("row_key", "record").write.parquet(
            f"{path}/held_back"
        )

        def to_signed_cells(mutations: DataFrame, sign: int) -> DataFrame:
            cells = to_cells_and_rejects(mutations)
            return cells.select(*CELL_KEY, "value", lit(sign).alias("balance"))

        reimported = positional_mapper(
            read_records(spark, f"{path}/records", options), options
        )
        mismatch = (
            to_signed_cells(to_mutations(exported, options), 1)
            .union(to_signed_cells(reimported, -1))
            .groupBy(*CELL_KEY, "value")
            .agg(F.sum("balance").alias("balance"))
            .filter("balance <> 0")
            .first()
        )
    if mismatch is not None:
        raise IntegrityError(
            f"{path} doesn't read back as written, at key {mismatch.row_key!r}"
        )


def read_text_export(
    spark: SparkSession, path: str, options: ImportOptions
) -> DataFrame:
    """Read exported and held-back rows as ``row_key``, ``record`` and an ``exported`` flag."""
    exported = positional_mapper(
        read_records(spark, f"{path}/records", options), options
    )
    held_back = spark.read.schema("row_key string, record string").parquet(
        f"{path}/held_back"
    )
    return exported.select("row_key", "record", lit(True).alias("exported")).union(
        held_back.withColumn("exported", lit(False))
    )
