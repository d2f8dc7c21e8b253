"""Source-to-target reconciliation for imports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellmill.errors import IntegrityError
from cellmill.operators.audits import count_surviving_writes
from cellmill.operators.validation import import_stats
from cellmill.runtime.workspace import checkpoint
from cellmill.tables.table import CellTable


def reconcile(classified_records: DataFrame, table: CellTable) -> DataFrame:
    """Reconcile imported records against the table's contents, per ``source_id``.

    Each source cell is either ``kept`` or superseded by a write from the same or another source.

    Raises:
        IntegrityError: The source totals don't match the table's write and current cell counts.
    """
    source_stats = import_stats(classified_records, "source_id")
    report = checkpoint(
        source_stats.select("source_id", "record_count", "bad_count", "cell_count")
        .join(count_surviving_writes(table.writes()), "source_id", "left")
        .fillna(0)
        .withColumn(
            "lost_to_other", col("cell_count") - col("kept") - col("lost_in_file")
        )
    )
    expected = tuple(report.agg(F.sum("cell_count"), F.sum("kept")).fillna(0).first())
    actual = sum(load.cell_count for load in table.live_loads()), table.scan().count()
    if expected != actual:
        raise IntegrityError(
            f"{table.path} has {actual} writes and current cells, not {expected}"
        )
    return report
