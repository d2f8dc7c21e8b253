"""Parse dump records into typed revisions and pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, max_by, struct, unix_millis, when

from cellmill.functions.text import (
    after_marker,
    split_on,
    parse_bigint,
    split_on_spaces,
)
from cellmill.model import PRECEDENCE_COLUMNS, RECORD_ORIGIN_COLUMNS
from cellmill.operators.mapping import rows_to_cells
from cellmill.operators.ordering import RangeBuckets, with_window_columns
from cellmill.operators.reads import to_wide
from cellmill.operators.records import split_fields
from cellmill.operators.versions import aggregate_by
from cellmill.runtime.workspace import checkpoint, materialize_to_parquet
from cellmill.tables.table import CellTable, create_table
from cellmill.wiki.dumps import DUMP_OPTIONS, LABELS

TYPED_COLUMNS = (
    "page_id",
    "title",
    "edited_at",
    "editor",
    "editor_id",
    "categories",
    "links",
    "comment",
    "minor",
    "word_count",
)
PAGE_COLUMNS = ("rev_id", "title", "editor", "cat", "main", "textdata")

# The fields of a revision's header line, in order, with the regex that each must match.
_HEADER_PATTERNS = {
    "label": LABELS[0],
    "page_id": "[0-9]{1,18}",
    "rev_id": "[0-9]{1,18}",
    "title": r"[^ \n]+",
    "time": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z",
    "editor": r"[^ \n]+",
    "editor_id": r"[^ \n]+",
}
_BODY_PATTERN = "".join(rf"\n{label}(?: [^\n]*)?" for label in LABELS[1:])
_REVISION_PATTERN = rf"\A{' '.join(_HEADER_PATTERNS.values())}{_BODY_PATTERN}\z"


def is_revision(record: Column) -> Column:
    """Return whether a record has a valid header and exactly the expected labelled lines."""
    edit_time = get(
        split_on(record, " ", len(_HEADER_PATTERNS)),
        list(_HEADER_PATTERNS).index("time"),
    )
    return record.rlike(_REVISION_PATTERN) & edit_time.try_cast("timestamp").isNotNull()


def parse_revisions(records: DataFrame, *columns: str) -> DataFrame:
    """Parse the requested columns from the latest well-formed record for each ``rev_id``.

    The available columns are ``TYPED_COLUMNS``, ``PAGE_COLUMNS`` and ``edit_ts`` (the edit time in
    epoch milliseconds). Request only what you need, since every requested column is shuffled.
    """
    parsed = split_fields(
        records.filter(is_revision(col("record"))), DUMP_OPTIONS.field_sep
    )
    column_exprs = _revision_columns()
    payload = struct(*(column_exprs[name].alias(name) for name in columns))
    precedence = struct(
        *(name for name in PRECEDENCE_COLUMNS if name in records.columns)
    )
    return (
        parsed.withColumn("head", split_on(get("fields", 0), " "))
        .groupBy(column_exprs["rev_id"].alias("rev_id"))
        .agg(max_by(payload, precedence).alias("newest"))
        .select("rev_id", "newest.*")
    )


def get_latest_revisions(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``edit_ts`` and the requested columns of the latest revision for each ``title``."""
    revisions = parse_revisions(records, "title", "edit_ts", *columns)
    latest = max_by(struct("edit_ts", *columns), struct("edit_ts", "rev_id"))
    return aggregate_by(revisions, ["title"], latest.alias("latest")).select(
        "title", "latest.*"
    )


def with_previous_revision(
    records: DataFrame, lag_columns: list[str], *columns: str
) -> DataFrame:
    """Return revisions with the ``lag_columns`` of the page's previous revision as ``before``.

    The ``before`` struct is null for a page's first revision. Page histories can be any length.
    """
    revisions = checkpoint(
        parse_revisions(records, "page_id", "edit_ts", *lag_columns, *columns)
    )
    buckets = RangeBuckets.sample(revisions, ["page_id"], ["edit_ts", "rev_id"])
    return with_window_columns(
        revisions, buckets, previous={"before": struct(*lag_columns)}
    )


def write_typed_table(records: DataFrame, path: str) -> DataFrame:
    """Write ``<path>/revisions`` and return it. Malformed records go to ``<path>/quarantine``."""
    origin_columns = [name for name in RECORD_ORIGIN_COLUMNS if name in records.columns]
    malformed = records.filter(~is_revision(col("record")))
    malformed.select(*origin_columns, "record").write.parquet(f"{path}/quarantine")
    return materialize_to_parquet(
        parse_revisions(records, *TYPED_COLUMNS), f"{path}/revisions"
    )


def load_page_table(records: DataFrame, path: str) -> CellTable:
    """Create a table with one row per page, storing revisions as cells versioned by edit time."""
    revisions = parse_revisions(records, "page_id", "edit_ts", *PAGE_COLUMNS[1:])
    columns = {f"m:{name}": name for name in PAGE_COLUMNS}
    table = create_table(records.sparkSession, path, ["m"])
    # Use rev_id as the source ID to break ties between edits made in the same second.
    table.append(
        rows_to_cells(
            revisions, "page_id", columns, ts=col("edit_ts"), source_id=col("rev_id")
        )
    )
    return table


def read_current_pages(page_table: CellTable) -> DataFrame:
    """Return each page's latest revision and revision count from a ``load_page_table`` table."""
    pages = to_wide(
        page_table.writes(),
        [f"m:{name}" for name in PAGE_COLUMNS],
        ts=F.max("ts"),
        revision_count=count_if(col("qualifier") == "rev_id"),
    )
    return pages.select(
        col("row_key").cast("bigint").alias("page_id"),
        "ts",
        col("m_rev_id").cast("bigint").alias("rev_id"),
        *(col(f"m_{name}").alias(name) for name in PAGE_COLUMNS[1:]),
        "revision_count",
    )


def _revision_columns() -> dict[str, Column]:
    """Map column names to expressions over ``fields`` (the lines) and ``head`` (header fields)."""

    def get_header_field(name: str) -> Column:
        return get("head", list(_HEADER_PATTERNS).index(name))

    def get_line_value(label: str) -> Column:
        return after_marker(get("fields", LABELS.index(label)), " ")

    return {
        "page_id": get_header_field("page_id").cast("bigint"),
        "rev_id": get_header_field("rev_id").cast("bigint"),
        "title": get_header_field("title"),
        "edited_at": get_header_field("time").cast("timestamp_ntz"),
        "edit_ts": unix_millis(get_header_field("time").cast("timestamp")),
        "editor": get_header_field("editor"),
        "editor_id": parse_bigint(get_header_field("editor_id")),
        "cat": get_line_value("CATEGORY"),
        "categories": split_on_spaces(get_line_value("CATEGORY")),
        "main": get_line_value("MAIN"),
        "links": split_on_spaces(get_line_value("MAIN")),
        "comment": get_line_value("COMMENT"),
        "minor": when(
            get_line_value("MINOR").isin("0", "1"), get_line_value("MINOR") == "1"
        ),
        "textdata": get_line_value("TEXTDATA"),
        "word_count": parse_bigint(get_line_value("TEXTDATA")),
    }
