"""DuckDB SQL fragments shared by the other ``_sql`` modules.

The reference queries define each job's expected result, favoring clarity over scalability.
They share no code with the jobs, so the tests can compare two independent implementations.
"""

from __future__ import annotations

from typing import NamedTuple

CELL_KEY_SQL = "row_key, family, qualifier"
CELL_COLUMNS_SQL = f"{CELL_KEY_SQL}, ts, value"
IMPORT_ORDER = "ts DESC, source_id DESC, record_no DESC, pos DESC"
STORED_ORDER = "ts DESC, load_id DESC, value DESC"
CELL_SIZE_BYTES = "strlen(row_key || family || qualifier || value) + 8"


class Layout(NamedTuple):
    """A source's separators and the target column of each field (None for the row key)."""

    record_sep: str
    field_sep: str
    columns: tuple[str | None, ...]
    marker: str | None = None


LAYOUTS = {
    "catalog": Layout(
        "\n", "\t", (None, "m:title", "m:year", "m:authors", "c:summary")
    ),
    "pairs": Layout("#", ".", (None, "cf:cq")),
    "notes": Layout("###", "...", (None, "cf:cqA", "cf:cqB")),
    "holdings": Layout(
        "###", "$$$", ("h:site", "h:shelf", None, "c:", "m:id:local", "h:shelf")
    ),
    "tagged": Layout("\n%%\n", "|", (None, "m:title", "m:lang", "m:year"), "::"),
    "loans": Layout("\n", ",", (None, "l:site", "l:event")),
    "returns": Layout("\n", ",", (None, "l:site", "l:event")),
    "queue": Layout("", "$$$", ("h:site", "h:status", None, "h:copies", "c:")),
}


def records(files_sql: str, record_sep: str) -> str:
    """Build SQL that splits files (``source_id``, ``content``) into records with byte offsets."""
    return f"""
        SELECT * EXCLUDE (piece_count, size, reach),
               reach - strlen(record) - strlen({record_sep}) AS start_offset,
               least(reach, size) AS end_offset
        FROM (
            SELECT *, CAST(sum(strlen(record) + strlen({record_sep}))
                           OVER (PARTITION BY source_id ORDER BY record_no) AS BIGINT) AS reach
            FROM (
                SELECT * EXCLUDE (content, pieces), strlen(content) AS size,
                       len(pieces) AS piece_count, unnest(pieces) AS record,
                       generate_subscripts(pieces, 1) AS record_no
                FROM (SELECT *, string_split(content, {record_sep}) AS pieces FROM ({files_sql}))))
        WHERE record_no < piece_count OR record <> ''"""


def classify_records_sql(
    source_sql: str, field_sep: str, max_fields: int | str, key_pos: int | str
) -> str:
    """Build SQL that adds ``fields``, ``row_key`` and a rejection ``reason``. ``key_pos`` is 1-based."""
    return f"""
        SELECT *, fields[{key_pos}] AS row_key,
               CASE WHEN len(fields) = 1 THEN 'No delimiter'
                    WHEN len(fields) > {max_fields} THEN 'Excessive columns'
                    WHEN len(fields) < {key_pos} THEN 'No row key'
                    WHEN strlen(fields[{key_pos}]) > 32767 THEN 'Row key too long' END AS reason
        FROM (SELECT *, string_split(record, {field_sep}) AS fields FROM ({source_sql}))"""


def classify_with_layout_sql(source_sql: str, layout: Layout) -> str:
    """Build the ``classify_records_sql`` query for a fixed layout."""
    key_pos = layout.columns.index(None) + 1
    return classify_records_sql(
        source_sql, f"'{layout.field_sep}'", len(layout.columns), key_pos
    )


def substring_after_sql(text: str, marker: str) -> str:
    """Build a SQL expression for the text after the first marker, or '' if the marker is absent."""
    marker_pos = f"strpos({text}, {marker})"
    return f"CASE WHEN {marker_pos} = 0 THEN '' ELSE substr({text}, {marker_pos} + length({marker})) END"


def cells(source_sql: str, layout: Layout) -> str:
    """Build SQL that explodes valid records into cells, with the record's columns and field ``pos``."""
    column_mapping = ", ".join(
        "({}, '{}', '{}')".format(pos, *column.split(":", 1))
        for pos, column in enumerate(layout.columns, 1)
        if column
    )
    value_expr = (
        substring_after_sql("fields[pos]", f"'{layout.marker}'")
        if layout.marker
        else "fields[pos]"
    )
    return f"""
        SELECT * EXCLUDE (fields, record), {value_expr} AS value
        FROM ({classify_with_layout_sql(source_sql, layout)})
        JOIN (VALUES {column_mapping}) AS names(pos, family, qualifier) ON pos <= len(fields)
        WHERE reason IS NULL"""


def first(source_sql: str, partition_by: str, order_by: str) -> str:
    """Build SQL that deduplicates on ``partition_by``, keeping the first row by ``order_by``."""
    return f"""
        SELECT * FROM ({source_sql})
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"""


def feed_records_sql(feed: str) -> str:
    """Build SQL that splits a feed's files into records."""
    files_sql = f"SELECT feed, file_id AS source_id, ts, content FROM drop_files WHERE feed = '{feed}'"
    return records(files_sql, f"'{LAYOUTS[feed].record_sep}'")


def feed_cells_sql(feed: str) -> str:
    """Build SQL for all cells in a feed's files, before deduplication."""
    return cells(feed_records_sql(feed), LAYOUTS[feed])


def imported_cells_sql(source_sql: str) -> str:
    """Build SQL for the current cells after importing the source cells into an empty table."""
    return f"SELECT {CELL_COLUMNS_SQL} FROM ({first(source_sql, CELL_KEY_SQL, IMPORT_ORDER)})"


def upsert_sql(existing_sql: str, updates_sql: str) -> str:
    """Build SQL that merges two sets of current cells. ``is_new`` flags cells from the updates."""
    union_sql = f"""
        SELECT {CELL_COLUMNS_SQL}, false AS is_new FROM ({existing_sql})
        UNION ALL SELECT {CELL_COLUMNS_SQL}, true FROM ({updates_sql})"""
    return first(union_sql, CELL_KEY_SQL, "ts DESC, is_new DESC")


CURRENT_CELLS = first("FROM stored_cells", CELL_KEY_SQL, STORED_ORDER)
STORED_VERSIONS = first("FROM stored_cells", f"{CELL_KEY_SQL}, ts", STORED_ORDER)
REGION_START = "coalesce((SELECT max(start_key) FROM table_regions WHERE start_key <= row_key), '')"

_QUEUE_MESSAGES = """
    SELECT DISTINCT *, 0 AS source_id, record_id AS record_no
    FROM queue_records WHERE record IS NOT NULL"""
QUEUE_RECORDS = classify_with_layout_sql(_QUEUE_MESSAGES, LAYOUTS["queue"])
QUEUE_CELLS = cells(_QUEUE_MESSAGES, LAYOUTS["queue"])

DUMP_RECORDS = records(
    "SELECT dump_id AS source_id, ts, content FROM revision_dumps", "'\n\n'"
)

VALID_FEEDS = """
    SELECT feed, target_table, label_marker, coalesce(skip_bad, true) AS skip_bad,
           coalesce(record_sep, '\n') AS record_sep, coalesce(field_sep, '\t') AS field_sep,
           entries, list_position(entries, 'HBASE_ROW_KEY') AS key_place
    FROM (SELECT *, [trim(e, ' \t\r\n') FOR e IN string_split(column_spec, ',')] AS entries
          FROM feeds)
    WHERE len([e FOR e IN entries IF e = 'HBASE_ROW_KEY']) = 1 AND len(entries) > 1
      AND NOT list_contains([record_sep, field_sep, label_marker], '')"""

_CONFIGURED_FILES = f"""
    SELECT *, file_id AS source_id FROM drop_files JOIN ({VALID_FEEDS}) USING (feed)"""
CONFIGURED_RECORDS = classify_records_sql(
    records(_CONFIGURED_FILES, "record_sep"), "field_sep", "len(entries)", "key_place"
)
