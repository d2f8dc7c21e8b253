"""DuckDB reference queries for the expected results of the import jobs."""

from cellmill.jobs.inputs_sql import (
    CELL_KEY_SQL,
    CELL_COLUMNS_SQL,
    CONFIGURED_RECORDS,
    CURRENT_CELLS,
    DUMP_RECORDS,
    IMPORT_ORDER,
    LAYOUTS,
    QUEUE_CELLS,
    VALID_FEEDS,
    Layout,
    substring_after_sql,
    cells,
    classify_with_layout_sql,
    feed_cells_sql,
    feed_records_sql,
    first,
    imported_cells_sql,
    records,
    upsert_sql,
)

CATALOG_TABLE = imported_cells_sql(feed_cells_sql("catalog"))
PAIRS_TABLE = imported_cells_sql(feed_cells_sql("pairs"))
NOTES_TABLE = imported_cells_sql(feed_cells_sql("notes"))
HOLDINGS_TABLE = imported_cells_sql(feed_cells_sql("holdings"))
QUEUE_TABLE = imported_cells_sql(QUEUE_CELLS)
LIBRARY_WITH_CATALOG = (
    f"SELECT {CELL_COLUMNS_SQL} FROM ({upsert_sql(CURRENT_CELLS, CATALOG_TABLE)})"
)

_EXTRACTS = (
    "SELECT file_id AS source_id, ts, content FROM large_files WHERE feed = '{}'"
)
EXTRACTS_TABLE = imported_cells_sql(
    " UNION ALL ".join(
        cells(
            records(_EXTRACTS.format(feed), f"'{LAYOUTS[feed].record_sep}'"),
            LAYOUTS[feed],
        )
        for feed in ("catalog", "notes")
    )
)

PAIRS_IGNORING_TIMESTAMPS = f"""
    SELECT row_key, value
    FROM ({first(feed_cells_sql("pairs"), "row_key", "source_id DESC, record_no DESC")})"""

_DUMP_QUALIFIERS = (
    "cat im main talk us us_talk oth exter templ comm minor textdata".split()
)
_DUMP_LAYOUT = Layout(
    "\n\n", "\n", (None, *(f"m:{name}" for name in _DUMP_QUALIFIERS)), " "
)
DUMP_TABLE_BY_POSITION = imported_cells_sql(cells(DUMP_RECORDS, _DUMP_LAYOUT))

DUMP_TABLE_BY_LABEL = imported_cells_sql(f"""
    SELECT lpad(split_part(head, ' ', 2), 18, '0') || ':' || lpad(split_part(head, ' ', 3), 18, '0')
               AS row_key,
           'm' AS family, split_part(line, ' ', 1) AS qualifier, {substring_after_sql("line", "' '")} AS value, *
    FROM (
        SELECT ts, source_id, record_no, lines[1] AS head, unnest(lines) AS line,
               generate_subscripts(lines, 1) AS pos
        FROM (SELECT *, [l FOR l IN string_split(record, '\n') IF l <> ''] AS lines
              FROM ({DUMP_RECORDS})))
    WHERE regexp_matches(head, '^REVISION [0-9]{{1,18}} [0-9]{{1,18}} ')""")

# Encode each byte as two hex digits and a space so that separators match only at byte boundaries.
_LEGACY_FILES = r"""
    SELECT blob_id AS source_id, ts, regexp_replace(hex(payload), '(..)', '\1 ', 'g') AS content
    FROM byte_files WHERE kind = 'legacy'"""
LEGACY_TABLE_IN_HEX = f"""
    SELECT replace(fields[1], ' ', '') AS row_key_hex, ts, replace(fields[2], ' ', '') AS value_hex
    FROM (SELECT *, string_split(record, '24 ') AS fields FROM ({records(_LEGACY_FILES, "'23 '")}))
    WHERE len(fields) = 2 AND length(fields[1]) <= 3 * 32767
    QUALIFY row_number() OVER (
        PARTITION BY fields[1] ORDER BY ts DESC, source_id DESC, record_no DESC) = 1"""

_UPLOADS = """
    SELECT upload_id AS source_id, 1709251200000 AS ts,
           decode(unhex(string_agg(hex(payload), '' ORDER BY block_no))) AS content
    FROM (SELECT DISTINCT * FROM upload_blocks) GROUP BY upload_id"""
UPLOAD_TABLE = f"""
    SELECT {CELL_COLUMNS_SQL}, source_id AS upload_id, end_offset
    FROM ({first(cells(records(_UPLOADS, "'###'"), LAYOUTS["notes"]), CELL_KEY_SQL, IMPORT_ORDER)})"""

STRICT_OUTCOMES = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, if(clean, 'loaded', 'failed') AS status,
           if(clean, keys, NULL) AS row_count, if(clean, cells, NULL) AS cell_count,
           if(clean, bytes, NULL) AS value_bytes
    FROM (
        SELECT (SELECT count(reason) = 0 FROM ({classify_with_layout_sql(feed_records_sql(feed), LAYOUTS[feed])}))
                   AS clean,
               count(DISTINCT row_key) AS keys, count(*) AS cells,
               CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS bytes
        FROM ({imported_cells_sql(feed_cells_sql(feed))}))"""
    for feed in ("loans", "returns")
)

NOTES_VERSIONS = f"""
    SELECT {CELL_COLUMNS_SQL}, source_id AS file_id
    FROM ({first(feed_cells_sql("notes"), f"{CELL_KEY_SQL}, ts", IMPORT_ORDER)})"""

_ORIGINAL_AND_REPLAYED_CELLS = f"""
    SELECT {CELL_COLUMNS_SQL}, source_id, record_no, false AS replayed FROM ({feed_cells_sql("catalog")})
    UNION ALL
    SELECT row_key, unnest(['m', 'm', 'm', 'c']), unnest(['title', 'year', 'authors', 'summary']),
           ts, unnest(fields[2:4] || [array_to_string(fields[5:], '\t')]),
           source_id, record_no, true
    FROM ({classify_with_layout_sql(feed_records_sql("catalog"), LAYOUTS["catalog"])})
    WHERE reason = 'Excessive columns' AND strlen(row_key) <= 32767"""
_REPLAY_ORDER = "ts DESC, replayed DESC, source_id DESC, record_no DESC"
CATALOG_TABLE_AFTER_REPLAY = f"""
    SELECT {CELL_COLUMNS_SQL}, replayed FROM ({first(_ORIGINAL_AND_REPLAYED_CELLS, CELL_KEY_SQL, _REPLAY_ORDER)})"""

CONFIGURED_TABLES = f"""
    WITH judged AS ({CONFIGURED_RECORDS}),
    undeclared AS (
        SELECT feed
        FROM (SELECT feed, target_table, unnest(entries) AS entry FROM ({VALID_FEEDS}))
        ANTI JOIN table_families ON table_name = target_table AND family = split_part(entry, ':', 1)
        WHERE entry <> 'HBASE_ROW_KEY'),
    written AS (
        SELECT *, split_part(entry, ':', 1) AS family, {substring_after_sql("entry", "':'")} AS qualifier,
               if(label_marker IS NULL, field, {substring_after_sql("field", "label_marker")}) AS value
        FROM (
            SELECT *, unnest(fields) AS field, unnest(entries[:len(fields)]) AS entry,
                   generate_subscripts(fields, 1) AS pos
            FROM judged
            WHERE reason IS NULL AND feed NOT IN (FROM undeclared)
              AND feed NOT IN (SELECT feed FROM judged WHERE reason IS NOT NULL AND NOT skip_bad))
        WHERE pos <> key_place)
    SELECT target_table, {CELL_COLUMNS_SQL}
    FROM ({first("FROM written", f"target_table, {CELL_KEY_SQL}", IMPORT_ORDER)})"""

_COMBINED_FEED_CELLS = " UNION ALL ".join(
    feed_cells_sql(feed) for feed in ("catalog", "tagged", "pairs")
)
MERGED_ROWS = f"""
    WITH written AS ({_COMBINED_FEED_CELLS})
    SELECT * FROM (
        SELECT row_key,
               max(value) FILTER (qualifier = 'title') AS m_title,
               max(value) FILTER (qualifier = 'year') AS m_year,
               max(value) FILTER (qualifier = 'authors') AS m_authors,
               max(value) FILTER (qualifier = 'lang') AS m_lang,
               max(value) FILTER (qualifier = 'summary') AS c_summary,
               max(value) FILTER (qualifier = 'cq') AS cf_cq,
               max(ts) AS last_ts
        FROM ({imported_cells_sql("FROM written")}) GROUP BY row_key)
    JOIN (SELECT row_key, CAST(count(DISTINCT feed) AS INT) AS feed_count FROM written GROUP BY 1)
    USING (row_key)"""
