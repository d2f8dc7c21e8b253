"""DuckDB reference queries for the expected results of the audit jobs."""

from cellmill.jobs.inputs_sql import (
    CELL_KEY_SQL,
    CONFIGURED_RECORDS,
    CURRENT_CELLS,
    IMPORT_ORDER,
    LAYOUTS,
    VALID_FEEDS,
    classify_with_layout_sql,
    feed_cells_sql,
    feed_records_sql,
    imported_cells_sql,
)

FEED_VALIDATION_RESULTS = """
    WITH settings AS (
        SELECT *, [trim(e, ' \t\r\n') FOR e IN string_split(column_spec, ',')] AS entries,
               [split_part(e, ':', 1) FOR e IN entries IF e <> 'HBASE_ROW_KEY'] AS families
        FROM feeds),
    tables AS (SELECT table_name, list(family) AS declared FROM table_families GROUP BY 1),
    waiting AS (
        SELECT feed, count(*) AS files, sum(strlen(content)) AS bytes
        FROM drop_files WHERE feed IS NOT NULL GROUP BY feed)
    SELECT feed,
           CASE WHEN target_table IS NULL THEN 'unknown feed'
                WHEN coalesce(column_spec, '') = '' THEN 'no columns'
                WHEN len(entries) - len(families) <> 1 THEN 'row key count'
                WHEN len(families) = 0 THEN 'no value column'
                WHEN '' IN (record_sep, field_sep, label_marker) THEN 'empty separator'
                WHEN declared IS NULL THEN 'no table'
                WHEN NOT list_has_all(declared, families) THEN 'undeclared family'
                ELSE 'ok' END AS verdict,
           coalesce(files, 0) AS file_count, CAST(coalesce(bytes, 0) AS BIGINT) AS byte_count
    FROM settings FULL JOIN waiting USING (feed) LEFT JOIN tables ON table_name = target_table"""

FEED_COUNTERS = f"""
    SELECT f.feed, (SELECT count(*) FROM drop_files d WHERE d.feed = f.feed) AS file_count,
           count(record) AS record_count, count(reason) AS bad_count,
           count(*) FILTER (reason = 'No delimiter') AS no_delimiter,
           count(*) FILTER (reason = 'Excessive columns') AS excessive_columns,
           count(*) FILTER (reason = 'No row key') AS no_row_key,
           count(*) FILTER (reason = 'Row key too long') AS key_too_long,
           CAST(coalesce(sum(len(fields) - 1) FILTER (reason IS NULL), 0) AS BIGINT) AS cell_count
    FROM ({VALID_FEEDS}) f LEFT JOIN ({CONFIGURED_RECORDS}) USING (feed)
    GROUP BY f.feed"""

REJECTED_RECORDS = f"""
    SELECT feed, file_id, end_offset, reason, record
    FROM ({CONFIGURED_RECORDS}) WHERE reason IS NOT NULL"""

RECORD_VALIDATION_RESULTS = f"""
    SELECT file_id, record_no, feed, coalesce(reason, 'ok') AS verdict, record
    FROM ({CONFIGURED_RECORDS})"""

DAILY_FIELD_COUNTS = f"""
    SELECT *, record_count / sum(record_count) OVER (PARTITION BY feed, arrival_day) AS share
    FROM (
        SELECT feed, CAST(arrived_at AS DATE) AS arrival_day,
               CAST(len(fields) AS INT) AS field_count,
               CAST(len(entries) AS INT) AS expected_fields,
               count(*) AS record_count, count(DISTINCT file_id) AS file_count
        FROM ({CONFIGURED_RECORDS}) GROUP BY ALL)"""

REDELIVERED_FILES = """
    SELECT file_id, feed, first_value(file_id) OVER twins AS original_id,
           strlen(content) AS byte_count, ts <> first_value(ts) OVER twins AS restamped
    FROM drop_files WHERE content <> ''
    WINDOW twins AS (PARTITION BY feed, content ORDER BY arrived_at, file_id)
    QUALIFY file_id <> original_id"""

CATALOG_CHANGES = f"""
    SELECT {CELL_KEY_SQL},
           CASE WHEN stored.ts IS NULL THEN 'insert' WHEN incoming.ts < stored.ts THEN 'stale'
                WHEN incoming.value = stored.value THEN 'same' ELSE 'update' END AS action,
           stored.ts AS old_ts, stored.value AS old_value,
           incoming.ts AS new_ts, incoming.value AS new_value
    FROM ({imported_cells_sql(feed_cells_sql("catalog"))}) AS incoming
    LEFT JOIN ({CURRENT_CELLS}) AS stored USING ({CELL_KEY_SQL})"""

NOTES_CONFLICTS = f"""
    SELECT {CELL_KEY_SQL}, ts, count(*) AS write_count, count(DISTINCT value) AS value_count,
           count(DISTINCT source_id) AS file_count,
           first(value ORDER BY {IMPORT_ORDER}) AS kept_value
    FROM ({feed_cells_sql("notes")}) GROUP BY {CELL_KEY_SQL}, ts HAVING value_count > 1"""

CATALOG_RECONCILIATION = f"""
    WITH counted AS (
        SELECT source_id AS file_id, count(*) AS record_count, count(reason) AS bad_count
        FROM ({classify_with_layout_sql(feed_records_sql("catalog"), LAYOUTS["catalog"])}) GROUP BY 1),
    ranked AS (
        SELECT source_id AS file_id, row_number() OVER rivals AS place,
               first_value(source_id) OVER rivals AS winner
        FROM ({feed_cells_sql("catalog")})
        WINDOW rivals AS (PARTITION BY {CELL_KEY_SQL} ORDER BY {IMPORT_ORDER}))
    SELECT file_id, coalesce(record_count, 0) AS record_count, coalesce(bad_count, 0) AS bad_count,
           count(place) AS cell_count, count(*) FILTER (place = 1) AS kept,
           count(*) FILTER (place > 1 AND winner = file_id) AS lost_in_file,
           count(*) FILTER (winner <> file_id) AS lost_to_other
    FROM drop_files LEFT JOIN counted USING (file_id) LEFT JOIN ranked USING (file_id)
    WHERE feed = 'catalog' GROUP BY ALL"""
