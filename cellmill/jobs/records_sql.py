"""DuckDB reference queries for the record jobs."""

from cellmill.jobs.inputs_sql import (
    LAYOUTS,
    QUEUE_CELLS,
    QUEUE_RECORDS,
    substring_after_sql,
    cells,
    classify_with_layout_sql,
    feed_records_sql,
    records,
)

_READABLE_FILES = """
    SELECT file_id AS source_id, content, coalesce(record_sep, '\n') AS separator
    FROM drop_files JOIN feeds USING (feed) WHERE separator <> ''"""
RECORDS_WITH_OFFSETS = f"""
    SELECT source_id AS file_id, record_no, start_offset, end_offset, record
    FROM ({records(_READABLE_FILES, "separator")})"""

QUEUE_FIELDS = f"""
    SELECT record_id, CAST(generate_subscripts(fields, 1) - 1 AS INT) AS pos,
           unnest(fields) AS field, CAST(len(fields) AS INT) AS field_count
    FROM ({QUEUE_RECORDS})"""

QUEUE_VALIDATION_RESULTS = f"""
    SELECT record_id, CAST(len(fields) AS INT) AS field_count, reason,
           if(reason IS NULL, row_key, NULL) AS row_key
    FROM ({QUEUE_RECORDS})"""

QUEUE_MUTATIONS = f"""
    SELECT record_id, row_key, ts, list(struct_pack(family, qualifier, value) ORDER BY pos) AS cells
    FROM ({QUEUE_CELLS}) GROUP BY record_id, row_key, ts"""

CATALOG_WIDE_ROWS = f"""
    SELECT source_id AS file_id, record_no, row_key, fields[2] AS m_title, fields[3] AS m_year,
           fields[4] AS m_authors, fields[5] AS c_summary
    FROM ({classify_with_layout_sql(feed_records_sql("catalog"), LAYOUTS["catalog"])}) WHERE reason IS NULL"""

STRIPPED_FIELDS = f"""
    SELECT source_id AS file_id, record_no, qualifier, row_key, {substring_after_sql("value", "'::'")} AS value,
           contains(value, '::') AS has_marker
    FROM ({cells(feed_records_sql("tagged"), LAYOUTS["tagged"]._replace(marker=None))})"""
