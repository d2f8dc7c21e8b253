"""DuckDB reference queries for the streaming jobs' final output, once all data has arrived."""

from cellmill.jobs.inputs_sql import (
    CELL_KEY_SQL,
    CELL_COLUMNS_SQL,
    CURRENT_CELLS,
    QUEUE_CELLS,
    QUEUE_RECORDS,
    STORED_ORDER,
    feed_cells_sql,
    first,
    imported_cells_sql,
    upsert_sql,
)

TAGGED_TABLE = imported_cells_sql(feed_cells_sql("tagged"))

LIBRARY_WITH_QUEUE = f"""
    SELECT {CELL_COLUMNS_SQL} FROM ({upsert_sql(CURRENT_CELLS, imported_cells_sql(QUEUE_CELLS))})
    WHERE family IN ('h', 'c')"""

REPLICATED_STANDBY = first(
    "FROM replica_cells UNION ALL FROM stored_cells WHERE family = 'm'",
    CELL_KEY_SQL,
    STORED_ORDER,
)

HOURLY_BAD_RECORDS = f"""
    SELECT sender, ts - (ts % 3600000 + 3600000) % 3600000 AS hour_start, count(*) AS record_count,
           count(reason) AS bad_count, count(reason) / count(*) AS bad_share
    FROM ({QUEUE_RECORDS}) GROUP BY ALL"""

# The contiguous blocks may end mid-character, so split the bytes as hex and decode afterwards.
CLOSED_UPLOAD_RECORDS = r"""
    WITH usable AS (
        FROM (SELECT DISTINCT * FROM upload_blocks)
        QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY block_no) = block_no + 1),
    files AS (
        SELECT upload_id,
               string_split(string_agg(regexp_replace(hex(payload), '(..)', '\1 ', 'g'), ''
                                       ORDER BY block_no), '23 23 23 ')[:-2] AS closed
        FROM usable GROUP BY upload_id)
    SELECT upload_id, record_no,
           CAST(sum(length(spelt) // 3 + 3) OVER (PARTITION BY upload_id ORDER BY record_no)
                AS BIGINT) AS end_offset,
           decode(unhex(replace(spelt, ' ', ''))) AS record
    FROM (SELECT upload_id, unnest(closed) AS spelt, generate_subscripts(closed, 1) AS record_no
          FROM files)"""
