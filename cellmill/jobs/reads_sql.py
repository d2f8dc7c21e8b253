"""DuckDB reference queries for the read jobs."""

from cellmill.jobs.inputs_sql import (
    CELL_KEY_SQL,
    CELL_COLUMNS_SQL,
    CURRENT_CELLS,
    STORED_ORDER,
    STORED_VERSIONS,
    first,
)

NUMBERED_CELLS = f"""
    SELECT row_number() OVER (ORDER BY {CELL_KEY_SQL}) AS pos, {CELL_COLUMNS_SQL} FROM ({CURRENT_CELLS})"""

ROW_CHUNKS = f"""
    SELECT row_key, CAST((place - 1) // 1000 + 1 AS INT) AS piece_no,
           list(struct_pack(family, qualifier, ts, value) ORDER BY place) AS cells
    FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier) AS place
          FROM ({CURRENT_CELLS}))
    GROUP BY ALL"""

ROW_COUNTS = """
    SELECT 'table' AS scope, '' AS family, count(DISTINCT row_key) AS row_count FROM stored_cells
    UNION ALL
    SELECT 'family', family, count(DISTINCT row_key) FROM stored_cells GROUP BY family"""

REQUESTED_ROWS = f"""
    SELECT request_id, row_key, count(ts) > 0 AS found,
           max(value) FILTER (family = 'm' AND qualifier = 'title') AS m_title,
           max(value) FILTER (family = 'm' AND qualifier = 'year') AS m_year,
           max(value) FILTER (family = 'm' AND qualifier = 'authors') AS m_authors,
           max(value) FILTER (family = 'c' AND qualifier = 'summary') AS c_summary
    FROM read_requests LEFT JOIN ({CURRENT_CELLS}) USING (row_key)
    WHERE kind = 'get' GROUP BY ALL"""

MOST_REQUESTED_ROWS = f"""
    SELECT {CELL_COLUMNS_SQL}, request_count
    FROM (SELECT row_key, count(*) AS request_count FROM read_requests
          WHERE kind = 'get' AND row_key IS NOT NULL
          GROUP BY row_key ORDER BY request_count DESC, row_key LIMIT 20)
    JOIN ({CURRENT_CELLS}) USING (row_key)"""

_VISIBLE_WRITES = """
    FROM read_requests JOIN stored_cells USING (row_key)
    WHERE kind = 'get' AND family = 'm' AND (as_of IS NULL OR ts <= as_of)"""
CELLS_AS_OF_REQUESTS = f"""
    SELECT request_id, qualifier, ts, value
    FROM ({first(_VISIBLE_WRITES, "request_id, qualifier", STORED_ORDER)})"""

RANGE_SUMMARIES = """
    WITH sizes AS (
        SELECT row_key AS key, count(DISTINCT (family, qualifier)) AS cells
        FROM stored_cells GROUP BY row_key)
    SELECT request_id, count(key) AS row_count,
           CAST(coalesce(sum(cells), 0) AS BIGINT) AS cell_count,
           min(key) AS first_key, max(key) AS last_key
    FROM (FROM read_requests WHERE kind = 'scan')
    LEFT JOIN sizes
        ON key >= coalesce(row_key, '') AND (coalesce(stop_key, '') = '' OR key < stop_key)
    GROUP BY request_id"""

VALUE_VALIDITY_PERIODS = f"""
    SELECT {CELL_KEY_SQL}, ts AS valid_from, lead(ts) OVER history AS valid_to, value,
           lead(place, 1, total + 1) OVER history - place AS version_count
    FROM (
        SELECT *, row_number() OVER history AS place, count(*) OVER (PARTITION BY {CELL_KEY_SQL}) AS total
        FROM ({STORED_VERSIONS})
        WINDOW history AS (PARTITION BY {CELL_KEY_SQL} ORDER BY ts)
        QUALIFY value IS DISTINCT FROM lag(value) OVER history)
    WINDOW history AS (PARTITION BY {CELL_KEY_SQL} ORDER BY ts)"""
