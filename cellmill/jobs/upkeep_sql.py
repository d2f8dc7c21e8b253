"""DuckDB reference queries for the expected output of the table maintenance jobs."""

from cellmill.jobs.inputs_sql import (
    CELL_KEY_SQL,
    CELL_COLUMNS_SQL,
    CURRENT_CELLS,
    REGION_START,
    STORED_ORDER,
    STORED_VERSIONS,
    CELL_SIZE_BYTES,
    feed_cells_sql,
    first,
    upsert_sql,
)
from cellmill.jobs.planning_sql import NORMALIZED_KEY

ORDER_CELLS = """
    SELECT * FROM (
        SELECT CAST(o_orderkey AS VARCHAR) AS row_key, 'o' AS family,
               unnest(['cust', 'status', 'prio', 'date']) AS qualifier, CAST(1000 AS BIGINT) AS ts,
               unnest([CAST(o_custkey AS VARCHAR), o_orderstatus, o_orderpriority,
                       strftime(o_orderdate, '%Y-%m-%d')]) AS value
        FROM orders)
    WHERE value IS NOT NULL"""

LIBRARY_CELLS = f"SELECT {CELL_COLUMNS_SQL} FROM ({CURRENT_CELLS})"

NOTES_AS_TEXT = f"""
    SELECT row_key, row_key || '...' || a || coalesce('...' || b, '') AS record,
           a IS NOT NULL AND strlen(row_key) <= 32767
           AND NOT (record LIKE '%###%' OR record LIKE '%#')
           AND NOT (row_key LIKE '%...%' OR row_key LIKE '%.' OR a LIKE '%...%')
           AND (b IS NULL OR NOT (a LIKE '%.' OR b LIKE '%...%')) AS exported
    FROM (
        SELECT row_key, max(value) FILTER (qualifier = 'cqA') AS a,
               max(value) FILTER (qualifier = 'cqB') AS b
        FROM ({CURRENT_CELLS}) WHERE family = 'cf' AND qualifier IN ('cqA', 'cqB')
        GROUP BY row_key)"""

RETAINED_VERSIONS = f"""
    SELECT {CELL_COLUMNS_SQL},
           CAST(row_number() OVER (PARTITION BY {CELL_KEY_SQL} ORDER BY ts DESC) AS INT) AS version_no
    FROM ({STORED_VERSIONS})
    LEFT JOIN (FROM table_families WHERE table_name = 'library') USING (family)
    QUALIFY version_no <= coalesce(max_versions, 3)
        AND (ttl_days IS NULL OR ts >= 1710460800000 - CAST(ttl_days AS BIGINT) * 86400000)"""

LOAD_HISTORY = f"""
    SELECT load_id, min(ts) AS min_ts, max(ts) AS max_ts, count(*) AS write_count,
           CAST(sum({CELL_SIZE_BYTES}) AS BIGINT) AS stored_bytes,
           count(*) FILTER (place = 1) AS current_count,
           CAST(sum(if(place = 1, {CELL_SIZE_BYTES}, 0)) AS BIGINT) AS current_bytes
    FROM (SELECT *, row_number() OVER (PARTITION BY {CELL_KEY_SQL} ORDER BY {STORED_ORDER}) AS place
          FROM stored_cells)
    GROUP BY load_id"""

_LAST_LOAD = "(SELECT max(load_id) FROM stored_cells)"
UNDONE_CELLS = f"""
    SELECT {CELL_KEY_SQL},
           CASE WHEN rest.ts IS NULL THEN 'removed'
                WHEN rest.ts = whole.ts AND rest.value = whole.value THEN 'unchanged'
                ELSE 'reverted' END AS outcome,
           whole.ts AS old_ts, whole.value AS old_value, rest.ts AS new_ts, rest.value AS new_value
    FROM (SELECT DISTINCT {CELL_KEY_SQL} FROM stored_cells WHERE load_id = {_LAST_LOAD})
    JOIN ({CURRENT_CELLS}) AS whole USING ({CELL_KEY_SQL})
    LEFT JOIN ({first(f"FROM stored_cells WHERE load_id < {_LAST_LOAD}", CELL_KEY_SQL, STORED_ORDER)})
        AS rest USING ({CELL_KEY_SQL})"""

_REKEYED = f"SELECT * REPLACE ({NORMALIZED_KEY} AS row_key), row_key AS old_key FROM stored_cells"
REKEYED_VERSIONS = f"""
    SELECT {CELL_COLUMNS_SQL}, old_key FROM ({first(_REKEYED, f"{CELL_KEY_SQL}, ts", f"{STORED_ORDER}, old_key")})"""

VERSIONS_AROUND_PURGE = f"""
    SELECT place, family, count(DISTINCT (row_key, qualifier, ts)) AS versions_before,
           if(place = 'bulk', versions_before, 0) AS versions_after
    FROM (SELECT 'table' AS place, {CELL_COLUMNS_SQL} FROM stored_cells
          UNION ALL SELECT 'bulk', {CELL_COLUMNS_SQL} FROM ({feed_cells_sql("pairs")}))
    GROUP BY place, family"""

_REPLICA_CELLS = first("FROM replica_cells", CELL_KEY_SQL, STORED_ORDER)
REPLICA_DIFFERENCES = f"""
    SELECT row_key, qualifier,
           CASE WHEN r.ts IS NULL THEN 'missing' WHEN s.ts IS NULL THEN 'extra'
                WHEN r.ts < s.ts THEN 'behind' WHEN r.ts > s.ts THEN 'ahead'
                ELSE 'differs' END AS status,
           s.ts AS source_ts, s.value AS source_value, r.ts AS replica_ts, r.value AS replica_value
    FROM (FROM ({CURRENT_CELLS}) WHERE family = 'm') AS s
    FULL JOIN (FROM ({_REPLICA_CELLS}) WHERE family = 'm') AS r USING (row_key, qualifier)
    WHERE s.ts IS DISTINCT FROM r.ts OR s.value <> r.value"""

_CELL_DIGEST = f"""
    CAST('0x' || md5(concat_ws(':', strlen(row_key), strlen(family), strlen(qualifier),
                               strlen(CAST(ts AS VARCHAR)), strlen(value), {CELL_COLUMNS_SQL}))[:15]
         AS BIGINT)"""
KEY_RANGE_SYNC_STATUS = f"""
    SELECT {REGION_START} AS region_start, left(row_key, 8) AS key_prefix,
           count(s.load_id) AS source_cells,
           bit_xor(if(s.load_id IS NULL, 0, {_CELL_DIGEST})) AS source_digest,
           count(r.load_id) AS replica_cells,
           bit_xor(if(r.load_id IS NULL, 0, {_CELL_DIGEST})) AS replica_digest,
           least(source_cells, replica_cells) = count(*) AS in_step
    FROM ({CURRENT_CELLS}) AS s FULL JOIN ({_REPLICA_CELLS}) AS r USING ({CELL_COLUMNS_SQL})
    WHERE family = 'm' GROUP BY region_start, key_prefix"""

_MISSED_WRITES = "FROM stored_cells WHERE family = 'm' AND ts >= 1706745600000 AND ts < 1709769600000"
CAUGHT_UP_REPLICA = f"""
    SELECT {CELL_COLUMNS_SQL}, is_new AS restored
    FROM ({upsert_sql(_REPLICA_CELLS, first(_MISSED_WRITES, CELL_KEY_SQL, STORED_ORDER))})"""

AUTHOR_INDEX = f"""
    WITH metadata AS (FROM ({CURRENT_CELLS}) WHERE family = 'm'),
    authors AS (
        SELECT DISTINCT row_key AS work, ts, trim(unnest(string_split(value, ';')), ' ') AS author
        FROM metadata WHERE qualifier = 'authors'),
    titles AS (SELECT row_key AS work, value AS title FROM metadata WHERE qualifier = 'title')
    SELECT author AS row_key, 'i' AS family, work AS qualifier, ts, coalesce(title, '') AS value
    FROM authors LEFT JOIN titles USING (work) WHERE author <> ''"""
