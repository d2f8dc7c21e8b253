"""DuckDB reference queries for the expected results of the bulk jobs."""

from cellmill.jobs.inputs_sql import (
    CELL_KEY_SQL,
    CELL_COLUMNS_SQL,
    CURRENT_CELLS,
    IMPORT_ORDER,
    REGION_START,
    STORED_VERSIONS,
    feed_cells_sql,
    first,
    imported_cells_sql,
    upsert_sql,
)

CATALOG_BULK_CELLS = f"""
    SELECT family, region_start,
           row_number() OVER (PARTITION BY family, region_start
                              ORDER BY row_key, qualifier, ts DESC) AS pos,
           row_key, qualifier, ts, value
    FROM (SELECT *, {REGION_START} AS region_start
          FROM ({first(feed_cells_sql("catalog"), f"{CELL_KEY_SQL}, ts", IMPORT_ORDER)}))"""

BULK_INVENTORY = f"""
    SELECT family, region_start, count(*) AS version_count, count(DISTINCT row_key) AS row_count,
           min(row_key) AS first_key, max(row_key) AS last_key, min(ts) AS min_ts,
           max(ts) AS max_ts, CAST(sum(strlen(value)) AS BIGINT) AS value_bytes
    FROM (SELECT *, {REGION_START} AS region_start FROM ({STORED_VERSIONS}))
    GROUP BY family, region_start"""

BULK_LOADED_ROWS = f"""
    WITH notes AS ({imported_cells_sql(feed_cells_sql("notes"))})
    SELECT {CELL_COLUMNS_SQL}, is_new AS from_bulk FROM ({upsert_sql(CURRENT_CELLS, "FROM notes")})
    WHERE row_key IN (SELECT row_key FROM notes)"""
