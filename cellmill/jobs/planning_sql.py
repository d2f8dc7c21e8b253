"""DuckDB reference queries for the planning jobs, with exact baselines for their estimates."""

from cellmill.jobs.inputs_sql import (
    CURRENT_CELLS,
    LAYOUTS,
    QUEUE_RECORDS,
    REGION_START,
    CELL_SIZE_BYTES,
    classify_with_layout_sql,
    feed_records_sql,
)

COLUMN_PROFILES = f"""
    SELECT family, qualifier, count(*) AS row_count,
           count(*) / (SELECT count(DISTINCT row_key) FROM stored_cells) AS fill_rate,
           count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_values,
           max(strlen(value)) AS max_bytes, avg(strlen(value)) AS avg_bytes
    FROM ({CURRENT_CELLS}) GROUP BY family, qualifier"""

LARGEST_ROWS = f"""
    SELECT row_key, CAST(row_number() OVER (ORDER BY stored_bytes DESC, row_key) AS INT) AS place,
           stored_bytes, write_count, column_count,
           stored_bytes / sum(stored_bytes) OVER () AS share
    FROM (
        SELECT row_key, CAST(sum({CELL_SIZE_BYTES}) AS BIGINT) AS stored_bytes, count(*) AS write_count,
               count(DISTINCT (family, qualifier)) AS column_count
        FROM stored_cells GROUP BY row_key)
    QUALIFY place <= 100"""

# DuckDB lowercases one character at a time, so handle Unicode's two special cases explicitly
# before calling lower(): a word-final capital sigma and the dotted capital I.
NORMALIZED_KEY = r"""
    lower(replace(
        regexp_replace(nfc_normalize(trim(row_key, ' ' || chr(9) || chr(13) || chr(10))),
                       '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g'),
        'İ', 'i' || chr(775)))"""
KEY_VARIANTS = f"""
    SELECT row_key, clean_key, count(*) OVER (PARTITION BY clean_key) AS variant_count, cell_count
    FROM (
        SELECT row_key, {NORMALIZED_KEY} AS clean_key, count(DISTINCT (family, qualifier)) AS cell_count
        FROM stored_cells GROUP BY row_key)
    QUALIFY variant_count > 1"""

SEPARATOR_COLLISIONS = f"""
    SELECT family, separator, count(*) AS cell_count,
           count(*) FILTER (contains(value, separator)) AS contains_count,
           count(*) FILTER (NOT contains(value, separator)
                            AND strpos(value || separator, separator) <= length(value))
               AS run_on_count,
           contains_count + run_on_count = 0 AS is_safe
    FROM (
        SELECT *, unnest(['\t', '\n', '\n\n', '|', '$', '.', '#', '$$$', '...', '###']) AS separator
        FROM ({CURRENT_CELLS}))
    GROUP BY family, separator"""

BALANCED_REGIONS = f"""
    SELECT CAST(16 * (reach - size) // total AS INT) AS region_no, min(row_key) AS first_key,
           max(row_key) AS last_key, count(*) AS row_count, CAST(sum(size) AS BIGINT) AS byte_count
    FROM (
        SELECT *, sum(size) OVER (ORDER BY row_key) AS reach, sum(size) OVER () AS total
        FROM (SELECT row_key, sum({CELL_SIZE_BYTES}) AS size FROM ({CURRENT_CELLS}) GROUP BY row_key))
    GROUP BY region_no"""

DAILY_REGION_LOAD = f"""
    WITH placed AS (
        SELECT CAST(arrived_at AS DATE) AS arrival_day, {REGION_START} AS region_start, row_key,
               len(fields) - 1 AS cells
        FROM ({QUEUE_RECORDS}) WHERE reason IS NULL),
    days AS (SELECT arrival_day, count(*) AS total FROM placed GROUP BY arrival_day),
    regions AS (SELECT start_key FROM table_regions UNION SELECT ''),
    grid AS (SELECT *, unnest((SELECT list(start_key) FROM regions)) AS region_start FROM days)
    SELECT arrival_day, region_start, count(row_key) AS record_count,
           CAST(coalesce(sum(cells), 0) AS BIGINT) AS cell_count,
           count(DISTINCT row_key) AS key_count, count(row_key) / total AS share
    FROM grid LEFT JOIN placed USING (arrival_day, region_start)
    GROUP BY arrival_day, region_start, total"""

FAMILY_COUNTS = """
    SELECT family, count(*), count(DISTINCT row_key), count(DISTINCT qualifier),
           count(DISTINCT (row_key, qualifier))
    FROM stored_cells GROUP BY family"""

FAMILY_VALUE_SIZES = (
    "SELECT family, list_sort(list(strlen(value))) FROM stored_cells GROUP BY 1"
)

CATALOG_KEYS = f"""
    SELECT row_key FROM ({classify_with_layout_sql(feed_records_sql("catalog"), LAYOUTS["catalog"])})
    WHERE reason IS NULL"""

QUEUE_KEYS = f"""
    SELECT row_key FROM ({classify_with_layout_sql("FROM queue_records", LAYOUTS["queue"])})
    WHERE record IS NOT NULL AND reason IS NULL"""
