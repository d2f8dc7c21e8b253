"""DuckDB reference queries for the expected output of the wiki jobs."""

from cellmill.jobs.inputs_sql import DUMP_RECORDS, substring_after_sql, first

_LABELS = """['REVISION', 'CATEGORY', 'IMAGE', 'MAIN', 'TALK', 'USER', 'USER_TALK', 'OTHER',
              'EXTERNAL', 'TEMPLATE', 'COMMENT', 'MINOR', 'TEXTDATA']"""
_LINES = f"SELECT *, string_split(record, '\n') AS lines FROM ({DUMP_RECORDS})"
_TIME_FORMAT = "'%Y-%m-%dT%H:%M:%SZ'"


def _parse_bigint_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[0-9]{{1,18}}'), TRY_CAST({expr} AS BIGINT), NULL)"


def _split_on_spaces_sql(expr: str) -> str:
    return f"[item FOR item IN string_split({expr}, ' ') IF item <> '']"


_PARSED_REVISIONS = f"""
    SELECT ts, source_id, record_no,
           {_parse_bigint_sql("head[2]")} AS page_id, {_parse_bigint_sql("head[3]")} AS rev_id,
           head[4] AS title, try_strptime(head[5], {_TIME_FORMAT}) AS edited_at, head[6] AS editor,
           {_parse_bigint_sql("head[7]")} AS editor_id, said[2] AS cat, said[4] AS main, said[11] AS comment,
           CASE said[12] WHEN '1' THEN true WHEN '0' THEN false END AS minor, said[13] AS textdata,
           {_split_on_spaces_sql("said[2]")} AS categories, {_split_on_spaces_sql("said[4]")} AS links
    FROM (
        SELECT *, string_split(lines[1], ' ') AS head,
               [{substring_after_sql("line", "' '")} FOR line IN lines] AS said
        FROM ({_LINES}) WHERE [split_part(line, ' ', 1) FOR line IN lines] = {_LABELS})
    WHERE len(head) = 7 AND NOT list_contains(head, '') AND page_id >= 0 AND rev_id >= 0
      AND strftime(edited_at, {_TIME_FORMAT}) = head[5] AND year(edited_at) > 0"""
REVISIONS = first(
    _PARSED_REVISIONS, "rev_id", "ts DESC, source_id DESC, record_no DESC"
)
_PAGES = first(REVISIONS, "title", "edited_at DESC, rev_id DESC")
_GRAPH_CTES = f"""
    pages AS MATERIALIZED ({_PAGES}),
    edges AS MATERIALIZED (
        SELECT DISTINCT * FROM (SELECT title AS src, unnest(links) AS dst FROM pages)
        WHERE src <> dst AND dst IN (SELECT title FROM pages))"""

MISPLACED_LABELS = f"""
    SELECT CAST(place - 1 AS INT) AS pos, split_part(line, ' ', 1) AS found_label,
           ({_LABELS})[place] AS expected_label, count(*) AS line_count,
           count(DISTINCT source_id) AS dump_count, min(source_id) AS first_dump_id
    FROM (
        SELECT source_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM ({_LINES}) WHERE len(lines) BETWEEN 2 AND 13 AND strlen(lines[1]) <= 32767)
    WHERE found_label <> expected_label GROUP BY ALL"""

TYPED_REVISIONS = f"""
    SELECT rev_id, page_id, title, edited_at, editor, editor_id, categories, links, comment, minor,
           {_parse_bigint_sql("textdata")} AS word_count
    FROM ({REVISIONS})"""

LINK_CHANGES = f"""
    WITH edits AS (
        SELECT *, lag(links) OVER (PARTITION BY page_id ORDER BY edited_at, rev_id) AS earlier
        FROM ({REVISIONS})),
    present AS (SELECT rev_id, unnest(links) AS link, page_id FROM edits),
    past AS (SELECT rev_id, unnest(earlier) AS link, page_id FROM edits)
    SELECT *, 'added' AS change FROM (FROM present EXCEPT FROM past)
    UNION ALL SELECT *, 'removed' FROM (FROM past EXCEPT FROM present)"""

CURRENT_PAGES = f"""
    SELECT page_id, epoch_ms(edited_at) AS ts, rev_id, title, editor, cat, main, textdata,
           count(*) OVER (PARTITION BY page_id) AS revision_count
    FROM ({REVISIONS})
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY edited_at DESC, rev_id DESC) = 1"""

BACKLINKS = f"""
    WITH pages AS ({_PAGES})
    SELECT target, title AS source, epoch_ms(edited_at) AS ts, count(*) AS link_count,
           target IN (SELECT title FROM pages) AS target_exists
    FROM (SELECT title, edited_at, unnest(links) AS target FROM pages)
    GROUP BY target, title, edited_at"""

_PAGERANK_ITERATION_CTES = ", ".join(
    f"""
    scores_{n + 1} AS MATERIALIZED (
        SELECT title, degree, size,
               0.15 / size + 0.85 * (coalesce(received, 0)
                                     + sum(if(degree = 0, score, 0)) OVER () / size) AS score
        FROM scores_{n} LEFT JOIN (
            SELECT dst AS title, sum(score / degree) AS received
            FROM scores_{n} JOIN edges ON src = title GROUP BY dst) USING (title))"""
    for n in range(20)
)
PAGE_RANKS = f"""
    WITH {_GRAPH_CTES},
    scores_0 AS MATERIALIZED (
        SELECT title, count(dst) AS degree, count(*) OVER () AS size, 1 / size AS score
        FROM pages LEFT JOIN edges ON src = title GROUP BY title),
    {_PAGERANK_ITERATION_CTES}
    SELECT title, score, count(src) AS in_links
    FROM scores_20 LEFT JOIN edges ON dst = title GROUP BY ALL"""

PAGE_COMPONENTS = f"""
    WITH RECURSIVE {_GRAPH_CTES},
    neighbours AS MATERIALIZED (FROM edges UNION SELECT dst, src FROM edges),
    reached(title, origin) AS (
        SELECT title, title FROM pages
        UNION
        SELECT dst, origin FROM reached JOIN neighbours ON src = title WHERE origin < dst)
    SELECT title, component, count(*) OVER (PARTITION BY component) AS page_count
    FROM (SELECT title, min(origin) AS component FROM reached GROUP BY title)"""

CATEGORY_ANCESTORS = f"""
    WITH RECURSIVE parents AS MATERIALIZED (
        SELECT DISTINCT substr(title, 10) AS child, unnest(categories) AS parent
        FROM ({_PAGES}) WHERE starts_with(title, 'Category:')),
    walks(category, ancestor, steps) AS (
        SELECT child, parent, 1 FROM parents
        UNION
        SELECT category, parent, steps + 1 FROM walks JOIN parents ON child = ancestor
        WHERE steps < (SELECT count(DISTINCT child) FROM parents))
    SELECT category, ancestor, min(steps) AS depth
    FROM walks WHERE category <> ancestor GROUP BY ALL"""
