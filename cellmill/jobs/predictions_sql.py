"""DuckDB queries for the rows scored by the prediction jobs and their ground-truth labels."""

from cellmill.jobs.inputs_sql import VALID_FEEDS
from cellmill.jobs.wiki_sql import REVISIONS

NON_EMPTY_FILES = """
    SELECT file_id, feed, coalesce(feed IN (SELECT feed FROM feeds), false) AS labelled, content
    FROM drop_files WHERE content <> ''"""

REVISIONS_TO_SCORE = f"""
    SELECT rev_id, minor FROM ({REVISIONS}) WHERE rev_id % 5 = 0 OR minor IS NULL"""

FEED_LAYOUTS = f"""
    SELECT feed, record_sep, field_sep, label_marker, key_place - 1 AS key_position,
           len(entries) AS width
    FROM ({VALID_FEEDS})"""
