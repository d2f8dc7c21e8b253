"""Jobs that process wiki revision history dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmill.jobs.inputs import read_dump_records, read_dump_files
from cellmill.runtime.workspace import new_folder_path
from cellmill.sources.frames import records_from_contents
from cellmill.wiki import links, revisions
from cellmill.wiki.dumps import DUMP_OPTIONS, count_misplaced_labels


def revision_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines whose label doesn't match the column a positional import would assign."""
    return count_misplaced_labels(read_dump_records(spark, data_dir))


def revision_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed table with one row per revision, quarantining malformed records."""
    records = records_from_contents(
        read_dump_files(spark, data_dir), DUMP_OPTIONS.record_sep
    )
    return revisions.write_typed_table(records, new_folder_path(spark, "revisions"))


def revision_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added or removed by each revision."""
    return links.link_changes(read_dump_records(spark, data_dir))


def page_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table keyed by page and versioned by edit time; return each page's latest state."""
    table = revisions.load_page_table(
        read_dump_records(spark, data_dir), new_folder_path(spark, "table")
    )
    return revisions.read_current_pages(table)


def page_backlink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a sparse backlink table with one row per target and one column per source."""
    return links.build_backlinks(
        read_dump_records(spark, data_dir), new_folder_path(spark, "table")
    )


def page_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 iterations of PageRank over the links in each page's latest revision."""
    return links.rank_pages(read_dump_records(spark, data_dir), iterations=20)


def page_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph to identify isolated groups of pages."""
    return links.page_components(read_dump_records(spark, data_dir))


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each category (the transitive closure of the hierarchy)."""
    return links.category_closure(read_dump_records(spark, data_dir))
