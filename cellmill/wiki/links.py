"""Analysis of the page link graph and the category hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from cellmill.functions.text import after_marker
from cellmill.operators.graphs import (
    connected_components,
    page_rank,
    transitive_closure,
)
from cellmill.operators.joins import salted_join
from cellmill.runtime.workspace import checkpoint
from cellmill.tables.loads import mark_deduplicated
from cellmill.tables.table import create_table
from cellmill.wiki.revisions import with_previous_revision, get_latest_revisions

_CATEGORY_PREFIX = "Category:"
_BACKLINK_FAMILY = "from"


def link_changes(records: DataFrame) -> DataFrame:
    """Return the links each revision ``added`` or ``removed`` since the page's previous one."""
    current_links = col("links")
    previous_links = coalesce("before.links", array())

    def build_change(links: Column, change_type: str) -> Column:
        return struct(links.alias("changed"), lit(change_type).alias("change"))

    changes = array(
        build_change(array_except(current_links, previous_links), "added"),
        build_change(array_except(previous_links, current_links), "removed"),
    )
    return (
        with_previous_revision(records, ["links"])
        .select("rev_id", "page_id", inline(changes))
        .select("rev_id", explode("changed").alias("link"), "page_id", "change")
    )


def build_backlinks(records: DataFrame, path: str) -> DataFrame:
    """Create a backlink table and return its entries.

    The table has one row per link target and one column per linking page.
    """
    latest_revisions = checkpoint(get_latest_revisions(records, "links"))
    cells = (
        latest_revisions.select(
            explode("links").alias("row_key"),
            lit(_BACKLINK_FAMILY).alias("family"),
            col("title").alias("qualifier"),
            col("edit_ts").alias("ts"),
        )
        .groupBy("row_key", "family", "qualifier", "ts")
        .agg(count("*").alias("value"))
    )
    table = create_table(records.sparkSession, path, [_BACKLINK_FAMILY])
    table.append(mark_deduplicated(cells))
    titles = latest_revisions.select(
        col("title").alias("row_key"), lit(True).alias("exists")
    )
    return salted_join(table.scan(), titles, "row_key", "qualifier", "left").select(
        col("row_key").alias("target"),
        col("qualifier").alias("source"),
        "ts",
        col("value").cast("bigint").alias("link_count"),
        col("exists").isNotNull().alias("target_exists"),
    )


def build_link_graph(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return page nodes (``id``, ``title``) and distinct edges by node ID, excluding self-loops."""
    # The generated IDs are nondeterministic, so checkpoint to keep them stable.
    latest_revisions = checkpoint(
        get_latest_revisions(records, "links").withColumn(
            "id", monotonically_increasing_id()
        )
    )
    nodes = latest_revisions.select("id", "title")
    links = latest_revisions.select("id", explode(array_distinct("links"))).toDF(
        "src", "title"
    )
    resolved_links = salted_join(
        links, nodes.toDF("dst", "title"), "title", "src", "inner"
    )
    return nodes, checkpoint(resolved_links.select("src", "dst").filter("src <> dst"))


def rank_pages(records: DataFrame, iterations: int) -> DataFrame:
    """Return each page's PageRank ``score`` and in-degree."""
    nodes, edges = build_link_graph(records)
    in_degrees = edges.groupBy(col("dst").alias("id")).agg(count("*").alias("in_links"))
    ranked = page_rank(nodes, edges, iterations).join(in_degrees, "id", "left")
    return ranked.select("title", "score", "in_links").fillna(0, ["in_links"])


def page_components(records: DataFrame) -> DataFrame:
    """Return each page's connected ``component``, named by its minimum title, and its size."""
    nodes, edges = build_link_graph(records)
    labelled_pages = nodes.join(connected_components(edges), "id", "left").select(
        "title", coalesce("label", "id").alias("label")
    )
    components = labelled_pages.groupBy("label").agg(
        F.min("title").alias("component"), count("*").alias("page_count")
    )
    return salted_join(labelled_pages, components, "label", "title", "inner").drop(
        "label"
    )


def category_closure(records: DataFrame) -> DataFrame:
    """Return every (``category``, ``ancestor``) pair with its shortest path length as ``depth``."""
    parent_edges = (
        get_latest_revisions(records, "categories")
        .filter(col("title").startswith(_CATEGORY_PREFIX))
        .select(
            after_marker(col("title"), _CATEGORY_PREFIX).alias("src"),
            explode("categories").alias("dst"),
        )
    )
    return transitive_closure(parent_edges).toDF("category", "ancestor", "depth")
