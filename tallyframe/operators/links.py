"""Link-graph queries: pages without outlinks or inlinks, degrees, top pages.

Inputs are ``pages (page_id, title)`` and ``adjacency (line_no, src,
targets)``. A page has outlinks when it begins some adjacency line, even one
with no targets; it has inlinks when some line names it as a target, its own
line included.

Every "pages without ..." query is a left anti-join of pages against a
de-duplicated id set. De-duplicating first (a partially aggregated shuffle)
collapses hub pages, which receive a large share of all links, before they
reach the join, so no join task receives a hub's links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.sources.link_graph import to_edges

TOP_K = 10


def link_sources(adjacency: DataFrame) -> DataFrame:
    """``src``: one row per adjacency line."""
    return adjacency.select("src")


def link_targets(adjacency: DataFrame) -> DataFrame:
    """``dst``: one row per valid target token."""
    return to_edges(adjacency).select("dst")


def _without(pages: DataFrame, ids: DataFrame) -> DataFrame:
    keyed = ids.toDF("id").distinct()
    return pages.join(keyed, pages["page_id"] == keyed["id"], "left_anti")


def no_outlink_pages(pages: DataFrame, adjacency: DataFrame, require_targets: bool = False) -> DataFrame:
    """Pages that begin no adjacency line (with ``require_targets``: no line with a target)."""
    lines = adjacency.where(F.size("targets") > 0) if require_targets else adjacency
    return _without(pages, link_sources(lines))


def no_inlink_pages(pages: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Pages that no adjacency line names as a target."""
    return _without(pages, link_targets(adjacency))


def isolated_pages(pages: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Pages with neither outlinks nor inlinks: one anti-join against both id sets."""
    linked = link_sources(adjacency).union(link_targets(adjacency))
    return _without(pages, linked)


def out_degree(pages: DataFrame, adjacency: DataFrame) -> DataFrame:
    """``(page_id, out_links)``: valid target tokens over the lines a page begins.

    Line lengths are summed per source without exploding the target lists.
    """
    per_src = adjacency.groupBy("src").agg(F.sum(F.size("targets")).alias("out_links"))
    joined = pages.join(per_src, pages["page_id"] == per_src["src"], "left")
    return joined.select("page_id", F.coalesce("out_links", F.lit(0)).cast("bigint").alias("out_links"))


def target_counts(adjacency: DataFrame) -> DataFrame:
    """``(dst, links)``: how many target tokens name each id, repeats counted."""
    return link_targets(adjacency).groupBy("dst").agg(F.count(F.lit(1)).alias("links"))


def in_degree(pages: DataFrame, adjacency: DataFrame) -> DataFrame:
    """``(page_id, title, in_links)``: incoming links of every page, 0 if none."""
    counts = target_counts(adjacency)
    joined = pages.join(counts, pages["page_id"] == counts["dst"], "left")
    return joined.select("page_id", "title", F.coalesce("links", F.lit(0)).alias("in_links"))


def top_linked_pages(pages: DataFrame, adjacency: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(rank, page_id, title, in_links)``: the ``k`` most linked pages, ties by id."""
    order = [F.col("in_links").desc(), F.col("page_id").asc()]
    top = in_degree(pages, adjacency).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "page_id", "title", "in_links"
    )


def dangling_targets(pages: DataFrame, adjacency: DataFrame) -> DataFrame:
    """``(dst, links)``: target ids that are no page, with the tokens naming them."""
    counts = target_counts(adjacency)
    return counts.join(pages, counts["dst"] == pages["page_id"], "left_anti")


def link_gaps(pages: DataFrame, adjacency: DataFrame) -> DataFrame:
    """``(direction, page_id, title)`` for pages without outlinks and without inlinks."""
    no_out = no_outlink_pages(pages, adjacency).select(F.lit("no_outlinks").alias("direction"), "page_id", "title")
    no_in = no_inlink_pages(pages, adjacency).select(F.lit("no_inlinks").alias("direction"), "page_id", "title")
    return no_out.unionByName(no_in)
