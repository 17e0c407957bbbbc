"""SQL access: the inputs as temporary views, and the questions as Spark SQL.

Views:

* ``visits (visitor, visitee)``: one row per visitor-log record;
* ``nodes (page_id, title)``: one row per title line;
* ``link_sources (src)``: one row per adjacency line with a valid source;
* ``link_targets (dst)``: one row per valid target token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans import link_graph, visitor_log
from tallyframe.plans.link_graph_sql import READ_ADJACENCY_SQL, TO_EDGES_SQL
from tallyframe.plans.visitor_log_sql import VISITS_SQL
from tallyframe.sources.link_graph import to_edges

VIEWS = ("visits", "nodes", "link_sources", "link_targets")

# The questions of the batch jobs, written against the views.
TOP_VISITORS = """
SELECT visitor, count(*) AS visits FROM visits GROUP BY visitor ORDER BY visits DESC, visitor LIMIT 10
"""
TOP_VISITEES = """
SELECT visitee, count(*) AS visits FROM visits GROUP BY visitee ORDER BY visits DESC, visitee LIMIT 10
"""
TOP_PAIRS = """
SELECT visitor, visitee, count(*) AS visits FROM visits
GROUP BY visitor, visitee ORDER BY visits DESC, visitor, visitee LIMIT 10
"""
NO_OUTLINKS = "SELECT n.page_id, n.title FROM nodes n LEFT ANTI JOIN link_sources s ON n.page_id = s.src"
NO_INLINKS = "SELECT n.page_id, n.title FROM nodes n LEFT ANTI JOIN link_targets t ON n.page_id = t.dst"


def register_views(spark: SparkSession, tables_dir: str) -> None:
    """Register the four views over the tables in ``tables_dir``."""
    visitor_log.visits(spark, tables_dir).createOrReplaceTempView("visits")
    link_graph.pages(spark, tables_dir).createOrReplaceTempView("nodes")
    adjacency = link_graph.adjacency(spark, tables_dir)
    adjacency.select("src").createOrReplaceTempView("link_sources")
    to_edges(adjacency).select("dst").createOrReplaceTempView("link_targets")


def sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the views; ``(view, rows)`` gives each view's row count."""
    register_views(spark, tables_dir)
    counts = [spark.table(v).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(v).alias("view"), "rows") for v in VIEWS]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


# Reference SQL (DuckDB) for ``sql_views``: the row count of each view.
VIEW_ROWS_SQL = f"""
SELECT 'visits' AS view, (SELECT count(*) FROM ({VISITS_SQL})) AS "rows"
UNION ALL SELECT 'nodes', (SELECT count(*) FROM title_lines)
UNION ALL SELECT 'link_sources', (SELECT count(*) FROM ({READ_ADJACENCY_SQL}))
UNION ALL SELECT 'link_targets', (SELECT count(*) FROM ({TO_EDGES_SQL}))
"""
