"""Report text: rankings and monitor metrics rendered as lines.

Text is the last step; every report is first a typed DataFrame, and lines are
built with ``format_string`` on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Headings and line templates of the visitor report, one per ranking.
VISITOR_HEADING = "(i) 10 most frequent visitors:"
VISITEE_HEADING = "(ii) 10 most frequently visited:"
PAIR_HEADING = "(iii) 10 most frequent combo:"
VISITOR_LINE = "visitorName: %s visited %d times"
VISITEE_LINE = "visiteeName: %s was visited %d times"
PAIR_LINE = "visitorName: %s visited visiteeName: %s %d times"

# Headings of the link-gap lists.
NO_OUTLINKS_HEADING = "No Outlinks:"
NO_INLINKS_HEADING = "No Inlinks:"

# The six lines the monitor emits after each batch.
MONITOR_LINES = (
    "Number of applications seen so far: %d",
    "Number of types of events seen so far: %d",
    "Number of Tasks Not Ended: %d",
    "Average Running Time: %s",
    "Greater Than Average Tasks number: %d",
    "#############",
)


def _section(spark_df: DataFrame, section: int, heading: str, template: str, *cols: str) -> DataFrame:
    heading_row = spark_df.sparkSession.range(1).select(
        F.lit(section).alias("section"), F.lit(0).alias("position"), F.lit(heading).alias("text")
    )
    lines = spark_df.select(
        F.lit(section).alias("section"),
        F.col("rank").alias("position"),
        F.format_string(template, *cols).alias("text"),
    )
    return heading_row.unionByName(lines)


def visitor_report(top_visitors: DataFrame, top_visitees: DataFrame, top_pairs: DataFrame) -> DataFrame:
    """``(section, position, text)``: the three rankings under their headings."""
    return (
        _section(top_visitors, 1, VISITOR_HEADING, VISITOR_LINE, "visitor", "visits")
        .unionByName(_section(top_visitees, 2, VISITEE_HEADING, VISITEE_LINE, "visitee", "visits"))
        .unionByName(_section(top_pairs, 3, PAIR_HEADING, PAIR_LINE, "visitor", "visitee", "visits"))
        .select(F.col("section").cast("int"), F.col("position").cast("int"), "text")
    )


def monitor_lines(metrics: DataFrame) -> DataFrame:
    """``(batch_id, line, text)``: six report lines per metrics row.

    The mean prints as the JVM prints a double (``20.0``).
    """
    values = [
        F.format_string(MONITOR_LINES[0], "app_count"),
        F.format_string(MONITOR_LINES[1], "event_type_count"),
        F.format_string(MONITOR_LINES[2], "open_task_count"),
        F.format_string(MONITOR_LINES[3], F.col("mean_run_ms").cast("string")),
        F.format_string(MONITOR_LINES[4], "above_mean_count"),
        F.lit(MONITOR_LINES[5]),
    ]
    return metrics.select("batch_id", F.posexplode(F.array(*values)).alias("line", "text")).select(
        "batch_id", (F.col("line") + 1).cast("int").alias("line"), "text"
    )
