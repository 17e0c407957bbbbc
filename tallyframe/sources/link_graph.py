"""Page link graph: a titles file and an adjacency file.

* Titles: one title per line; a page's id is the 1-based position of its line,
  blank lines included.
* Adjacency: lines ``src: t1 t2 ...`` of decimal page ids. Text after a second
  ':' is ignored; a token counts only when it is all ASCII digits within
  BIGINT ("007" is 7); a line without a valid source is ignored. No line makes
  the job fail.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import decimal_id, decimal_ids, invalid_tokens, trim_control


def pages_from_lines(title_lines: DataFrame) -> DataFrame:
    """``(page_id, title)`` from numbered title lines ``(line_no, line)``."""
    return title_lines.select(
        F.col("line_no").cast("bigint").alias("page_id"), trim_control("line").alias("title")
    )


def number_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """``(line_no, line)`` for every line of text files, numbered from 1 in path order.

    Rows carry no order, so the position is rebuilt from where each line was
    read: within one file split, a generated id rises by one per line; each
    split's first id and line count give, after a running sum over the splits
    in (file, offset) order, the number of lines before it. That table has one
    row per split, as the file listing has. It is computed first, so that Spark
    knows its size when it plans the join and need not shuffle the lines.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    raw = (
        spark.read.options(lineSep="\n")
        .text(path_list)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        )
    )
    splits = raw.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("lines"), F.min("pos").alias("first_pos")
    )
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file",
        "block",
        "first_pos",
        F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"),
    ).persist()
    offsets.count()
    return raw.join(offsets, ["file", "block"]).select(
        (F.col("lines_before") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"),
        "line",
    )


def unnumbered_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """``(line_no, line)`` for uses that need no positions: ``line_no`` is null."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.options(lineSep="\n").text(path_list)
    return lines.select(F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))


def read_titles(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """``(page_id, title)``: each line of the title files, numbered across files.

    The id is the line's 1-based position over all files in path order; the
    title is the line trimmed of characters up to U+0020.
    """
    return pages_from_lines(number_lines(spark, paths))


def _source_text(line: Column) -> Column:
    return F.split(line, ":", 3)[0]


def _target_tokens(line: Column) -> Column:
    target_text = trim_control(F.get(F.split(line, ":", 3), 1))
    return F.coalesce(F.split(target_text, " "), F.array().cast("array<string>"))


def parse_adjacency(link_lines: DataFrame) -> DataFrame:
    """``(line_no, src, targets)`` for every line with a valid source id.

    ``targets`` holds the valid target ids in line order, repeats kept, and is
    empty for ``12:`` or ``12: ``.
    """
    line = F.col("line")
    return link_lines.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        decimal_id(trim_control(_source_text(line))).alias("src"),
        decimal_ids(_target_tokens(line)).alias("targets"),
    ).where(F.col("src").isNotNull())


def adjacency_rejects(link_lines: DataFrame) -> DataFrame:
    """Lines with no valid source, and lines with invalid target tokens.

    ``(line_no, line, reason, bad_tokens)``: reason ``no_source`` or
    ``bad_tokens``; a line that fails both shows ``no_source``.
    """
    line = F.col("line")
    flagged = link_lines.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        line,
        decimal_id(trim_control(_source_text(line))).alias("src"),
        invalid_tokens(_target_tokens(line)).alias("bad_tokens"),
    )
    return flagged.where(F.col("src").isNull() | (F.size("bad_tokens") > 0)).select(
        "line_no",
        "line",
        F.when(F.col("src").isNull(), F.lit("no_source")).otherwise(F.lit("bad_tokens")).alias("reason"),
        "bad_tokens",
    )


def read_adjacency(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Parse adjacency text files into ``(line_no, src, targets)``."""
    return parse_adjacency(number_lines(spark, paths))


def to_edges(adjacency: DataFrame) -> DataFrame:
    """``(src, dst)``: one row per link, repeats, self-links and unknown ids kept."""
    return adjacency.select("src", F.explode("targets").alias("dst"))
