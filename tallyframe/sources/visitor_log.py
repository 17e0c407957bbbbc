"""Visitor-log records: comma-separated files with a header line.

Each record names a visitor (last, first and middle name) and the person
visited (last and first name). Files are bound to columns by header name, so
files that order their columns differently read correctly side by side.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.text import blank_if_null, trim_control
from tallyframe.sources.files import first_lines

# The five name columns every visitor-log file must carry, as the header spells them.
NAME_COLUMNS = ("NAMELAST", "NAMEFIRST", "NAMEMID", "visitee_namelast", "visitee_namefirst")
VISITOR_PARTS = NAME_COLUMNS[:3]
VISITEE_PARTS = NAME_COLUMNS[3:]

# CSV dialect of the files: RFC 4180 quoting, a doubled quote inside a quoted cell.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "lineSep": "\n"}


class MissingColumnsError(ValueError):
    """A visitor-log file's header lacks one of the five name columns."""


def header_row_mask(df: DataFrame, columns: Sequence[str] | None = None, trimmed: bool = False) -> Column:
    """True for rows in which every given column holds exactly its own name, with ``trimmed`` after trimming.

    Such rows are header lines repeated inside the data, as when CSV files are
    concatenated. NULL never equals a name.
    """
    cols = list(columns) if columns is not None else df.columns
    return reduce(lambda a, b: a & b, [(trim_control(F.col(c)) if trimmed else F.col(c)).eqNullSafe(F.lit(c)) for c in cols])


def drop_header_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every row except repeated header rows, unchanged, repeats kept."""
    return df.where(~header_row_mask(df, columns))


def clean_names(df: DataFrame) -> DataFrame:
    """The five name columns, trimmed of characters up to U+0020, NULL as ""."""
    return df.select(*[trim_control(blank_if_null(c)).alias(c) for c in NAME_COLUMNS])


def _file_headers(spark: SparkSession, paths: Sequence[str]) -> list[tuple[str, str]]:
    """``(file, first line)`` for every input file that is not empty."""
    # The listing holds URIs, in which a space is written %20; readers take plain paths.
    files = [unquote(file) for file in spark.read.text(list(paths)).inputFiles()]
    return [(file, line) for file, line in zip(files, first_lines(spark, files)) if line is not None]


def _header_names(line: str) -> list[str]:
    blank = "".join(map(chr, range(0x21)))
    return [name.strip(blank) for name in next(csv.reader([line.rstrip("\r")], delimiter=",", quotechar='"', skipinitialspace=True))]


HEADER_FLAG = "is_header_row"


def read_visitor_files(
    spark: SparkSession, paths: str | Iterable[str], keep_all_columns: bool = False, mark_headers: bool = False
) -> DataFrame:
    """Read visitor-log CSV files, binding columns by each file's own header.

    Files are grouped by header layout (usually one, always few); each group is
    read by Spark's CSV reader with an all-string schema in that layout, which
    skips each file's first line, skips blank lines and pads short rows with
    NULL. The groups are then unioned by column name. Header rows repeated
    inside a file are kept; ``drop_header_rows`` removes them.

    With ``mark_headers``, a boolean ``is_header_row`` column flags rows in
    which every cell of their own file's layout equals its column name.

    Raises ``MissingColumnsError`` when a header lacks a name column and
    ``FileNotFoundError`` when there is no input file.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    headers = _file_headers(spark, path_list)
    if not headers:
        raise FileNotFoundError(f"no visitor-log file under {path_list}")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, line in headers:
        names = tuple(_header_names(line))
        missing = [c for c in NAME_COLUMNS if c not in names]
        if missing:
            raise MissingColumnsError(f"{file}: header lacks {', '.join(missing)}")
        layouts.setdefault(names, []).append(file)

    parts = []
    for names, files in layouts.items():
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        df = (
            spark.read.schema(schema)
            .options(header=True, enforceSchema=True, mode="PERMISSIVE", **CSV_OPTIONS)
            .csv(files)
        )
        if mark_headers:
            df = df.withColumn(HEADER_FLAG, header_row_mask(df, names, trimmed=True))
        kept = [*(names if keep_all_columns else NAME_COLUMNS), *([HEADER_FLAG] if mark_headers else [])]
        parts.append(df.select(*kept))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_delimited(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """The five name columns of every non-blank line after each file's header.

    Cells are trimmed of characters up to U+0020; empty and missing cells are
    "". Header rows repeated inside a file are returned like any other row.
    """
    return clean_names(read_visitor_files(spark, paths))
