"""Files and folders on any file system that Spark can reach."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

READERS = 32  # files opened at the same time


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """``(file system, path)`` for a path or URI, spaces written as they are."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def plain_path(spark: SparkSession, path: str) -> str:
    """The absolute path of a folder without the name of its file system."""
    system, found = file_system(spark, path)
    return system.makeQualified(found).toUri().getPath()


def source_path() -> Column:
    """The path of the file a row was read from, without the name of its file system.

    Spark gives a URI, in which odd characters are encoded.
    """
    path = F.regexp_replace(F.col("_metadata.file_path"), "^[^:/]+:(//[^/]*)?", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def first_lines(spark: SparkSession, files: list[str]) -> list[str | None]:
    """The first line of each UTF-8 text file, None for an empty one; nothing after it is read.

    Compressed files are read by their name's ending, as Spark does.
    """
    java = spark._jvm.java.io
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark._jsc.hadoopConfiguration())

    def first_line(file: str) -> str | None:
        system, path = file_system(spark, file)
        stream = system.open(path)
        try:
            codec = codecs.getCodec(path)
            source = codec.createInputStream(stream) if codec else stream
            return java.BufferedReader(java.InputStreamReader(source, "UTF-8")).readLine()
        finally:
            stream.close()

    with ThreadPoolExecutor(READERS) as pool:
        return list(pool.map(first_line, files))
