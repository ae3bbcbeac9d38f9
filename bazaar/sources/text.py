"""Plain-text corpora: one row per line of every file under a path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` as ``(source, value)``; splits only on ``\\n``."""
    return (
        spark.read.option("lineSep", "\n").text(path)
        .select(F.col("_metadata.file_path").alias("source"), "value")
    )


def write_text_by_source(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(source, value)`` lines as plain text, one folder per source.

    Folder names spell the source's bytes in hexadecimal, as it may hold characters that file names don't allow.
    """
    named = lines.select("value", F.concat(F.lit("x"), F.hex(F.encode("source", "UTF-8"))).alias("source"))
    named.write.mode(mode).option("lineSep", "\n").partitionBy("source").text(path)


def read_text_by_source(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by :func:`write_text_by_source`, with their source as it was."""
    name = F.regexp_extract("source", "/source=x([0-9A-F]*)/[^/]*$", 1)
    return read_text(spark, path).select(F.decode(F.unhex(name), "UTF-8").alias("source"), "value")
