"""Key/count text files: ``key<TAB>count`` lines without a header.

Word-count jobs write these and later jobs read them back, skipping malformed
lines. Reading splits only on ``\\n`` so keys keep any other control character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.records import SEPARATOR, record_line, record_parts


def parse_records(lines: DataFrame, value: str = "value", sep: str = SEPARATOR,
                  key_name: str = "word") -> DataFrame:
    """Typed ``(key, count)`` rows of record lines; other columns are kept, bad lines dropped."""
    key, count = record_parts(value, sep)
    keep = [c for c in lines.columns if c != value]
    return (
        lines.select(*keep, key.alias(key_name), count.alias("count"))
        .where(F.col("count").isNotNull())
    )


def read_counts(spark: SparkSession, path: str, sep: str = SEPARATOR,
                key_name: str = "word") -> DataFrame:
    """Read key/count files (a folder or glob) into ``(word, count)`` rows."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return parse_records(lines, "value", sep, key_name)


def write_counts(df: DataFrame, path: str, key: str = "word", count: str = "count",
                 sep: str = SEPARATOR, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>count`` lines, one per row, as headerless text part files.

    An existing folder is an error unless ``mode`` says otherwise.
    """
    (
        df.select(record_line(key, count, sep).alias("value"))
        .write.mode(mode)
        .option("lineSep", "\n")
        .text(path)
    )
