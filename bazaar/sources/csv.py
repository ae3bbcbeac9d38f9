"""Headed CSV files that round-trip text exactly.

Quotes are escaped by doubling them (RFC 4180), surrounding spaces are kept,
an empty string is written quoted and NULL is written as nothing, so a write
followed by a read with the same schema returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Most rows of a part file; files with line breaks in their text can't be shared by tasks.
ROWS_PER_FILE = 500_000

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "lineSep": "\n",
}
# Writing: NULL is an empty field, an empty string is a quoted empty field.
_WRITE = {**_COMMON, "nullValue": "", "emptyValue": '""'}
# Reading: only an unquoted empty field is NULL. The parser already reports it as
# NULL, so the null marker is set to a lone NUL character, which leaves quoted
# empty fields as empty strings.
_READ = {**_COMMON, "nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``df`` as headed CSV part files to the folder ``path``.

    An existing folder is an error unless ``mode`` says otherwise; the jobs
    write to fresh folders of their own and replace them with ``overwrite``.
    A file has at most :data:`ROWS_PER_FILE` rows, as one task reads it back.

    ``single_file`` funnels the last stage through one task; use it only for
    small reports.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_WRITE, maxRecordsPerFile=0 if single_file else ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = True) -> DataFrame:
    """Read headed CSV with a declared schema (or inferred when none is given).

    ``multi_line`` is needed where text holds line breaks, and reads each file in one task. Turn it
    off to let several tasks share a large file.
    """
    reader = spark.read.options(**_READ, multiLine=multi_line)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
