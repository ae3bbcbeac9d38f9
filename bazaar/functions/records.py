"""Parsing of ``key<TAB>count`` lines written by word-count jobs.

A line splits at its first tab into a key (any text, possibly empty, kept as
written) and a value: an optional sign and decimal digits, optionally padded
with spaces, that fits a signed 64-bit integer. Any other line is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\t"
# A valid count: optional spaces, optional sign, digits, optional spaces.
COUNT_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def record_parts(value: str | Column, sep: str = SEPARATOR) -> tuple[Column, Column]:
    """(key, count) of a record line; count is NULL when the line is malformed."""
    v = F.col(value) if isinstance(value, str) else value
    parts = F.split(v, rf"\Q{sep}\E", 2)
    has_sep = F.size(parts) == 2
    raw = F.get(parts, 1)
    key = F.when(has_sep, F.get(parts, 0))
    count = F.when(
        has_sep & raw.rlike(COUNT_PATTERN), F.trim(raw).try_cast("bigint")
    )
    return key, count


def record_line(key: str | Column, count: str | Column, sep: str = SEPARATOR) -> Column:
    """The ``key<TAB>count`` text of a record."""
    k = F.col(key) if isinstance(key, str) else key
    c = F.col(count) if isinstance(count, str) else count
    return F.concat(k, F.lit(sep), c.cast("string"))
