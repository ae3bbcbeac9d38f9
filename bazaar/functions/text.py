"""Word tokens of free text.

A line is lower-cased by full Unicode rules and every maximal run of ASCII
letters or digits is a token, so punctuation and non-ASCII letters split words
("Don't" gives don, t; "café" gives caf). Stop words are dropped after
lower-casing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token pattern: maximal runs of ASCII lower-case letters or digits.
TOKEN_PATTERN = "[a-z0-9]+"
# Stop words removed before counting.
STOP_WORDS = ("the", "a", "an", "is", "are")


def tokens(col: str | Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of the lower-cased tokens of a text column, in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(pattern), 0)


def is_content_word(word: str | Column = "word", stop_words=STOP_WORDS) -> Column:
    """True for a token that is not a stop word."""
    w = F.col(word) if isinstance(word, str) else word
    return ~w.isin(list(stop_words))
