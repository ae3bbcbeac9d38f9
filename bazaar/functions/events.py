"""Event time of sensor readings.

Readings carry ISO local date-time text in UTC, with a space or ``T`` between
date and time and an optional fraction of a second. Junk, empty text and
impossible dates give NULL and never fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local date-time; the appended "Z" pins the text to UTC.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]X"


def event_time(col: str | Column = "timestamp") -> Column:
    """Parse event-time text as a UTC timestamp, NULL when it is not ISO date-time."""
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.regexp_replace(c, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 ")
    return F.try_to_timestamp(F.concat(spaced, F.lit("Z")), F.lit(EVENT_TIME_FORMAT))
