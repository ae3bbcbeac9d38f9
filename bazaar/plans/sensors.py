"""Batch jobs over the stored ``sensor_readings``: typing, backfills and the late report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sensor_series
from ..operators import sensors as ops
from ..sources.tables import SENSOR_READINGS, read_table
from ._io import parquet_output


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings with typed event time; resent copies kept."""
    return ops.parse_readings(read_table(spark, data_dir, SENSOR_READINGS))


def parse_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its typed UTC event time."""
    return readings(spark, data_dir)


def tumbling_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute windows over the whole history, late readings and newest windows included."""
    return ops.tumbling_stats(readings(spark, data_dir))


def sliding_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor 10-minute windows sliding by 5 over the whole history."""
    return ops.sliding_stats(readings(spark, data_dir))


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the tumbling stream leaves out, written to their own Parquet table."""
    return parquet_output(ops.late_readings(readings(spark, data_dir)), "late_readings")


def sensor_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor activity sessions over the whole history (a silence longer than 15 minutes ends one)."""
    return ops.activity_sessions(readings(spark, data_dir))


def stuck_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings at the stuck values 999.9 and -40.0 per sensor and UTC day."""
    return ops.stuck_readings(readings(spark, data_dir))


def sensor_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature profile per sensor and UTC hour of day over the whole history."""
    return ops.hourly_profile(readings(spark, data_dir))


def approx_sensor_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median temperature and exact count per sensor."""
    return ops.median_estimates(readings(spark, data_dir))


def sensor_series_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures on a regular 5-minute grid, gaps filled with the last known value."""
    return sensor_series.resampled(readings(spark, data_dir))


def sensor_outage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times without readings per sensor, with the outages of others at the same time."""
    return sensor_series.outages(readings(spark, data_dir))


# --- DuckDB statements of the same results --------------------------------------------

_READINGS = r"""
WITH r AS (
  SELECT sensor_id, temperature, file_no,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN try_strptime(replace("timestamp", 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
         END AS event_time
  FROM sensor_readings
)
"""

PARSED_READINGS_SQL = _READINGS + "SELECT sensor_id, temperature, event_time, file_no FROM r"

TUMBLING_BACKFILL_SQL = _READINGS + """
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS "end",
       avg(temperature) AS avg_temp_5min, CAST(count(*) AS BIGINT) AS count_5min
FROM r WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

SLIDING_BACKFILL_SQL = _READINGS + """
, w AS (
  SELECT sensor_id, temperature, time_bucket(INTERVAL 5 MINUTE, event_time) - INTERVAL 5 MINUTE * k AS start
  FROM r, (VALUES (0), (1)) AS s(k) WHERE event_time IS NOT NULL
)
SELECT start, start + INTERVAL 10 MINUTE AS "end", sensor_id, max(temperature) AS max_temp_10min,
       CAST(count(*) AS BIGINT) AS count_10min
FROM w GROUP BY start, sensor_id
"""

LATE_READINGS_SQL = _READINGS + """
, f AS (SELECT file_no, max(event_time) AS latest FROM r GROUP BY file_no),
marks AS (
  SELECT file_no, max(latest) OVER (ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 2 MINUTE AS watermark
  FROM f
)
SELECT sensor_id, temperature, event_time, file_no,
       time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, watermark
FROM r JOIN marks USING (file_no)
WHERE event_time IS NOT NULL AND watermark IS NOT NULL
  AND time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE <= watermark
"""

ACTIVITY_SESSIONS_SQL = _READINGS + """
, t AS (SELECT sensor_id, event_time, count(*) AS n, sum(temperature) AS s, count(temperature) AS c
        FROM r WHERE event_time IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL 15 MINUTE THEN 1 ELSE 0 END AS starts
      FROM t WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY sensor_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
      FROM f)
SELECT sensor_id, min(event_time) AS session_start, max(event_time) + INTERVAL 15 MINUTE AS session_end,
       CAST(sum(n) AS BIGINT) AS readings, sum(s) / nullif(sum(c), 0) AS avg_temp
FROM g GROUP BY sensor_id, sid
"""

STUCK_READINGS_SQL = _READINGS + """
, d AS (SELECT sensor_id, CAST(event_time AS DATE) AS day, temperature FROM r WHERE event_time IS NOT NULL),
per AS (SELECT sensor_id, day, count(*) AS day_readings,
               count(*) FILTER (WHERE temperature = 999.9) AS hot,
               count(*) FILTER (WHERE temperature = -40.0) AS cold
        FROM d GROUP BY 1, 2),
s AS (SELECT sensor_id, day, 999.9 AS stuck_value, hot AS stuck_readings, day_readings FROM per
      UNION ALL
      SELECT sensor_id, day, -40.0, cold, day_readings FROM per)
SELECT sensor_id, day, CAST(stuck_value AS DOUBLE) AS stuck_value, CAST(stuck_readings AS BIGINT) AS stuck_readings,
       CAST(day_readings AS BIGINT) AS day_readings, stuck_readings / day_readings AS share
FROM s WHERE stuck_readings > 0
"""

HOURLY_PROFILE_SQL = _READINGS + """
SELECT sensor_id, CAST(hour(event_time) AS INTEGER) AS hour, avg(temperature) AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp, CAST(count(*) AS BIGINT) AS readings
FROM r WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

RESAMPLED_SQL = _READINGS + """
, d AS (SELECT DISTINCT sensor_id, event_time, temperature FROM r WHERE event_time IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
s AS (SELECT sensor_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot, avg(temperature) AS t, count(*) AS n FROM d GROUP BY 1, 2),
g AS (SELECT sensor_id, unnest(generate_series(min(slot), max(slot), INTERVAL 5 MINUTE)) AS slot FROM s GROUP BY 1)
SELECT g.sensor_id, g.slot, last_value(t IGNORE NULLS) OVER (PARTITION BY g.sensor_id ORDER BY g.slot), coalesce(n, 0)
FROM g LEFT JOIN s ON g.sensor_id = s.sensor_id AND g.slot = s.slot
"""

# Compares all pairs of outages, so for small data only.
OUTAGES_SQL = _READINGS + """
, t AS (SELECT DISTINCT sensor_id, event_time AS a FROM r WHERE event_time IS NOT NULL),
n AS (SELECT sensor_id, a, lead(a) OVER (PARTITION BY sensor_id ORDER BY a) AS until, (SELECT max(a) FROM t) AS newest FROM t),
o AS (SELECT sensor_id, a, until, coalesce(until, newest) AS b FROM n WHERE coalesce(until, newest) - a > INTERVAL 15 MINUTE),
p AS (SELECT x.a AS time, count(*) AS active FROM (SELECT DISTINCT a FROM o) x JOIN o ON o.a <= x.a AND o.b > x.a GROUP BY 1)
SELECT sensor_id, a, until, (SELECT count(*) FROM o q WHERE q.sensor_id <> o.sensor_id AND q.a < o.b AND q.b > o.a), (SELECT max(active) FROM p WHERE time >= o.a AND time < o.b)
FROM o
"""
