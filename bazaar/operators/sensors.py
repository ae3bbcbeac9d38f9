"""Sensor readings as batch data: typing, window statistics and watermark replay.

The streaming jobs judge lateness per arrival file: the watermark for a file is
the latest event time of all earlier files minus the delay, and a reading
counts in a window only if the window ends after its file's watermark. The
functions here compute exactly that from the stored readings, as batch jobs, so
history can be backfilled and late readings reported without replaying the
stream file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.events import event_time

WATERMARK_DELAY = "2 minutes"
TUMBLING = "5 minutes"
SLIDING_SIZE = "10 minutes"
SLIDING_STEP = "5 minutes"


def parse_readings(raw: DataFrame) -> DataFrame:
    """Readings with a typed UTC ``event_time``; every row kept, bad times NULL."""
    return raw.select("sensor_id", "temperature", event_time("timestamp").alias("event_time"), "file_no")


def window_column(size: str, slide: str | None = None, ts: str = "event_time"):
    """Epoch-aligned, half-open event-time window(s) of a reading."""
    return F.window(ts, size) if slide is None else F.window(ts, size, slide)


def tumbling_averages(windows: DataFrame) -> DataFrame:
    """Average temperature and reading count per ``window``, across all sensors."""
    return (
        windows.groupBy("window")
        .agg(F.avg("temperature").alias("avg_temp_5min"), F.count(F.lit(1)).alias("count_5min"))
        .select("window.start", "window.end", "avg_temp_5min", "count_5min")
    )


def sliding_maxima(windows: DataFrame) -> DataFrame:
    """Maximum temperature and reading count per sensor and ``window``."""
    return (
        windows.groupBy("sensor_id", "window")
        .agg(F.max("temperature").alias("max_temp_10min"), F.count(F.lit(1)).alias("count_10min"))
        .select("window.start", "window.end", "sensor_id", "max_temp_10min", "count_10min")
    )


def _placed(readings: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Readings with a time, once for each of their windows."""
    return readings.where(F.col("event_time").isNotNull()).select("*", window_column(size, slide).alias("window"))


def tumbling_stats(readings: DataFrame, size: str = TUMBLING) -> DataFrame:
    """Average temperature and reading count per tumbling window."""
    return tumbling_averages(_placed(readings, size))


def sliding_stats(readings: DataFrame, size: str = SLIDING_SIZE, slide: str = SLIDING_STEP) -> DataFrame:
    """Maximum temperature and reading count per sensor and sliding window."""
    return sliding_maxima(_placed(readings, size, slide))


def file_watermarks(readings: DataFrame, delay: str = WATERMARK_DELAY, block: int = 4096) -> DataFrame:
    """Watermark in force for each arrival file: latest event time of earlier files minus ``delay``.

    The running maximum is taken in two levels (within blocks of ``block``
    files, then across block maxima), so no window partition holds more than
    ``block`` rows however many files arrive. NULL means no watermark yet.
    """
    per_file = (
        readings.where(F.col("file_no").isNotNull())
        .groupBy("file_no").agg(F.max("event_time").alias("_latest"))
        .withColumn("_block", F.floor(F.col("file_no") / block))
    )
    earlier = Window.partitionBy("_block").orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("_before_in_block", F.max("_latest").over(earlier))
    blocks = per_file.groupBy("_block").agg(F.max("_latest").alias("_block_latest"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", F.max("_block_latest").over(earlier_blocks).alias("_before_block"))
    before = F.greatest("_before_in_block", "_before_block")
    return per_file.join(blocks, "_block").select(
        "file_no", (before - F.expr(f"INTERVAL {delay}")).alias("watermark"))


def final_watermark(readings: DataFrame, delay: str = WATERMARK_DELAY):
    """Watermark after the last file: the latest event time minus ``delay`` (scalar subquery)."""
    return readings.agg(F.max("event_time") - F.expr(f"INTERVAL {delay}")).scalar()


def _counted(readings: DataFrame, size: str, slide: str | None, delay: str) -> DataFrame:
    """Readings with their window(s) and whether each window still counted them on arrival."""
    placed = _placed(readings.join(file_watermarks(readings, delay), "file_no", "left"), size, slide)
    on_time = F.col("watermark").isNull() | (F.col("window.end") > F.col("watermark"))
    return placed.withColumn("counted", on_time)


def late_readings(readings: DataFrame, size: str = TUMBLING, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Readings a tumbling-window stream leaves out: their window had closed when their file arrived."""
    return (
        _counted(readings, size, None, delay)
        .where(~F.col("counted"))
        .select("sensor_id", "temperature", "event_time", "file_no",
                F.col("window.start").alias("window_start"), "watermark")
    )


def replay_tumbling_stats(readings: DataFrame, size: str = TUMBLING, delay: str = WATERMARK_DELAY) -> DataFrame:
    """What the append-mode tumbling stream writes, computed as one batch job."""
    counted = _counted(readings, size, None, delay).where("counted")
    return tumbling_averages(counted).where(F.col("end") <= final_watermark(readings, delay))


def replay_sliding_stats(readings: DataFrame, size: str = SLIDING_SIZE, slide: str = SLIDING_STEP,
                         delay: str = WATERMARK_DELAY) -> DataFrame:
    """What the append-mode sliding stream writes, computed as one batch job."""
    counted = _counted(readings, size, slide, delay).where("counted")
    return sliding_maxima(counted).where(F.col("end") <= final_watermark(readings, delay))


def running_stats(readings: DataFrame) -> DataFrame:
    """All-time average, count, minimum and maximum temperature per sensor."""
    return readings.groupBy("sensor_id").agg(
        F.avg("temperature").alias("avg_temp"),
        F.count(F.lit(1)).alias("reading_count"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Latest event time per sensor with the highest temperature read at that time; both null without any time."""
    temperature = F.when(~F.isnan("temperature"), F.col("temperature"))
    last = F.max(F.when(F.col("event_time").isNotNull(), F.struct("event_time", temperature.alias("temperature"))))
    return readings.groupBy("sensor_id").agg(last.alias("last")).select(
        "sensor_id", F.col("last.event_time").alias("last_seen"), F.col("last.temperature").alias("last_temperature"))


def median_estimates(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of non-null temperatures per sensor, with the exact count."""
    return (
        readings.where(F.col("temperature").isNotNull())
        .groupBy("sensor_id")
        .agg(F.percentile_approx("temperature", 0.5, accuracy).alias("median_estimate"),
             F.count(F.lit(1)).alias("reading_count"))
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Each distinct (sensor, event time, temperature) once, with the first file it came in."""
    return (
        readings.where(F.col("event_time").isNotNull())
        .groupBy("sensor_id", "event_time", "temperature")
        .agg(F.min("file_no").alias("first_file_no"))
    )


SESSION_GAP = "15 minutes"


def activity_sessions(readings: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Runs of readings per sensor with no silence longer than ``gap`` between them.

    Readings are first combined per (sensor, exact event time), so a sensor's
    session window sees one row per distinct time: its size is bounded by the
    time resolution over the span, not by how many readings or copies the
    sensor sends. A session ends ``gap`` after its last reading, as in Spark's
    session windows; ``readings`` counts copies and NULL temperatures.
    """
    per_time = (
        readings.where(F.col("event_time").isNotNull())
        .groupBy("sensor_id", "event_time")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("temperature").alias("_sum"),
             F.count("temperature").alias("_temps"))
    )
    return (
        per_time.groupBy("sensor_id", F.session_window("event_time", gap).alias("session"))
        .agg(F.sum("_n").alias("readings"),
             F.try_divide(F.sum("_sum"), F.sum("_temps")).alias("avg_temp"))
        .select("sensor_id", F.col("session.start").alias("session_start"),
                F.col("session.end").alias("session_end"), "readings", "avg_temp")
    )


# Values a faulty sensor reports when its probe is stuck.
STUCK_VALUES = (999.9, -40.0)


def stuck_readings(readings: DataFrame, stuck_values=STUCK_VALUES) -> DataFrame:
    """Readings at a stuck value per sensor, UTC day and value, with the sensor's readings that day.

    Readings without a time are left out. ``share`` is the stuck readings'
    fraction of all the sensor's readings on that day.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    dated = readings.where(F.col("event_time").isNotNull()).withColumn("day", utc_day)
    per_day = dated.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("day_readings"),
        *[F.count(F.when(F.col("temperature") == v, 1)).alias(f"_stuck{i}") for i, v in enumerate(stuck_values)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(float(v)).alias("stuck_value"), F.col(f"_stuck{i}").alias("stuck_readings"))
        for i, v in enumerate(stuck_values)]))
    return (
        per_day.select("sensor_id", "day", "day_readings", stacked.alias("s"))
        .select("sensor_id", "day", "s.stuck_value", "s.stuck_readings", "day_readings")
        .where(F.col("stuck_readings") > 0)
        .withColumn("share", F.col("stuck_readings") / F.col("day_readings"))
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean, minimum and maximum temperature and reading count per sensor and UTC hour of day.

    The hour comes from the epoch time, so it does not depend on the session's
    time zone. Readings without a time are left out.
    """
    hour = (F.floor(F.unix_micros("event_time") / F.lit(3_600_000_000)) % 24).cast("int")
    return (
        readings.where(F.col("event_time").isNotNull())
        .groupBy("sensor_id", hour.alias("hour"))
        .agg(F.avg("temperature").alias("avg_temp"), F.min("temperature").alias("min_temp"),
             F.max("temperature").alias("max_temp"), F.count(F.lit(1)).alias("readings"))
    )
