"""Sensor readings as regular series, and the times without any.

Both work on a sensor's history in pieces of time, so one with a long history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage

DAY = 86_400_000_000
SLOT = 300_000_000
#: Longest time between two readings that is no outage, in microseconds.
LONGEST_SILENCE = 900_000_000


def next_time(times: DataFrame, series: list[str], time: str) -> DataFrame:
    """Add ``next``, the following ``time`` (microseconds) of the same series, null for its last.

    The next time of the same day is looked up first, and only each day's first time goes into a window over all days.
    """
    dated = times.withColumn("_day", F.floor(F.col(time) / DAY))
    days = dated.groupBy(*series, "_day").agg(F.min(time).alias("_first"))
    days = days.select(*series, "_day", F.lead("_first").over(Window.partitionBy(*series).orderBy("_day")).alias("_next_day"))
    within = F.lead(time).over(Window.partitionBy(*series, "_day").orderBy(time))
    return dated.withColumn("next", within).join(days, [*series, "_day"]).withColumn("next", F.coalesce("next", "_next_day")).drop("_day", "_next_day")


def resampled(readings: DataFrame, slot: int = SLOT) -> DataFrame:
    """Mean temperature of each sensor in every 5-minute slot from its first reading to its last.

    An empty slot takes the temperature of the last one that has readings, and 0 ``readings``. Copies of a reading count
    once. A slot with readings gives out the empty ones that follow it, so no grid has to be joined.
    """
    usable = readings.where("event_time is not null and temperature is not null and not isnan(temperature)").select("sensor_id", "event_time", "temperature").distinct()
    start = F.unix_micros("event_time") - F.pmod(F.unix_micros("event_time"), F.lit(slot))
    means = cut_lineage(usable.groupBy("sensor_id", start.alias("_slot")).agg(F.avg("temperature").alias("temperature"), F.count("*").alias("readings")), "slots")
    filled = F.explode(F.sequence(F.col("_slot"), F.coalesce(F.col("next") - slot, F.col("_slot")), F.lit(slot)))
    return next_time(means, ["sensor_id"], "_slot").select("sensor_id", "_slot", filled.alias("_at"), "temperature", "readings").select(
        "sensor_id", F.timestamp_micros("_at").alias("slot_start"), "temperature", F.when(F.col("_at") == F.col("_slot"), F.col("readings")).otherwise(0).alias("readings"))


def silent_times(readings: DataFrame, longest: int = LONGEST_SILENCE) -> DataFrame:
    """``sensor_id``, ``start``, ``end`` (microseconds) and ``open`` of every silence longer than ``longest``, the last one up to the newest reading of all."""
    times = cut_lineage(readings.where("event_time is not null").select("sensor_id", F.unix_micros("event_time").alias("start")).distinct(), "reading-times")
    newest = times.agg(F.max("start")).scalar()
    gaps = next_time(times, ["sensor_id"], "start").select("sensor_id", "start", F.coalesce("next", newest).alias("end"), F.col("next").isNull().alias("open"))
    return gaps.where(F.col("end") - F.col("start") > longest)


def moments_of(outages: DataFrame) -> DataFrame:
    """Each time at which outages start or end, numbered as ``at``: how many ``started`` before it, have ``ended`` by it and are ``active`` after it."""
    changes = outages.select(F.inline(F.array(F.struct(F.col("start").alias("time"), F.lit(1).alias("s"), F.lit(0).alias("e")), F.struct(F.col("end").alias("time"), F.lit(0).alias("s"), F.lit(1).alias("e")))))
    changes = changes.groupBy("time").agg(F.sum("s").alias("s"), F.sum("e").alias("e"), F.lit(1).alias("n")).withColumn("day", F.floor(F.col("time") / DAY))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("day").agg(*[F.sum(name).alias(name) for name in "sen"])
    days = days.select("day", *[F.coalesce(F.sum(name).over(earlier_days), F.lit(0)).alias(f"{name}_days") for name in "sen"])
    so_far = Window.partitionBy("day").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started, ended, number = (F.sum(name).over(so_far) + F.col(f"{name}_days") for name in "sen")
    return changes.join(days, "day").select("time", (number - 1).alias("at"), (started - F.col("s")).alias("started"), ended.alias("ended"), (started - ended).alias("active"))


def blocks_between(first: Column, last: Column, levels: int) -> Column:
    """Aligned blocks ``(level, block)`` of 2^level numbers that make up ``first`` to ``last`` - 1, at most two per level."""

    def on_level(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        low, high = F.ceil(first / size), F.floor(last / size)
        left = F.when((low < high) & (low % 2 == 1), F.struct(level.alias("level"), low.alias("block")))
        right = F.when((low < high) & (high % 2 == 1), F.struct(level.alias("level"), (high - 1).alias("block")))
        return F.array(left, right)

    return F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), on_level)), F.isnotnull)


def outages(readings: DataFrame, longest: int = LONGEST_SILENCE) -> DataFrame:
    """Every outage of a sensor with how many others' outages overlap it and the most sensors that were silent at one time in it.

    Overlaps follow from running counts: those that started before its end less those that had ended by its start. The peak is
    the largest of the running numbers of silent sensors between the two, taken from the maxima of aligned blocks. So no two
    outages are ever paired.
    """
    silent = cut_lineage(silent_times(readings, longest), "outages")
    moments = cut_lineage(moments_of(silent), "outage-moments")
    levels = max(1, moments.count()).bit_length()
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    maxima = moments.select("at", "active", level).groupBy("level", F.call_function("shiftright", F.col("at"), F.col("level")).alias("block")).agg(F.max("active").alias("peak"))
    first = moments.select(F.col("time").alias("start"), F.col("at").alias("first"), F.col("ended").alias("ended"))
    last = moments.select(F.col("time").alias("end"), F.col("at").alias("last"), F.col("started").alias("started"))
    placed = silent.join(first, "start").join(last, "end")
    pieces = placed.select("*", F.inline(blocks_between(F.col("first"), F.col("last"), levels)))
    peaks = pieces.join(maxima, ["level", "block"]).groupBy("sensor_id", "start", "end", "open", "started", "ended").agg(F.max("peak").alias("peak_silent"))
    return peaks.select(
        "sensor_id", F.timestamp_micros("start").alias("silent_from"), F.when(~F.col("open"), F.timestamp_micros("end")).alias("silent_until"),
        (F.col("started") - F.col("ended") - 1).alias("other_outages"), "peak_silent")
