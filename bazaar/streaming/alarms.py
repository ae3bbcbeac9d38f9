"""High-temperature alarms per sensor, raised and ended while readings stream in.

An alarm starts at one temperature and ends below a lower one, so it doesn't flicker. The state kept
for a sensor is its latest event time and the open alarm. Readings are judged file by file, so it makes
no difference how many files a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.events import event_time
from ..sources.sensors import read_sensor_stream
from .sensors import DRAINED_FILES, _stream_settings, _trigger

#: Degrees at which an alarm starts, and below which it ends.
STARTS_AT, ENDS_BELOW = 30.0, 28.0
ALARMS = "sensor_id string, started_at long, ended_at long, peak_temperature double"
STATE = "latest long, started_at long, peak_temperature double"


def new_readings(file_no: np.ndarray, at: np.ndarray, temperature: np.ndarray, latest: int | None) -> tuple[list[int], list[float]]:
    """Event times, in order, and their highest temperatures, of the readings later than all in earlier files."""
    order = np.lexsort((-temperature, at, file_no))
    file_no, at, temperature = file_no[order], at[order], temperature[order]
    starts = np.diff(file_no, prepend=file_no[0] - 1) != 0
    highest = starts | (np.diff(at, prepend=at[0]) != 0)
    before = np.concatenate(([np.iinfo(np.int64).min if latest is None else latest], at))
    before = np.maximum.accumulate(before)[np.flatnonzero(starts)][np.cumsum(starts) - 1]
    new = highest & (at > before)
    return at[new].tolist(), temperature[new].tolist()


def alarm_changes(starts_at: float, ends_below: float):
    """Follow one sensor through a batch: alarms that started, rose or ended in it.

    A batch has few readings of most sensors, so data frames are only made for sensors with changed alarms.
    """

    def follow(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        latest, started, peak = state.get if state.exists else (None, None, None)
        columns = [[batch[name].to_numpy() for name in ("file_no", "at", "temperature")] for batch in batches]
        changed: dict[int, tuple] = {}
        for at, temperature in zip(*new_readings(*map(np.concatenate, zip(*columns)), latest)):
            latest = at
            if started is None:
                if temperature < starts_at:
                    continue
                started, peak = at, temperature
            elif temperature < ends_below:
                changed[started] = (key[0], started, at, peak)
                started = peak = None
                continue
            elif temperature > peak:
                peak = temperature
            elif started in changed:
                continue
            changed[started] = (key[0], started, None, peak)
        state.update((latest, started, peak))
        if changed:
            found = pd.DataFrame(list(changed.values()), columns=["sensor_id", "started_at", "ended_at", "peak_temperature"])
            yield found.astype({"ended_at": "Int64"})

    return follow


def start_sensor_alarms(spark: SparkSession, drop_dir: str, out: str, checkpoint: str, trigger: str | None = None, starts_at: float = STARTS_AT,
                        ends_below: float = ENDS_BELOW, files_per_batch: int = DRAINED_FILES, state_partitions: int | None = None) -> StreamingQuery:
    """Write each batch's new and changed alarms to ``out/batch_id=<n>``; :func:`current_alarms` reads them.

    An open alarm is there from the batch that starts it. A retried batch rewrites only its own folder.
    """
    readings = read_sensor_stream(spark, drop_dir, files_per_batch=files_per_batch).select(
        "sensor_id", "file_no", "temperature", F.unix_micros(event_time("timestamp")).alias("at"))
    usable = readings.where("file_no is not null and at is not null and temperature is not null and not isnan(temperature)")
    changes = usable.groupBy("sensor_id").applyInPandasWithState(alarm_changes(starts_at, ends_below), ALARMS, STATE, "update", GroupStateTimeout.NoTimeout)

    def publish(alarms: DataFrame, batch_id: int) -> None:
        alarms.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    with _stream_settings(spark, state_partitions, current_watermark=False):
        return _trigger(writer, trigger).start()


def current_alarms(spark: SparkSession, path: str) -> DataFrame:
    """Every alarm as the last batch that changed it left it; ``ended_at`` is null while it is open."""
    written = spark.read.schema(f"{ALARMS}, batch_id long").parquet(path)
    last = F.max_by(F.struct("ended_at", "peak_temperature"), "batch_id").alias("last")
    return written.groupBy("sensor_id", "started_at").agg(last).select(
        "sensor_id", F.timestamp_micros("started_at").alias("started_at"), F.timestamp_micros("last.ended_at").alias("ended_at"), "last.peak_temperature")
