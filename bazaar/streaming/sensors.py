"""Streaming temperature monitors over a folder of arriving JSON reading files.

A reading counts in a window only if the window ends after the watermark of the
reading's file: the latest event time of all earlier files minus the delay. A
job that drains the folder takes many files per batch, so it works out every
file's watermark before it starts and judges each reading by its own. It keeps the
files' latest times beside its checkpoint and reads only new files for them. A job
that waits for files takes them one by one.

Windowed results are appended to Parquet file tables once the watermark passes
their end; running totals are republished in full after every batch. All
progress lives in checkpoint folders, so a stopped job restarted on the same
folders resumes where it stopped and writes each window exactly once. Each start
also drops a blank file into a folder of the job's own, beside its checkpoint.
That gives a restarted job a batch to run, which writes the windows that had
closed before it stopped, even if no reading has come since.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.events import event_time
from ..operators import sensors as batch
from ..sources.sensors import READING_SCHEMA, read_sensor_stream
from ..workspace import cut_lineage, finished_parts, remove_folder

# Files per batch of a job that drains the folder.
DRAINED_FILES = 64
# Files per batch where only each file's latest time is taken.
NOTED_FILES = 10_000
_LATE_FILTER_CONF = "spark.sql.streaming.statefulOperator.allowMultiple"


def with_event_time(readings: DataFrame, delay: str = batch.WATERMARK_DELAY) -> DataFrame:
    """Parse event time and declare the watermark that governs late readings."""
    return readings.withColumn("event_time", event_time("timestamp")).withWatermark("event_time", delay)


def running_stats(readings: DataFrame) -> DataFrame:
    """All-time statistics per sensor; late readings and readings without a time count too."""
    return batch.running_stats(readings)


def note_latest_times(spark: SparkSession, drop_dir: str, folder: str) -> DataFrame:
    """``file_no`` and latest ``event_time`` of every file that is in the drop folder now.

    The times are kept in ``folder`` from one start to the next, so only files that have come since are read.
    """
    table = f"{folder}/table"

    def note(readings: DataFrame, batch_id: int) -> None:
        latest = readings.groupBy("file_no").agg(F.max(event_time("timestamp")).alias("event_time"))
        latest.coalesce(1).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    readings = read_sensor_stream(spark, drop_dir, READING_SCHEMA, NOTED_FILES)
    writer = readings.writeStream.foreachBatch(note).option("checkpointLocation", f"{folder}/checkpoint")
    await_all({"times": _trigger(writer, None).start()})
    schema = "file_no int, event_time timestamp"
    if not finished_parts(spark, table, "batch_id"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select("file_no", "event_time")


def files_on_arrival(spark: SparkSession, drop_dir: str, folder: str, delay: str = batch.WATERMARK_DELAY) -> tuple[DataFrame, datetime | None]:
    """Watermark (null for none yet) of each file that is in the drop folder now, and the one that a file after them has at least.

    ``folder`` belongs to the job and keeps what it has read of the files (see :func:`note_latest_times`).
    """
    latest = note_latest_times(spark, drop_dir, folder)
    marks = cut_lineage(batch.file_watermarks(latest, delay), "watermarks")
    last = latest.agg((F.max("event_time") - F.expr(f"INTERVAL {delay}")).alias("watermark")).first()["watermark"]
    return marks.select("file_no", "watermark", F.lit(True).alias("known")), last


def counted_windows(readings: DataFrame, marks: DataFrame, last: datetime | None, size: str, slide: str | None = None) -> DataFrame:
    """Readings in each of their windows that was still open when their file arrived."""
    watermark = F.when(F.col("known"), F.col("watermark")).otherwise(F.lit(last).cast("timestamp"))
    placed = readings.join(marks, "file_no", "left").select(
        "sensor_id", "temperature", watermark.alias("watermark"), F.window("event_time", size, slide).alias("window"))
    return placed.where(F.col("watermark").isNull() | (F.col("window.end") > F.col("watermark")))


@contextmanager
def _stream_settings(spark: SparkSession, state_partitions: int | None, current_watermark: bool):
    """Session settings a query captures when it starts, restored right after.

    ``state_partitions`` is the number of state store partitions of a new
    checkpoint; a restarted query keeps the number it was created with.
    """
    wanted = {}
    if current_watermark:
        wanted[_LATE_FILTER_CONF] = "false"
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _trigger(writer, trigger: str | None):
    """``None`` drains what is there and stops; otherwise a processing-time interval."""
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def _files_per_batch(trigger: str | None) -> int:
    """Many files where the folder is drained; one where each is awaited, as then only its batch knows its watermark."""
    return DRAINED_FILES if trigger is None else 1


def append_to_table(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                    trigger: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append finished rows to a Parquet file table, exactly once per checkpoint."""
    writer = (
        df.writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    with _stream_settings(df.sparkSession, state_partitions, current_watermark=True):
        return _trigger(writer, trigger).start()


def publish_each_batch(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                       trigger: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Write the full result table after every batch into ``path/batch_id=<n>``.

    Readers take the newest finished table (see :func:`latest_published`). A retried
    batch rewrites only its own folder. Of the tables that this run has written, the
    newest two stay, so that a reader can end what it has begun.
    """
    written: list[int] = []

    def publish(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        written.append(batch_id)
        if len(written) > 2:
            remove_folder(df.sparkSession, f"{path}/batch_id={written.pop(0)}")

    writer = (
        df.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    with _stream_settings(df.sparkSession, state_partitions, current_watermark=False):
        return _trigger(writer, trigger).start()


def latest_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest table that :func:`publish_each_batch` has finished."""
    return spark.read.parquet(f"{path}/batch_id={max(finished_parts(spark, path, 'batch_id'))}")


def snapshot(spark: SparkSession, path: str, *order_by: str) -> DataFrame:
    """Current rows of a stream's file table, sorted, as a batch DataFrame.

    Only files committed in the sink's log are read, so a snapshot taken while
    the stream runs never sees a half-written batch.
    """
    table = spark.read.parquet(path)
    return table.orderBy(*order_by) if order_by else table


@dataclass
class MonitorFolders:
    """Output and checkpoint folders of the sensor monitor, one set per job run."""

    root: str
    running: str = field(init=False)
    tumbling: str = field(init=False)
    sliding: str = field(init=False)

    def __post_init__(self) -> None:
        self.running = f"{self.root}/running"
        self.tumbling = f"{self.root}/tumbling"
        self.sliding = f"{self.root}/sliding"

    def checkpoint(self, output: str) -> str:
        return f"{self.root}/_checkpoints/{output.rsplit('/', 1)[-1]}"


def start_running_stats(spark: SparkSession, drop_dir: str, out: str, checkpoint: str,
                        trigger: str | None = None, files_per_batch: int = 1,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Running per-sensor statistics, republished after every batch."""
    readings = read_sensor_stream(spark, drop_dir, READING_SCHEMA, files_per_batch)
    return publish_each_batch(running_stats(readings), out, checkpoint, trigger=trigger,
                              state_partitions=state_partitions)


def start_sensor_board(spark: SparkSession, drop_dir: str, out: str, checkpoint: str,
                       trigger: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Latest reading of each sensor, republished after every batch (see :func:`latest_published`)."""
    readings = read_sensor_stream(spark, drop_dir, READING_SCHEMA, DRAINED_FILES)
    latest = batch.latest_readings(readings.withColumn("event_time", event_time("timestamp")))
    return publish_each_batch(latest, out, checkpoint, trigger=trigger, state_partitions=state_partitions)


def _readings_to_count(spark: SparkSession, drop_dir: str, checkpoint: str, delay: str, files_per_batch: int) -> DataFrame:
    """The folder's readings with their watermark, and a blank file that makes a restarted job run a batch."""
    ticks = f"{checkpoint}-starts"
    spark.range(1).select(F.lit("").alias("value")).write.mode("append").text(ticks)
    readings = read_sensor_stream(spark, drop_dir, READING_SCHEMA, files_per_batch)
    return with_event_time(readings.unionByName(read_sensor_stream(spark, ticks)), delay)


def start_tumbling_stats(spark: SparkSession, drop_dir: str, out: str, checkpoint: str,
                         trigger: str | None = None, size: str = batch.TUMBLING,
                         delay: str = batch.WATERMARK_DELAY,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Tumbling-window averages appended to a file table as windows close."""
    readings = _readings_to_count(spark, drop_dir, checkpoint, delay, _files_per_batch(trigger))
    windows = counted_windows(readings, *files_on_arrival(spark, drop_dir, f"{checkpoint}-times", delay), size)
    return append_to_table(batch.tumbling_averages(windows), out, checkpoint, trigger=trigger,
                           state_partitions=state_partitions)


def start_sliding_stats(spark: SparkSession, drop_dir: str, out: str, checkpoint: str,
                        trigger: str | None = None, size: str = batch.SLIDING_SIZE,
                        slide: str = batch.SLIDING_STEP,
                        delay: str = batch.WATERMARK_DELAY,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Per-sensor sliding-window maxima appended to a file table as windows close."""
    readings = _readings_to_count(spark, drop_dir, checkpoint, delay, _files_per_batch(trigger))
    windows = counted_windows(readings, *files_on_arrival(spark, drop_dir, f"{checkpoint}-times", delay), size, slide)
    return append_to_table(batch.sliding_maxima(windows), out, checkpoint, trigger=trigger,
                           state_partitions=state_partitions)


def start_distinct_readings(spark: SparkSession, drop_dir: str, out: str, checkpoint: str,
                            trigger: str | None = None) -> StreamingQuery:
    """Append each new distinct reading to a table; resent copies are never written.

    A batch leaves out what earlier batches have written for its days, so no state is kept.
    Every batch has a folder of its own, which a retried batch rewrites.
    """
    same = ["sensor_id", "event_time", "temperature"]

    def write_new(readings: DataFrame, batch_id: int) -> None:
        found = batch.distinct_readings(readings.withColumn("event_time", event_time("timestamp")))
        found = found.withColumn("day", F.to_date("event_time")).alias("new")
        if batch_id:
            written = spark.read.schema("sensor_id string, event_time timestamp, temperature double, batch_id long, day date").parquet(out)
            days = [row["day"] for row in found.select("day").distinct().collect()]
            earlier = written.where((F.col("batch_id") < batch_id) & F.col("day").isin(days)).alias("old")
            copies = [F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in (*same, "day")]
            found = found.join(earlier, copies, "left_anti")
        found.write.mode("overwrite").partitionBy("day").parquet(f"{out}/batch_id={batch_id}")

    readings = read_sensor_stream(spark, drop_dir, READING_SCHEMA, _files_per_batch(trigger))
    writer = readings.writeStream.foreachBatch(write_new).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def written_readings(spark: SparkSession, path: str) -> DataFrame:
    """The table of :func:`start_distinct_readings`."""
    schema = "sensor_id string, event_time timestamp, temperature double, first_file_no int"
    return spark.read.schema(schema).parquet(path).select("sensor_id", "event_time", "temperature", "first_file_no")


def start_sensor_monitor(spark: SparkSession, drop_dir: str, folders: MonitorFolders,
                         trigger: str | None = None, running_files_per_batch: int = 64,
                         state_partitions: int | None = None) -> dict[str, StreamingQuery]:
    """Run running, tumbling and sliding statistics side by side over one drop folder.

    The windowed queries take one file per batch (each file its own
    watermark); the running totals do not depend on batch boundaries, so they
    take ``running_files_per_batch`` files at a time.
    """
    return {
        "running": start_running_stats(spark, drop_dir, folders.running,
                                       folders.checkpoint(folders.running), trigger,
                                       files_per_batch=running_files_per_batch,
                                       state_partitions=state_partitions),
        "tumbling": start_tumbling_stats(spark, drop_dir, folders.tumbling,
                                         folders.checkpoint(folders.tumbling), trigger,
                                         state_partitions=state_partitions),
        "sliding": start_sliding_stats(spark, drop_dir, folders.sliding,
                                       folders.checkpoint(folders.sliding), trigger,
                                       state_partitions=state_partitions),
    }


def stop_all(queries: dict[str, StreamingQuery]) -> dict[str, Exception]:
    """Stop the given queries only; one failed stop does not keep the others running."""
    failures: dict[str, Exception] = {}
    for name, query in queries.items():
        try:
            query.stop()
        except Exception as exc:  # report and continue with the remaining queries
            failures[name] = exc
    return failures


def await_all(queries: dict[str, StreamingQuery]) -> None:
    """Wait for drain-and-stop queries to finish, raising the first failure."""
    for query in queries.values():
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
