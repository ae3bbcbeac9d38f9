"""Sensor streams on small made-up drop folders, one file per batch.

Times are on 2024-01-01 UTC. File 3 holds a late reading (10:01) for which the
5-minute window has closed, and one reading without a time.
"""

import json
import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bazaar.operators import sensors as batch
from bazaar.sources.sensors import read_sensor_files
from bazaar.streaming import sensors as streams
from bazaar.workspace import fresh_dir

FILES = [
    [("S1", 20.0, "10:00:00"), ("S1", 22.0, "10:04:59"), ("S2", 30.0, "10:05:00"), ("S2", None, "10:06:00")],
    [("S1", 24.0, "10:07:00")],
    [("S2", 32.0, "10:08:00")],
    [("S1", 99.0, "10:01:00"), ("S1", 26.0, "10:05:30"), ("S2", 10.0, None)],
    [("S1", 28.0, "10:12:00")],
]


def t(hms):
    return datetime.fromisoformat(f"2024-01-01 {hms}")


def write_drop(root, files):
    os.makedirs(root)
    start = time.time() - 1000
    for n, rows in enumerate(files):
        path = os.path.join(root, f"readings-{n:04d}.json")
        with open(path, "w") as fh:
            for sensor, temp, hms in rows:
                stamp = None if hms is None else f"2024-01-01 {hms}"
                fh.write(json.dumps({"sensor_id": sensor, "temperature": temp, "timestamp": stamp,
                                     "file_no": n}) + "\n")
        os.utime(path, (start + n, start + n))
    return root


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture()
def drop(spark):
    return write_drop(local(fresh_dir(spark, "drop")), FILES)


def run_table(spark, start, drop_dir, **kw):
    root = fresh_dir(spark, "stream")
    start(spark, drop_dir, f"{root}/table", f"{root}/checkpoint", **kw).awaitTermination()
    return spark.read.parquet(f"{root}/table")


def test_tumbling_stream(spark, drop):
    rows = run_table(spark, streams.start_tumbling_stats, drop).orderBy("start").collect()
    assert [tuple(r) for r in rows] == [
        (t("10:00:00"), t("10:05:00"), 21.0, 2),
        (t("10:05:00"), t("10:10:00"), 28.0, 5),
    ]


def test_sliding_stream(spark, drop):
    rows = run_table(spark, streams.start_sliding_stats, drop).orderBy("start", "sensor_id").collect()
    assert [tuple(r) for r in rows] == [
        (t("09:55:00"), t("10:05:00"), "S1", 22.0, 2),
        (t("10:00:00"), t("10:10:00"), "S1", 99.0, 5),
        (t("10:00:00"), t("10:10:00"), "S2", 32.0, 3),
    ]


def test_running_stream(spark, drop):
    root = fresh_dir(spark, "running")
    streams.start_running_stats(spark, drop, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    rows = streams.latest_published(spark, f"{root}/table").orderBy("sensor_id").collect()
    assert [tuple(r) for r in rows] == [("S1", 36.5, 6, 20.0, 99.0), ("S2", 24.0, 4, 10.0, 32.0)]


def test_late_reading_judged_by_current_watermark(spark):
    """Without file 2 the late reading arrives one batch after the watermark reached 10:05."""
    files = [FILES[0], FILES[1], FILES[3], FILES[4]]
    drop_dir = write_drop(local(fresh_dir(spark, "drop")), files)
    rows = run_table(spark, streams.start_tumbling_stats, drop_dir).orderBy("start").collect()
    assert [tuple(r)[2:] for r in rows] == [(21.0, 2), (80.0 / 3, 4)]
    readings = batch.parse_readings(read_sensor_files(spark, drop_dir))
    replay = batch.replay_tumbling_stats(readings).orderBy("start").collect()
    assert [tuple(r) for r in replay] == [tuple(r) for r in rows]
    late = batch.late_readings(readings).collect()
    assert [(r.sensor_id, r.temperature, r.file_no) for r in late] == [("S1", 99.0, 2)]


def test_replay_matches_stream(spark, drop):
    readings = batch.parse_readings(read_sensor_files(spark, drop))
    tumbling = run_table(spark, streams.start_tumbling_stats, drop)
    sliding = run_table(spark, streams.start_sliding_stats, drop)
    assert sorted(map(tuple, batch.replay_tumbling_stats(readings).collect())) == sorted(map(tuple, tumbling.collect()))
    assert sorted(map(tuple, batch.replay_sliding_stats(readings).collect())) == sorted(map(tuple, sliding.collect()))


def test_dedup_stream_keeps_first_file(spark):
    files = [
        [("S1", 20.0, "10:00:00"), ("S1", 20.0, "10:00:00"), ("S1", None, "10:01:00")],
        [("S1", 20.0, "10:00:00"), ("S1", None, "10:01:00"), ("S2", 5.0, None)],
        [("S1", 21.0, "10:00:00")],
    ]
    drop_dir = write_drop(local(fresh_dir(spark, "drop")), files)
    rows = run_table(spark, streams.start_distinct_readings, drop_dir).collect()
    got = sorted((r.sensor_id, r.event_time, r.temperature, r.first_file_no) for r in rows)
    assert got == [("S1", t("10:00:00"), 20.0, 0), ("S1", t("10:00:00"), 21.0, 2),
                   ("S1", t("10:01:00"), None, 0)]


def test_restart_writes_each_window_once(spark, drop):
    root = fresh_dir(spark, "restart")
    table, checkpoint = f"{root}/table", f"{root}/checkpoint"
    local_drop = local(drop)
    files = sorted(os.listdir(local_drop))
    partial = local(fresh_dir(spark, "partial-drop"))
    os.makedirs(partial)
    for i, name in enumerate(files):
        os.link(os.path.join(local_drop, name), os.path.join(partial, name))
        os.utime(os.path.join(partial, name), (time.time() - 1000 + i,) * 2)
        streams.start_tumbling_stats(spark, partial, table, checkpoint).awaitTermination()
    rows = spark.read.parquet(table).orderBy("start").collect()
    assert [tuple(r)[2:] for r in rows] == [(21.0, 2), (28.0, 5)]


def test_monitor_runs_three_queries(spark, drop):
    folders = streams.MonitorFolders(fresh_dir(spark, "monitor"))
    queries = streams.start_sensor_monitor(spark, drop, folders)
    try:
        streams.await_all(queries)
    finally:
        assert streams.stop_all(queries) == {}
    assert spark.read.parquet(folders.tumbling).count() == 2
    assert spark.read.parquet(folders.sliding).count() == 3
    assert streams.latest_published(spark, folders.running).count() == 2


def test_state_partitions_fixed_in_checkpoint(spark, drop):
    root = fresh_dir(spark, "partitions")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    streams.start_tumbling_stats(spark, drop, f"{root}/table", f"{root}/checkpoint",
                                 state_partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = open(os.path.join(local(f"{root}/checkpoint"), "offsets", "0")).read()
    assert '"spark.sql.shuffle.partitions":"3"' in offsets


def test_snapshot_reads_committed_rows_sorted(spark, drop):
    root = fresh_dir(spark, "snapshot")
    query = streams.start_sliding_stats(spark, drop, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    rows = streams.snapshot(spark, f"{root}/table", "start", "sensor_id").collect()
    assert [(r.start, r.sensor_id) for r in rows] == [
        (t("09:55:00"), "S1"), (t("10:00:00"), "S1"), (t("10:00:00"), "S2")]


def test_restart_without_new_files_writes_closed_windows(spark, drop):
    """The first run ends before the batch that would write what its last file has closed."""
    root = fresh_dir(spark, "idle-restart")
    run = (streams.start_tumbling_stats, spark, drop, f"{root}/table", f"{root}/checkpoint")
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    spark.conf.set(setting, "false")
    try:
        query = run[0](*run[1:], trigger="0 seconds")
        query.processAllAvailable()
        query.stop()
    finally:
        spark.conf.unset(setting)
    assert spark.read.parquet(f"{root}/table").count() == 1
    for _ in range(2):
        run[0](*run[1:]).awaitTermination()
        assert [tuple(r)[2:] for r in spark.read.parquet(f"{root}/table").orderBy("start").collect()] == [(21.0, 2), (28.0, 5)]


def test_dedup_restart_writes_nothing_twice(spark, drop):
    root = fresh_dir(spark, "dedup-restart")
    later = [[("S1", 20.0, "10:00:00"), ("S9", 1.0, "10:00:00")]]
    for _ in range(2):
        streams.start_distinct_readings(spark, drop, f"{root}/table", f"{root}/checkpoint").awaitTermination()
        path = os.path.join(local(drop), "later.json")
        with open(path, "w") as out:
            out.writelines(json.dumps({"sensor_id": s, "temperature": v, "timestamp": f"2024-01-01 {at}", "file_no": 9}) + "\n" for s, v, at in later[0])
    rows = streams.written_readings(spark, f"{root}/table").collect()
    distinct = {(s, v, at) for rows_ in FILES + later for s, v, at in rows_ if at}
    assert len(rows) == len(distinct) and [r.first_file_no for r in rows if r.sensor_id == "S9"] == [9]


def test_readers_pass_over_an_unfinished_table(spark):
    path = fresh_dir(spark, "published")
    spark.range(3).write.parquet(f"{path}/batch_id=9")
    spark.range(1).write.parquet(f"{path}/batch_id=10")
    os.remove(f"{local(path)}/batch_id=10/_SUCCESS")
    assert streams.latest_published(spark, path).count() == 3


def test_board_goes_on_after_a_restart(spark):
    root = fresh_dir(spark, "board")
    drop = write_drop(local(f"{root}/drop"), FILES[:2])
    for count in (2, 5):
        for number, rows in enumerate(FILES[:count]):
            path = os.path.join(drop, f"readings-{number:04d}.json")
            if not os.path.exists(path):
                with open(path, "w") as file:
                    file.write("\n".join(json.dumps({"sensor_id": s, "temperature": x, "timestamp": at and f"2024-01-01 {at}", "file_no": number}) for s, x, at in rows))
        streams.start_sensor_board(spark, drop, f"{root}/table", f"{root}/checkpoint", state_partitions=2).awaitTermination()
        readings = spark.createDataFrame([(s, x, at and t(at)) for rows in FILES[:count] for s, x, at in rows], "sensor_id string, temperature double, event_time timestamp")
        board = streams.latest_published(spark, f"{root}/table").orderBy("sensor_id").collect()
        assert board == batch.latest_readings(readings).orderBy("sensor_id").collect()


def test_restart_reads_only_new_files_for_watermarks(spark):
    root = fresh_dir(spark, "times")
    drop = local(f"{root}/drop")
    os.makedirs(drop)
    assert streams.files_on_arrival(spark, drop, f"{root}/times")[1] is None
    write_drop(local(f"{root}/all"), FILES)
    for count, last in ((3, "10:06:00"), (5, "10:10:00"), (5, "10:10:00")):
        for name in sorted(os.listdir(local(f"{root}/all")))[:count]:
            if not os.path.exists(f"{drop}/{name}"):
                os.link(local(f"{root}/all/{name}"), f"{drop}/{name}")
        marks, after = streams.files_on_arrival(spark, drop, f"{root}/times")
        assert after == t(last)
        readings = batch.parse_readings(read_sensor_files(spark, drop))
        assert sorted(map(tuple, marks.drop("known").collect())) == sorted(map(tuple, batch.file_watermarks(readings).collect()))
    parts = spark.read.parquet(f"{root}/times/table").groupBy("batch_id").agg(F.sort_array(F.collect_list("file_no")).alias("files"))
    assert [r.files for r in parts.orderBy("batch_id").collect()] == [[0, 1, 2], [3, 4]]
