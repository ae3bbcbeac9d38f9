"""Small cases worked out by hand, and round trips of whole tables."""

import os
from datetime import datetime

import pytest
from bazaar.operators import retail as retail_ops
from bazaar.operators import sensors as sensor_ops
from bazaar.plans import orders, text
from bazaar.sources.text import read_text_by_source, write_text_by_source


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_round_trips_lose_nothing(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert same_rows(orders.order_json_round_trip(spark, path), orders.documents(spark, path))
    assert same_rows(text.corpus_text_round_trip(spark, path), text.corpus(spark, path).select("source", "value"))


def test_sources_keep_their_names(spark, tmp_path):
    lines = spark.createDataFrame([("", " a"), ("007", ""), ("a/b=c:ü%20", "x\t"), ("a/b=c:ü%20", "x\t")], "source string, value string")
    write_text_by_source(lines, f"{tmp_path}/out")
    assert same_rows(read_text_by_source(spark, f"{tmp_path}/out"), lines)


def test_days_between_orders(spark):
    times = [(1, "2023-01-01 23:59"), (1, "2023-01-02 00:01"), (1, "2023-01-02 00:01"), (1, "2023-01-02 09:00"), (2, "2023-01-01 08:00"), (2, "2023-01-02 08:00"), (3, None)]
    sales = spark.createDataFrame([(c, t and datetime.fromisoformat(t)) for c, t in times], "CustomerID int, InvoiceDateTS timestamp")
    assert {tuple(r) for r in retail_ops.purchase_intervals(sales).collect()} == {(1, 2, 2), (0, 1, 1)}


def test_latest_reading_of_each_sensor(spark):
    early, late = datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 10)
    rows = [("a", 5.0, late), ("a", 9.0, early), ("a", float("nan"), late), ("a", 6.0, late), ("b", None, late), ("b", 3.0, early), ("c", 1.0, None)]
    found = sensor_ops.latest_readings(spark.createDataFrame(rows, "sensor_id string, temperature double, event_time timestamp")).collect()
    assert {tuple(r) for r in found} == {("a", late, 6.0), ("b", late, None), ("c", None, None)}
