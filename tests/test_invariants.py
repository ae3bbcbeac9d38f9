"""Laws that hold on the real tables at scale 0.001, whatever the data."""

import os

import pytest
from pyspark.sql import functions as F

from bazaar.operators import orders as orders_ops
from bazaar.operators import sensors as sensor_ops
from bazaar.operators import text as text_ops
from bazaar.plans import orders, retail, sensors, text


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_histogram_sums_to_total(spark, small):
    hist = text.word_length_distribution(spark, small).agg(F.sum("count")).first()[0]
    total = text.corpus_stats(spark, small).first()["total_words"]
    assert hist == total


def test_merging_twice_changes_nothing(spark, small):
    once = text.merge_counts(spark, small)
    twice = text_ops.merge_counts(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_word_counts_do_not_depend_on_partitioning(spark, small):
    lines = text.corpus(spark, small)
    a = text_ops.word_counts(lines)
    b = text_ops.word_counts(lines.repartition(13))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_approx_top_words_within_bounds(spark, small):
    exact = {r.word: r["count"] for r in text.word_counts(spark, small).collect()}
    n = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = text_ops.approx_top_words(text.corpus(spark, small).repartition(5), 20, max_tracked=1024).collect()
    assert len(got) == 20
    for r in got:
        assert 0 <= exact[r.word] - r.count_estimate <= n / 256
        assert exact[r.word] >= twentieth - n / 256


def test_pivot_totals_match_long_form(spark, small):
    lines = orders_ops.order_lines(orders.documents(spark, small))
    pivot = {r.Customer_name: r.Total for r in orders_ops.quantity_pivot(lines).collect()}
    long = orders_ops.customer_product_quantities(lines).groupBy("Customer_name").agg(F.sum("quantity").alias("q"))
    assert pivot == {r.Customer_name: r.q for r in long.collect()}


def test_history_keeps_every_valid_line(spark, small):
    assert retail.retail_purchase_history_job(spark, small).count() == retail.sales(spark, small).count()


def test_summary_matches_history_ends(spark, small):
    ends = {tuple(r) for r in retail.first_last_products(spark, small).collect()}
    history = retail.retail_purchase_history_job(spark, small)
    assert {tuple(r) for r in history.select("CustomerID", "first_product", "last_product").distinct().collect()} == ends


def test_late_and_counted_readings_partition_dated_readings(spark, small):
    readings = sensors.readings(spark, small)
    late = sensor_ops.late_readings(readings).count()
    counted = sensor_ops.replay_tumbling_stats(readings).agg(F.sum("count_5min")).first()[0] or 0
    open_windows = (
        sensor_ops.tumbling_stats(readings)
        .where(F.col("end") > sensor_ops.final_watermark(readings))
        .agg(F.sum("count_5min")).first()[0] or 0
    )
    late_in_open = (
        sensor_ops.late_readings(readings).where(
            F.col("window_start") + F.expr("INTERVAL 5 MINUTES") > sensor_ops.final_watermark(readings)).count()
    )
    dated = readings.where("event_time IS NOT NULL").count()
    assert late + counted + open_windows - late_in_open == dated


def test_backfill_covers_stream_windows(spark, small):
    readings = sensors.readings(spark, small)
    full = {r.start: r.count_5min for r in sensor_ops.tumbling_stats(readings).collect()}
    for r in sensor_ops.replay_tumbling_stats(readings).collect():
        assert full[r.start] >= r.count_5min


def test_retail_csv_round_trip_is_lossless(spark, scale):
    raw = spark.read.parquet(os.path.join(scale, "invoice_lines.parquet"))
    back = retail.retail_csv_round_trip(spark, scale)
    assert back.schema == raw.schema
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
