"""Approximate queries stay within their stated error bounds at scale 0.01."""

import bisect

from pyspark.sql import functions as F

from bazaar.operators import retail as retail_ops
from bazaar.operators import segments as seg
from bazaar.operators import sensors as sensor_ops
from bazaar.operators import text as text_ops
from bazaar.plans import retail, sensors, text


def rank_range(sorted_values, v):
    """1-based ranks that value ``v`` occupies in ``sorted_values``."""
    return bisect.bisect_left(sorted_values, v) + 1, bisect.bisect_right(sorted_values, v)


def within_rank(sorted_values, v, target, slack):
    lo, hi = rank_range(sorted_values, v)
    return lo - slack <= target <= hi + slack


def test_monthly_distinct_customers(spark, sf001):
    sales = retail.sales(spark, sf001)
    exact = dict(sales.where("InvoiceDateTS IS NOT NULL")
                 .groupBy(retail_ops.month_of().alias("m")).agg(F.count_distinct("CustomerID")).collect())
    estimate = dict(retail_ops.monthly_customer_estimates(sales).collect())
    assert set(exact) == set(estimate)
    assert all(abs(estimate[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_invoice_value_quantiles(spark, sf001):
    sales = retail.sales(spark, sf001)
    amounts = sorted(float(r.order_amount) for r in seg.invoice_amounts(sales).where("order_amount IS NOT NULL").collect())
    n = len(amounts)
    row = seg.invoice_value_quantiles(sales).first()
    for p, v in zip((0.5, 0.9, 0.99), row):
        assert within_rank(amounts, v, p * n, 0.01 * n)


def test_sensor_medians(spark, sf001):
    readings = sensors.readings(spark, sf001)
    values = {}
    for r in readings.where("temperature IS NOT NULL").select("sensor_id", "temperature").collect():
        values.setdefault(r.sensor_id, []).append(r.temperature)
    for r in sensor_ops.median_estimates(readings).collect():
        v = sorted(values[r.sensor_id])
        assert r.reading_count == len(v)
        assert within_rank(v, r.median_estimate, len(v) / 2, max(1, 0.01 * len(v)))


def test_unique_words(spark, sf001):
    exact = text.corpus_stats(spark, sf001).first()["unique_words"]
    estimate = text.approx_unique_words(spark, sf001).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_top_words_estimates(spark, sf001):
    exact = {r.word: r["count"] for r in text.word_counts(spark, sf001).collect()}
    n = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    rows = text.approx_top_words(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 21))
    assert all(abs(exact[r.word] - r.count_estimate) <= 0.001 * n for r in rows)
    assert all(exact[r.word] >= twentieth - 0.002 * n for r in rows)
    assert [r.count_estimate for r in rows] == sorted((r.count_estimate for r in rows), reverse=True)


def test_top_words_are_filled_up_when_few_stand_out(spark):
    """100,000 words, of which all but two occur once or twice."""
    lines = spark.range(100_000).select(F.concat_ws(" ", F.concat(F.lit("w"), "id"), F.when(F.col("id") % 2 == 0, F.concat(F.lit("w"), "id")), F.when(F.col("id") % 10 == 0, "often"), F.when(F.col("id") % 20 == 0, "also")).alias("value"))
    rows = text_ops.approx_top_words(lines).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 21)) and len({r.word for r in rows}) == 20
    assert [r.word for r in rows[:2]] == ["often", "also"]
    exact = {r.word: r["count"] for r in text_ops.word_counts(lines).where(F.col("word").isin([r.word for r in rows])).collect()}
    assert all(abs(exact[r.word] - r.count_estimate) <= 0.001 * 165_000 for r in rows)


def test_top_words_of_few_words(spark):
    lines = spark.createDataFrame([("b a b c",), (None,), ("",)], "value string")
    assert [tuple(r) for r in text_ops.approx_top_words(lines).orderBy("rank").collect()] == [(1, "b", 2), (2, "c", 1)]
    assert text_ops.approx_top_words(lines.where("value = ''")).count() == 0
