"""Cases that only large or unusual inputs reach."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bazaar.functions.records import record_parts
from bazaar.functions.retail import invoice_time
from bazaar.operators import orders, retail, text
from bazaar.operators.components import connected_components
from bazaar.sources import csv
from bazaar.sources.csv import read_csv, write_csv


def test_pivot_of_many_products(spark):
    lines = spark.createDataFrame([("ann", f"P{n}", n) for n in range(1001)], "Customer_name string, product_id string, quantity long")
    row = orders.quantity_pivot(lines).first()
    assert len(row) == 1003 and row["P1000"] == 1000 and row["Total"] == sum(range(1001))


def test_average_order_value_is_rounded_once(spark):
    lines = spark.range(20_001).select(
        F.concat(F.lit("i"), "id").alias("InvoiceNo"), F.lit("a").alias("StockCode"), F.lit(1).alias("Quantity"),
        F.lit(datetime(2023, 1, 1)).alias("InvoiceDateTS"), F.when(F.col("id") == 0, 100.0).otherwise(0.0).alias("UnitPrice"),
        F.lit(1).alias("CustomerID"), F.lit("x").alias("Country"))
    row = retail.customer_summary(lines).first()
    assert (row.num_orders, row.total_spent, row.avg_order_value) == (20_001, 100.0, 0.0)


def test_flat_word_frequencies_still_have_a_top(spark):
    lines = spark.range(5000).select(F.concat(F.lit("w"), "id").alias("value"), F.col("id").alias("line_id"))
    found = text.approx_top_words(lines, 20).collect()
    assert len({r.word for r in found}) == 20 and [r["rank"] for r in found] == list(range(1, 21))


def test_separator_is_plain_text(spark):
    row = spark.createDataFrame([("ab|5",)], "value string").select(*record_parts("value", "|")).first()
    assert tuple(row) == ("ab", 5)


def test_invoice_time_keeps_timestamps(spark):
    when = datetime(2023, 5, 6, 7, 8)
    rows = spark.createDataFrame([(when, " 5/6/2023 7:08 ", "2023-05-06 07:08:00")], "a timestamp, b string, c string")
    assert tuple(rows.select(invoice_time("a"), invoice_time("b"), invoice_time("c")).first()) == (when, when, None)


def test_a_total_beyond_64_bits_is_null(spark):
    counts = spark.createDataFrame([("a", 2**63 - 1), ("a", 1), ("b", 2)], "word string, count long")
    assert {r.word: r["count"] for r in text.merge_counts(counts).collect()} == {"a": None, "b": 2}
    assert text.length_distribution(counts).first()["count"] is None


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_without_line_breaks_reads_either_way(spark, tmp_path, multi_line):
    rows = spark.createDataFrame([(1, 'a "b", c'), (2, ""), (3, None)], "id int, name string")
    write_csv(rows, f"{tmp_path}/out")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/out", rows.schema, multi_line).collect())) == [(1, 'a "b", c'), (2, ""), (3, None)]


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 400)] + [(7, i) for i in range(1000, 1400)] + [(5, 5), (None, 3), (9, 8), (8, 9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 401)}, **{i: 7 for i in (7, *range(1000, 1400))}, 8: 8, 9: 8}


def test_lines_are_grouped_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(retail, "LINES_PER_TASK", 100)
    lines = spark.range(5000, numPartitions=1).select(
        F.concat(F.lit("i"), F.col("id") % 2500).alias("InvoiceNo"), F.concat(F.lit("c"), F.col("id") % 2500).alias("StockCode"), F.lit("x").alias("Description"), F.lit(1).alias("Quantity"),
        F.lit("1/5/2022 9:00").alias("InvoiceDate"), F.lit(1.0).alias("UnitPrice"), (F.col("id") % 2500).cast("double").alias("CustomerID"), F.lit("UK").alias("Country"))
    sales = retail.valid_sales(retail.type_retail(lines))
    for grouped, rows in ((retail.duplicate_lines(lines), 2500), (retail.invoice_rollup(sales), 2500)):
        sizes = [row["count"] for row in grouped.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == rows and len(sizes) > 40 and max(sizes) < 100


def test_csv_files_are_small_enough_for_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 100)
    rows = spark.range(1000, numPartitions=1).select("id", F.lit('two\nlines, "quoted"').alias("text"))
    write_csv(rows, str(tmp_path / "many"))
    write_csv(rows, str(tmp_path / "one"), single_file=True)
    assert [len(list((tmp_path / name).glob("*.csv"))) for name in ("many", "one")] == [10, 1]
    assert sorted(read_csv(spark, str(tmp_path / "many"), rows.schema).collect()) == sorted(rows.collect())
