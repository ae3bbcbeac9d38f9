"""Golden cases on small hand-built inputs, including odd rows."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F
from bazaar.operators import retail as retail_ops
from bazaar.operators import segments as seg
from bazaar.operators import text as text_ops
from bazaar.sources.counts import parse_records, read_counts, write_counts
from bazaar.sources.csv import read_csv, write_csv
from bazaar.workspace import fresh_dir

# Made-up corpus lines for these tests.
TEXT = ["The cave is dark; the CAVE is deep.", "Don't fear a café, 42 times!", "", "the a an is are"]


def lines_df(spark, texts):
    return spark.createDataFrame([(i, "f.txt", v) for i, v in enumerate(texts)],
                                 "line_id bigint, source string, value string")


def test_word_statistics(spark):
    lines = lines_df(spark, TEXT)
    counts = text_ops.word_counts(lines)
    assert dict(counts.collect()) == {"cave": 2, "42": 1, "caf": 1, "dark": 1, "deep": 1, "don": 1,
                                      "fear": 1, "t": 1, "times": 1}
    assert dict(text_ops.length_distribution(counts).collect()) == {1: 1, 2: 1, 3: 2, 4: 5, 5: 1}
    assert dict(text_ops.token_length_distribution(lines).collect()) == {1: 1, 2: 1, 3: 2, 4: 5, 5: 1}
    assert tuple(text_ops.corpus_stats(counts).first()) == (10, 9)
    assert [r.word for r in text_ops.top_words(counts, 3).orderBy("rank").collect()] == ["cave", "42", "caf"]


def test_unicode_lowercasing_splits_tokens(spark):
    lines = lines_df(spark, ["İx Straße ½café"])
    assert [r.word for r in text_ops.line_tokens(lines).orderBy("pos").collect()] == ["i", "x", "stra", "e", "caf"]


def test_content_tokens_keep_positions(spark):
    rows = text_ops.content_tokens(lines_df(spark, ["The cave is dark"])).collect()
    assert [(r.pos, r.word) for r in rows] == [(1, "cave"), (3, "dark")]


def test_empty_corpus_stats(spark):
    lines = lines_df(spark, ["", "the is", "..."])
    assert tuple(text_ops.corpus_stats(text_ops.word_counts(lines)).first()) == (0, 0)
    assert text_ops.unique_word_estimate(lines).first()[0] == 0


# Made-up count-file lines, several deliberately malformed.
RECORDS = ["cave\t2", "cave\t3", "dark\t 4", "neg\t-1", "\t7", "plus\t+5", "", "no_tab", "x\tabc",
           "y\t1\t2", "z\t3.0", "big\t99999999999999999999", "u\t1_0", "Cave\t1"]


def test_count_records_parse_and_merge(spark):
    lines = spark.createDataFrame([("s1", v) for v in RECORDS], "shard string, value string")
    merged = dict(text_ops.merge_counts(parse_records(lines)).collect())
    assert merged == {"cave": 5, "dark": 4, "neg": -1, "": 7, "plus": 5, "Cave": 1}


def test_count_files_round_trip(spark):
    rows = [("cave", 5), ("", 7), ("with space", -2), ("café", 1)]
    df = spark.createDataFrame(rows, "word string, count bigint")
    path = fresh_dir(spark, "counts")
    write_counts(df, path)
    assert sorted(map(tuple, read_counts(spark, path).collect())) == sorted(rows)


def test_approx_top_words_bound(spark):
    texts = ["alpha beta gamma"] * 50 + ["beta gamma"] * 30 + ["gamma delta"] * 20 + [f"w{i}" for i in range(300)]
    lines = lines_df(spark, texts).repartition(7)
    got = {r.word: r.count_estimate for r in text_ops.approx_top_words(lines, 3, max_tracked=128).collect()}
    assert set(got) == {"gamma", "beta", "alpha"}
    n = 50 * 3 + 30 * 2 + 20 * 2 + 300
    exact = {"gamma": 100, "beta": 80, "alpha": 50}
    assert all(0 <= exact[w] - c <= n / 32 for w, c in got.items())


# Made-up invoice lines: a cancellation, a guest sale, prices on the size and tier boundaries.
RETAIL = [
    ("1001", "A", 2, "12/1/2010 8:26", 10.00, 1.0),
    ("1001", "B", 3, "12/1/2010 8:26", 10.00, 1.0),
    ("1002", "A", 1, " 12/3/2010 23:59 ", 10.00, 1.0),
    ("1003", "C", 1, "12/4/2010 0:01", 200.00, 1.0),
    ("C1004", "A", -2, "12/5/2010 9:00", 10.00, 1.0),
    ("1005", "A", 5, "12/5/2010 9:00", 10.00, None),
    ("1006", "D", 1, "1/5/2011 10:00", 2000.00, 2.0),
    ("1007", "D", 1, "1/6/2011 10:00", 2000.01, 3.0),
    ("1008", "E", 1, "2/1/2011 9:00", 0.004, 4.0),
    ("1008", "F", 1, "2/1/2011 9:00", 0.004, 4.0),
    ("1009", "E", 1, "2/1/2011 9:00", 0.004, 4.0),
]


def retail_df(spark, rows=RETAIL):
    return spark.createDataFrame(
        [(a, b, None, c, d, e, f, "UK") for a, b, c, d, e, f in rows],
        "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
        "UnitPrice double, CustomerID double, Country string")


def sales_of(spark, rows=RETAIL):
    return retail_ops.valid_sales(retail_ops.type_retail(retail_df(spark, rows)))


def test_customer_summary_keeps_ties(spark):
    got = sorted(map(tuple, retail_ops.customer_summary(sales_of(spark)).collect()))
    assert got == [(1, 3, "A", 3, 260.0, 86.67), (1, 3, "B", 3, 260.0, 86.67),
                   (2, 1, "D", 1, 2000.0, 2000.0), (3, 1, "D", 1, 2000.01, 2000.01),
                   (4, 2, "E", 2, 0.0, 0.0)]


def test_order_counts_and_peaks(spark):
    sales = sales_of(spark)
    assert dict(retail_ops.order_counts(sales).collect()) == {1: 3, 2: 1, 3: 1, 4: 2}
    peaks = retail_ops.peak_quantity(retail_ops.product_quantities(sales))
    assert dict(peaks.collect()) == {1: 3, 2: 1, 3: 1, 4: 2}


def test_read_text_lines(spark):
    from bazaar.sources.text import read_text

    path = fresh_dir(spark, "corpus")
    local = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(local)
    with open(os.path.join(local, "a.txt"), "w") as fh:
        fh.write("\n".join(TEXT) + "\n")
    lines = read_text(spark, path)
    assert lines.count() == len(TEXT)
    assert dict(text_ops.word_counts(lines).collect())["cave"] == 2


def test_purchase_history(spark):
    history = retail_ops.purchase_history(sales_of(spark))
    assert history.count() == 9
    rows = history.where("CustomerID = 1").orderBy("InvoiceDateTS", "StockCode").collect()
    assert [(r.InvoiceNo, r.StockCode, r.order_number, r.last_order, r.days_since_last_order) for r in rows] == [
        ("1001", "A", 1, None, 0),
        ("1001", "B", 1, datetime(2010, 12, 1, 8, 26), 0),
        ("1002", "A", 2, datetime(2010, 12, 1, 8, 26), 2),
        ("1003", "C", 3, datetime(2010, 12, 3, 23, 59), 1),
    ]
    assert {(r.first_product, r.last_product) for r in rows} == {("A", "C")}
    four = history.where("CustomerID = 4").select("order_number").distinct().collect()
    assert [r.order_number for r in four] == [1]


def test_exact_duplicate_lines_get_one_previous_time(spark):
    rows = [("1", "A", 1, "1/1/2020 9:00", 1.0, 7.0), ("2", "A", 1, "1/2/2020 9:00", 1.0, 7.0),
            ("2", "A", 1, "1/2/2020 9:00", 1.0, 7.0), ("3", "B", 1, "bad date", 1.0, 7.0)]
    history = retail_ops.purchase_history(sales_of(spark, rows)).orderBy(
        F.col("InvoiceDateTS").asc_nulls_first(), "last_order").collect()
    assert [(r.InvoiceNo, r.order_number, r.last_order) for r in history] == [
        ("3", 1, None),
        ("1", 2, None),
        ("2", 3, datetime(2020, 1, 1, 9, 0)),
        ("2", 3, datetime(2020, 1, 2, 9, 0)),
    ]


def test_segments(spark):
    sizes = {r.InvoiceNo: r.order_size for r in seg.sized_invoices(sales_of(spark)).collect()}
    assert sizes == {"1001": "Medium", "1002": "Small", "1003": "Medium", "1006": "Large",
                     "1007": "Large", "1008": "Small", "1009": "Small"}
    gold = seg.loyal_customers(sales_of(spark)).collect()
    assert [tuple(r) for r in gold] == [(3, 2000.01, "Gold", 2000.0)]


def test_rejected_and_valid_partition_input(spark):
    typed = retail_ops.type_retail(retail_df(spark))
    rejected = retail_ops.rejected_lines(typed).collect()
    assert sorted((r.InvoiceNo, r.reason) for r in rejected) == [("1005", "no_customer"), ("C1004", "cancelled")]
    assert retail_ops.valid_sales(typed).count() + len(rejected) == typed.count()


def test_retail_csv_round_trip(spark):
    # Made-up descriptions with quotes, commas, spaces and an empty string.
    rows = [("1", "A", 'SAY "HI", ÉTÉ ', 1, " 1/1/2020 9:00", float("nan"), 5.0, "UK"),
            ("2", "B", "", None, None, None, None, None),
            ("3", "C", None, 2, "x", 0.001, 17850.0, "EIRE")]
    df = spark.createDataFrame(rows, retail_df(spark).schema)
    path = fresh_dir(spark, "csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema).collect()

    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(key, back), key=repr) == sorted(map(key, df.collect()), key=repr)


# Made-up order documents, one with an empty and one with a missing product list.
ORDERS = [
    {"order_id": "O1", "Customer_name": "Ann", "order_date": "2024-01-01", "total_amount": 25.0,
     "products": [{"product_id": "P1", "name": "pen", "quantity": 2, "price": 2.5},
                  {"product_id": "P2", "name": "pad", "quantity": 1, "price": 20.0}]},
    {"order_id": "O2", "Customer_name": "Bo", "order_date": "2024-01-02", "total_amount": 10.0,
     "products": [{"product_id": "P1", "name": "pen", "quantity": 1, "price": 2.5},
                  {"product_id": "P1", "name": "pen", "quantity": 3, "price": 2.5}]},
    {"order_id": "O3", "Customer_name": "Ann", "order_date": "2024-01-03", "total_amount": 3.0,
     "products": [{"product_id": "P1", "name": "pen", "quantity": 1, "price": 3.0}]},
    {"order_id": "O4", "Customer_name": "Cy", "order_date": "2024-01-04", "total_amount": 0.0, "products": []},
    {"order_id": "O5", "Customer_name": "Di", "order_date": None, "total_amount": None, "products": None},
]


def test_summary_plan_stays_in_the_jvm(spark, sf001):
    from bazaar.plans import retail

    plan = retail.customer_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    from bazaar.plans import retail

    plan = retail.customer_spend(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Description" not in plan and "Country" not in plan
