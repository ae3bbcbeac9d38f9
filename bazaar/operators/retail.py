"""Retail invoice lines: typing, cleaning, spend, products and purchase history.

All operators take and return DataFrames. Per-customer figures are built from
invoice-level rollups, so the lines of a customer that owns a large share of
them are added up in many tasks. Rollups count their lines first, to deal them
out to tasks of equal size.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.retail import (INVOICE_TIME_FORMAT, cents, invoice_time, is_cancellation,
                                is_valid_sale, line_amount, to_money, whole_int)

RAW_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
               "UnitPrice", "CustomerID", "Country"]
TYPED_COLUMNS = RAW_COLUMNS + ["InvoiceDateTS"]
# Order of lines within one customer's history: time first, then these columns.
LINE_ORDER = ["InvoiceNo", "StockCode", "Quantity", "UnitPrice"]
# Lines that one task groups at a time.
LINES_PER_TASK = 250_000


def type_retail(raw: DataFrame, fmt: str = INVOICE_TIME_FORMAT) -> DataFrame:
    """Type raw lines, keeping every row: int quantity and customer, double price, parsed time."""
    return raw.withColumns({
        "Quantity": F.col("Quantity").try_cast("int"),
        "UnitPrice": F.col("UnitPrice").try_cast("double"),
        "CustomerID": whole_int("CustomerID"),
        "InvoiceDateTS": invoice_time("InvoiceDate", fmt),
    })


def dealt_by(lines: DataFrame, *keys: str) -> DataFrame:
    """``lines`` dealt by ``keys`` to tasks of about :data:`LINES_PER_TASK` lines.

    Groups that include the keys are then formed in these tasks. Formed where the table is read, they would
    take memory in proportion to its files, as few lines of a large file belong to one group.
    """
    return lines.repartition(max(1, math.ceil(lines.count() / LINES_PER_TASK)), *keys)


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that occur more than once, identical in every column, with their count.

    NULLs compare equal here, as in grouping.
    """
    return (
        dealt_by(raw, "InvoiceNo", "StockCode").groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def valid_sales(typed: DataFrame) -> DataFrame:
    """Lines with a customer that are not cancellations; repeats, zero prices and bad dates stay."""
    return typed.where(is_valid_sale())


def rejected_lines(typed: DataFrame) -> DataFrame:
    """The lines cleaning removes, with ``reason`` no_customer or cancelled."""
    reason = F.when(F.col("CustomerID").isNull(), F.lit("no_customer")).otherwise(F.lit("cancelled"))
    return typed.where(~is_valid_sale()).select(*RAW_COLUMNS, reason.alias("reason"))


def cancellations(typed: DataFrame) -> DataFrame:
    """Lines of cancelled invoices that carry a customer."""
    return typed.where(is_cancellation())


def with_line_amounts(sales: DataFrame) -> DataFrame:
    """Add ``LineAmount`` (exact, unrounded) and ``TotalAmount`` (rounded to cents)."""
    amount = line_amount()
    return sales.withColumns({
        "LineAmount": amount.cast("double"),
        "TotalAmount": to_money(amount),
    })


def invoice_rollup(sales: DataFrame, *keys: str) -> DataFrame:
    """One row per (keys…, CustomerID, InvoiceNo) with quantity, exact and cent-rounded spend."""
    amount = line_amount()
    return dealt_by(sales, "CustomerID", "InvoiceNo").groupBy(*keys, "CustomerID", "InvoiceNo").agg(
        F.sum("Quantity").alias("quantity"),
        F.sum(amount).alias("amount"),
        F.sum(cents(amount)).alias("amount_rounded_lines"),
        F.min("InvoiceDateTS").alias("first_ts"),
        F.max("InvoiceDateTS").alias("last_ts"),
    )


def customer_spend(sales: DataFrame) -> DataFrame:
    """Spend per customer two ways: cent-rounded lines summed, and exact lines summed, each to cents."""
    amount = line_amount()
    return sales.groupBy("CustomerID").agg(
        to_money(F.sum(cents(amount))).alias("total_spent_rounded_lines"),
        to_money(F.sum(amount)).alias("total_spent"),
    )


def product_quantities(sales: DataFrame) -> DataFrame:
    """Quantity bought per customer and stock code as ``num_purchase``."""
    return sales.groupBy("CustomerID", "StockCode").agg(F.sum("Quantity").alias("num_purchase"))


def order_counts(sales: DataFrame) -> DataFrame:
    """Distinct invoices per customer as ``num_orders``."""
    return invoice_rollup(sales).groupBy("CustomerID").agg(F.count(F.lit(1)).alias("num_orders"))


def peak_quantity(quantities: DataFrame) -> DataFrame:
    """Largest per-product quantity of each customer as ``most_purchased_item_count``."""
    return quantities.groupBy("CustomerID").agg(F.max("num_purchase").alias("most_purchased_item_count"))


def top_products(sales: DataFrame) -> DataFrame:
    """Every stock code tied for a customer's largest non-null total quantity."""
    quantities = product_quantities(sales).where(F.col("num_purchase").isNotNull())
    by_quantity = Window.partitionBy("CustomerID").orderBy(F.col("num_purchase").desc())
    return (
        quantities.withColumn("_rank", F.rank().over(by_quantity))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def customer_summary(sales: DataFrame) -> DataFrame:
    """Orders, spend, average order value and most-bought product(s) per customer.

    Ties for the most-bought product give one row each; a customer whose
    quantities are all NULL keeps one row with a NULL product.
    """
    per_customer = (
        invoice_rollup(sales)
        .groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("num_orders"),
             cents(F.sum("amount_rounded_lines")).alias("_spent"))
    )
    tops = top_products(sales)
    return (
        per_customer.join(tops, "CustomerID", "left")
        .select(
            "CustomerID",
            "num_orders",
            F.col("StockCode").alias("top_product"),
            F.col("num_purchase").alias("most_purchased_item_count"),
            F.col("_spent").cast("double").alias("total_spent"),
            to_money(F.col("_spent").cast("decimal(24,2)") / F.col("num_orders").cast("decimal(12,0)")).alias("avg_order_value"),
        )
    )


def first_last_products(sales: DataFrame) -> DataFrame:
    """Stock code of each customer's smallest and largest (time, invoice, stock code) line.

    A missing time sorts before every time.
    """
    key = F.struct("InvoiceDateTS", "InvoiceNo", "StockCode")
    return sales.groupBy("CustomerID").agg(
        F.min(key).getField("StockCode").alias("first_product"),
        F.max(key).getField("StockCode").alias("last_product"),
    )


def order_times(sales: DataFrame) -> DataFrame:
    """Per customer order time: sequence number, previous order time and days since it.

    The window runs over distinct (customer, minute) pairs, so its largest
    partition is bounded by the minutes in the data's time span, not by how
    many lines a customer has.
    """
    times = sales.select("CustomerID", "InvoiceDateTS").distinct()
    in_time = Window.partitionBy("CustomerID").orderBy(F.col("InvoiceDateTS").asc_nulls_first())
    previous = F.lag("InvoiceDateTS").over(in_time)
    return times.select(
        "CustomerID",
        F.col("InvoiceDateTS").alias("order_ts"),
        F.row_number().over(in_time).alias("order_number"),
        previous.alias("last_order"),
        F.coalesce(F.datediff("InvoiceDateTS", previous), F.lit(0)).alias("days_since_last_order"),
    )


def purchase_intervals(sales: DataFrame) -> DataFrame:
    """Number of intervals between customers' consecutive order times, and of customers with one, per length in days."""
    times = sales.where(F.col("InvoiceDateTS").isNotNull()).select("CustomerID", "InvoiceDateTS").distinct()
    previous = F.lag("InvoiceDateTS").over(Window.partitionBy("CustomerID").orderBy("InvoiceDateTS"))
    days = times.select("CustomerID", F.datediff("InvoiceDateTS", previous).alias("interval_days")).where("interval_days is not null")
    per_customer = days.groupBy("interval_days", "CustomerID").agg(F.count(F.lit(1)).alias("_n"))
    return per_customer.groupBy("interval_days").agg(F.sum("_n").alias("num_intervals"), F.count(F.lit(1)).alias("num_customers"))


def purchase_history(sales: DataFrame) -> DataFrame:
    """Every valid line with its customer's order number, previous line time, gap and end products.

    ``order_number`` is the dense rank of the line's time; ``last_order`` is the
    time of the preceding line in (time, invoice, stock code, quantity, price)
    order. For every line but the first at its time, the preceding line has the
    same time, so only the first line at each time needs the previous order
    time. Everything
    customer-wide (order number, previous time, first and last product) comes
    from one window over distinct order times, which is bounded per customer;
    the lines themselves are only grouped by exact ties and joined on
    (customer, time).
    """
    in_time = Window.partitionBy("CustomerID").orderBy(F.col("InvoiceDateTS").asc_nulls_first())
    whole = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    code = F.struct("InvoiceNo", "StockCode")
    facts = (
        sales.groupBy("CustomerID", "InvoiceDateTS")
        .agg(F.min(F.struct(*LINE_ORDER)).alias("_first"),
             F.min(code).alias("_lowest"), F.max(code).alias("_highest"))
        .select("CustomerID", "InvoiceDateTS", "_first",
                F.row_number().over(in_time).alias("order_number"),
                F.lag("InvoiceDateTS").over(in_time).alias("_previous"),
                F.first("_lowest").over(whole).getField("StockCode").alias("first_product"),
                F.last("_highest").over(whole).getField("StockCode").alias("last_product"))
    )
    ties = Window.partitionBy("CustomerID", "InvoiceDateTS", *LINE_ORDER).orderBy("InvoiceNo")
    lines = (
        with_line_amounts(sales).drop("LineAmount")
        .withColumn("_tie", F.row_number().over(ties))
    )
    joined = lines.alias("l").join(
        facts.alias("f"),
        (F.col("l.CustomerID") == F.col("f.CustomerID"))
        & F.col("l.InvoiceDateTS").eqNullSafe(F.col("f.InvoiceDateTS")),
        "left",
    )
    leads_its_time = (F.col("l._tie") == 1) & reduce(
        lambda a, b: a & b,
        [F.col(f"l.{c}").eqNullSafe(F.col("f._first").getField(c)) for c in LINE_ORDER],
    )
    last_order = F.when(leads_its_time, F.col("f._previous")).otherwise(F.col("l.InvoiceDateTS"))
    return joined.select(
        *[F.col(f"l.{c}") for c in TYPED_COLUMNS],
        F.col("l.TotalAmount"),
        F.col("f.order_number"),
        last_order.alias("last_order"),
        F.coalesce(F.datediff(F.col("l.InvoiceDateTS"), last_order), F.lit(0)).alias("days_since_last_order"),
        F.col("f.first_product"),
        F.col("f.last_product"),
    )


def month_of(ts: str = "InvoiceDateTS"):
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def customer_monthly_spend(sales: DataFrame) -> DataFrame:
    """Distinct invoices and cent-rounded spend per customer and calendar month."""
    return (
        invoice_rollup(sales.withColumn("month", month_of()), "month")
        .groupBy("CustomerID", "month")
        .agg(F.count(F.lit(1)).alias("num_orders"),
             to_money(F.sum("amount_rounded_lines")).alias("total_spent"))
    )


def customer_rfm(sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer.

    Recency counts days from the customer's last purchase to the latest purchase
    of any customer, a single value computed once as a scalar subquery.
    """
    latest = sales.agg(F.max("InvoiceDateTS")).scalar()
    return (
        invoice_rollup(sales)
        .groupBy("CustomerID")
        .agg(F.min("first_ts").alias("first_purchase"),
             F.max("last_ts").alias("last_purchase"),
             F.count(F.lit(1)).alias("frequency"),
             to_money(F.sum("amount_rounded_lines")).alias("monetary"))
        .select("CustomerID", "first_purchase", "last_purchase",
                F.datediff(F.to_date(latest), F.to_date("last_purchase")).alias("recency_days"),
                "frequency", "monetary")
    )


def cancellation_summary(typed: DataFrame) -> DataFrame:
    """Cancelled invoices, quantity and exact amount (to cents) per customer."""
    return (
        invoice_rollup(cancellations(typed))
        .groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("cancelled_invoices"),
             F.sum("quantity").alias("cancelled_quantity"),
             to_money(F.sum("amount")).alias("cancelled_amount"))
    )


def sales_by(sales: DataFrame, key: str) -> DataFrame:
    """Quantity, distinct invoices, distinct customers and revenue per value of ``key``."""
    return (
        invoice_rollup(sales, key)
        .groupBy(key)
        .agg(F.sum("quantity").alias("total_quantity"),
             F.count_distinct("InvoiceNo").alias("num_invoices"),
             F.count_distinct("CustomerID").alias("num_customers"),
             to_money(F.sum("amount")).alias("revenue"))
    )


def stock_code_sales(sales: DataFrame) -> DataFrame:
    """Quantity, invoices, customers and revenue per stock code."""
    return sales_by(sales, "StockCode").select(
        "StockCode", "total_quantity", "num_invoices", "num_customers", "revenue")


def country_sales(sales: DataFrame) -> DataFrame:
    """Invoices, customers and revenue per customer country (NULL is a country of its own)."""
    return sales_by(sales, "Country").select("Country", "num_invoices", "num_customers", "revenue")


def country_monthly_sales(sales: DataFrame) -> DataFrame:
    """Invoices, customers and exact revenue (to cents) per country and calendar month.

    Lines without a parsable time fall in a NULL month of their own.
    """
    return (
        invoice_rollup(sales.withColumn("month", month_of()), "Country", "month")
        .groupBy("Country", "month")
        .agg(F.count_distinct("InvoiceNo").alias("num_invoices"),
             F.count_distinct("CustomerID").alias("num_customers"),
             to_money(F.sum("amount")).alias("revenue"))
    )


def monthly_customer_estimates(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per calendar month (HyperLogLog++)."""
    return (
        sales.where(F.col("InvoiceDateTS").isNotNull())
        .groupBy(month_of().alias("month"))
        .agg(F.approx_count_distinct("CustomerID", rsd).alias("customers_estimate"))
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Active customers per acquisition cohort and month since acquisition.

    A customer's cohort is the month of their first dated valid purchase. For
    every cohort and month offset, ``active_customers`` counts the cohort's
    customers buying in that month and ``retention`` divides it by the cohort's
    size. Customer-level windows run over distinct (customer, month) pairs, so
    their size is bounded by the months in the data.
    """
    active = sales.where(F.col("InvoiceDateTS").isNotNull()).select("CustomerID", month_of().alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("CustomerID"))
    counts = (
        active.withColumn("cohort_month", cohort)
        .groupBy("cohort_month",
                 F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "active_customers",
                         size.alias("cohort_size"),
                         (F.col("active_customers") / size).alias("retention"))
