"""Retail jobs over the ``invoice_lines`` table.

Each SQL constant is the same result stated in DuckDB SQL over a view of the
table under its own name; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import retail as ops
from ..operators import segments as seg
from ..sources.csv import read_csv, write_csv
from ..sources.tables import INVOICE_LINES, read_table
from ..workspace import fresh_dir
from ._io import csv_output, parquet_output


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All invoice lines, typed; nothing dropped."""
    return ops.type_retail(read_table(spark, data_dir, INVOICE_LINES))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales: typed lines with a customer that are not cancellations."""
    return ops.valid_sales(typed_lines(spark, data_dir))


def typed_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice line typed: int quantity and customer, double price, parsed time."""
    return typed_lines(spark, data_dir)


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines with a customer that are not cancellations."""
    return sales(spark, data_dir)


def invoice_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats in the raw export, before any cleaning."""
    return ops.duplicate_lines(read_table(spark, data_dir, INVOICE_LINES))


def rejected_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of removed lines with the reason, written as Parquet."""
    return parquet_output(ops.rejected_lines(typed_lines(spark, data_dir)), "rejected_retail_lines")


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with their exact and cent-rounded amounts."""
    return ops.with_line_amounts(sales(spark, data_dir))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer, with lines rounded first and exact."""
    return ops.customer_spend(sales(spark, data_dir))


def product_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity bought per customer and stock code."""
    return ops.product_quantities(sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most-bought stock codes, ties kept."""
    return ops.top_products(sales(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spend, average order value and top products per customer."""
    return ops.customer_summary(sales(spark, data_dir))


def retail_customer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer summary written as headed CSV, returned as read back."""
    return csv_output(customer_summary(spark, data_dir), "customer_summary")


def retail_purchase_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase history written as headed CSV, returned as read back."""
    return csv_output(ops.purchase_history(sales(spark, data_dir)), "purchase_history")


def repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days pass between a customer's orders, to size reminder campaigns."""
    return ops.purchase_intervals(sales(spark, data_dir))


def days_since_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer order time: sequence number, previous time and days between."""
    return ops.order_times(sales(spark, data_dir))


def first_last_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first and last stock code by invoice time."""
    return ops.first_last_products(sales(spark, data_dir))


def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and cent-rounded spend per customer and calendar month."""
    return ops.customer_monthly_spend(sales(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary profile per customer."""
    return ops.customer_rfm(sales(spark, data_dir))


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled invoices, quantity and amount per customer."""
    return ops.cancellation_summary(typed_lines(spark, data_dir))


def stock_code_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, invoices, customers and revenue per stock code."""
    return ops.stock_code_sales(sales(spark, data_dir))


def country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, customers and revenue per customer country."""
    return ops.country_sales(sales(spark, data_dir))


def country_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, customers and revenue per country and calendar month."""
    return ops.country_monthly_sales(sales(spark, data_dir))


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per calendar month."""
    return ops.monthly_customer_estimates(sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per first-purchase cohort and month since."""
    return ops.cohort_retention(sales(spark, data_dir))


def invoice_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice's exact amount and its size label."""
    return seg.sized_invoices(sales(spark, data_dir))


def invoice_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sized invoices written as headed CSV, returned as read back."""
    return csv_output(invoice_sizes(spark, data_dir), "invoice_sizes")


def order_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of invoices of each size per customer."""
    return seg.order_size_mix(sales(spark, data_dir))


def loyalty_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold customers, highest spend first, written as headed CSV and read back."""
    loyal = seg.loyal_customers(sales(spark, data_dir)).orderBy(F.col("total_spent").desc())
    return csv_output(loyal, "loyalty_tiers")


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile invoice amount."""
    return seg.invoice_value_quantiles(sales(spark, data_dir))


def retail_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines written as headed CSV and read back with the table's own schema."""
    raw = read_table(spark, data_dir, INVOICE_LINES)
    path = fresh_dir(spark, "retail_csv")
    write_csv(raw, path, mode="overwrite")
    return read_csv(spark, path, raw.schema)


# --- DuckDB statements of the same results --------------------------------------------

TYPED_LINES_SQL = r"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       TRY_CAST(trunc(CustomerID) AS INTEGER) AS CustomerID, Country,
       CASE WHEN regexp_full_match(trim(InvoiceDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
            THEN try_strptime(trim(InvoiceDate), '%m/%d/%Y %H:%M') END AS InvoiceDateTS
FROM invoice_lines
"""

_SALES = f"""
WITH typed AS ({TYPED_LINES_SQL}),
sales AS (
  SELECT *,
         Quantity * (CASE WHEN isnan(UnitPrice) THEN NULL ELSE TRY_CAST(UnitPrice AS DECIMAL(20,4)) END) AS amt
  FROM typed
  WHERE CustomerID IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
)
"""

VALID_SALES_SQL = _SALES + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       InvoiceDateTS FROM sales
"""

REJECTED_LINES_SQL = f"""
WITH typed AS ({TYPED_LINES_SQL})
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       CASE WHEN CustomerID IS NULL THEN 'no_customer' ELSE 'cancelled' END AS reason
FROM typed
WHERE NOT (CustomerID IS NOT NULL AND NOT starts_with(InvoiceNo, 'C'))
"""

LINE_AMOUNTS_SQL = _SALES + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       InvoiceDateTS, CAST(amt AS DOUBLE) AS LineAmount, CAST(round(amt, 2) AS DOUBLE) AS TotalAmount
FROM sales
"""

CUSTOMER_SPEND_SQL = _SALES + """
SELECT CustomerID,
       CAST(round(sum(round(amt, 2)), 2) AS DOUBLE) AS total_spent_rounded_lines,
       CAST(round(sum(amt), 2) AS DOUBLE) AS total_spent
FROM sales GROUP BY CustomerID
"""

PRODUCT_QUANTITIES_SQL = _SALES + """
SELECT CustomerID, StockCode, CAST(sum(Quantity) AS BIGINT) AS num_purchase
FROM sales GROUP BY CustomerID, StockCode
"""

TOP_PRODUCTS_SQL = _SALES + """
, q AS (SELECT CustomerID, StockCode, CAST(sum(Quantity) AS BIGINT) AS num_purchase
        FROM sales GROUP BY CustomerID, StockCode)
SELECT CustomerID, StockCode, num_purchase FROM q
WHERE num_purchase IS NOT NULL
  AND num_purchase = (SELECT max(num_purchase) FROM q q2 WHERE q2.CustomerID = q.CustomerID)
"""

CUSTOMER_SUMMARY_SQL = _SALES + """
, q AS (SELECT CustomerID, StockCode, CAST(sum(Quantity) AS BIGINT) AS num_purchase
        FROM sales GROUP BY CustomerID, StockCode HAVING sum(Quantity) IS NOT NULL),
tops AS (SELECT * FROM q
         WHERE num_purchase = (SELECT max(num_purchase) FROM q q2 WHERE q2.CustomerID = q.CustomerID)),
per AS (SELECT CustomerID, count(DISTINCT InvoiceNo) AS num_orders,
               round(sum(round(amt, 2)), 2) AS spent
        FROM sales GROUP BY CustomerID)
SELECT per.CustomerID, CAST(num_orders AS BIGINT) AS num_orders, tops.StockCode AS top_product,
       tops.num_purchase AS most_purchased_item_count, CAST(spent AS DOUBLE) AS total_spent,
       CAST(CASE WHEN spent IS NULL THEN NULL
                 ELSE sign(spent) * ((2 * CAST(abs(spent) * 100 AS BIGINT) + num_orders) // (2 * num_orders))
                      / 100.0
            END AS DOUBLE) AS avg_order_value
FROM per LEFT JOIN tops ON per.CustomerID = tops.CustomerID
"""

DAYS_SINCE_LAST_ORDER_SQL = _SALES + """
, t AS (SELECT DISTINCT CustomerID, InvoiceDateTS FROM sales)
SELECT CustomerID, InvoiceDateTS AS order_ts,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       lag(InvoiceDateTS) OVER w AS last_order,
       CAST(coalesce(date_diff('day', CAST(lag(InvoiceDateTS) OVER w AS DATE), CAST(InvoiceDateTS AS DATE)), 0)
            AS INTEGER) AS days_since_last_order
FROM t
WINDOW w AS (PARTITION BY CustomerID ORDER BY InvoiceDateTS NULLS FIRST)
"""

PURCHASE_HISTORY_SQL = _SALES + """
, h AS (
  SELECT *, lag(InvoiceDateTS) OVER (PARTITION BY CustomerID
            ORDER BY InvoiceDateTS NULLS FIRST, InvoiceNo, StockCode, Quantity, UnitPrice) AS last_order
  FROM sales
)
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       InvoiceDateTS, CAST(round(amt, 2) AS DOUBLE) AS TotalAmount,
       CAST(dense_rank() OVER (PARTITION BY CustomerID ORDER BY InvoiceDateTS NULLS FIRST) AS INTEGER)
         AS order_number,
       last_order,
       CAST(coalesce(date_diff('day', CAST(last_order AS DATE), CAST(InvoiceDateTS AS DATE)), 0) AS INTEGER)
         AS days_since_last_order,
       arg_min(StockCode, (InvoiceDateTS IS NOT NULL, InvoiceDateTS, InvoiceNo, StockCode))
         OVER (PARTITION BY CustomerID) AS first_product,
       arg_max(StockCode, (InvoiceDateTS IS NOT NULL, InvoiceDateTS, InvoiceNo, StockCode))
         OVER (PARTITION BY CustomerID) AS last_product
FROM h
"""

FIRST_LAST_PRODUCTS_SQL = _SALES + """
SELECT CustomerID,
       arg_min(StockCode, (InvoiceDateTS IS NOT NULL, InvoiceDateTS, InvoiceNo, StockCode)) AS first_product,
       arg_max(StockCode, (InvoiceDateTS IS NOT NULL, InvoiceDateTS, InvoiceNo, StockCode)) AS last_product
FROM sales GROUP BY CustomerID
"""

CUSTOMER_MONTHLY_SPEND_SQL = _SALES + """
SELECT CustomerID, CAST(date_trunc('month', InvoiceDateTS) AS DATE) AS month,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS num_orders,
       CAST(round(sum(round(amt, 2)), 2) AS DOUBLE) AS total_spent
FROM sales GROUP BY 1, 2
"""

CUSTOMER_RFM_SQL = _SALES + """
SELECT CustomerID, min(InvoiceDateTS) AS first_purchase, max(InvoiceDateTS) AS last_purchase,
       CAST(date_diff('day', CAST(max(InvoiceDateTS) AS DATE),
                      CAST((SELECT max(InvoiceDateTS) FROM sales) AS DATE)) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS frequency,
       CAST(round(sum(round(amt, 2)), 2) AS DOUBLE) AS monetary
FROM sales GROUP BY CustomerID
"""

CANCELLATION_SUMMARY_SQL = f"""
WITH typed AS ({TYPED_LINES_SQL})
SELECT CustomerID, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS cancelled_invoices,
       CAST(sum(Quantity) AS BIGINT) AS cancelled_quantity,
       CAST(round(sum(Quantity * (CASE WHEN isnan(UnitPrice) THEN NULL
                                       ELSE TRY_CAST(UnitPrice AS DECIMAL(20,4)) END)), 2) AS DOUBLE)
         AS cancelled_amount
FROM typed WHERE CustomerID IS NOT NULL AND starts_with(InvoiceNo, 'C')
GROUP BY CustomerID
"""

STOCK_CODE_SALES_SQL = _SALES + """
SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS num_invoices,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS num_customers,
       CAST(round(sum(amt), 2) AS DOUBLE) AS revenue
FROM sales GROUP BY StockCode
"""

COUNTRY_SALES_SQL = _SALES + """
SELECT Country, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS num_invoices,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS num_customers,
       CAST(round(sum(amt), 2) AS DOUBLE) AS revenue
FROM sales GROUP BY Country
"""

INVOICE_SIZES_SQL = _SALES + """
, inv AS (SELECT InvoiceNo, CustomerID, round(sum(amt), 2) AS a FROM sales GROUP BY InvoiceNo, CustomerID)
SELECT InvoiceNo, CustomerID, CAST(a AS DOUBLE) AS order_amount,
       CASE WHEN a IS NULL THEN 'Unknown' WHEN a < 50 THEN 'Small' WHEN a <= 200 THEN 'Medium'
            ELSE 'Large' END AS order_size
FROM inv
"""

ORDER_SIZE_MIX_SQL = f"""
WITH sized AS ({INVOICE_SIZES_SQL})
SELECT CustomerID,
       CAST(count(*) FILTER (WHERE order_size = 'Small') AS BIGINT) AS small_orders,
       CAST(count(*) FILTER (WHERE order_size = 'Medium') AS BIGINT) AS medium_orders,
       CAST(count(*) FILTER (WHERE order_size = 'Large') AS BIGINT) AS large_orders,
       CAST(count(*) FILTER (WHERE order_size = 'Unknown') AS BIGINT) AS unknown_orders
FROM sized GROUP BY CustomerID
"""

LOYALTY_TIERS_SQL = _SALES + """
, spend AS (SELECT CustomerID, round(sum(amt), 2) AS s FROM sales GROUP BY CustomerID)
SELECT CustomerID, CAST(s AS DOUBLE) AS total_spent, 'Gold' AS loyalty_tier, 2000.0::DOUBLE AS threshold
FROM spend WHERE s > 2000
"""

COHORT_RETENTION_SQL = _SALES + """
, active AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDateTS) AS DATE) AS month
             FROM sales WHERE InvoiceDateTS IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY CustomerID) AS cohort_month FROM active),
g AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
             CAST(count(*) AS BIGINT) AS active_customers
      FROM c GROUP BY 1, 2)
SELECT cohort_month, months_since, active_customers,
       max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
       active_customers / max(CASE WHEN months_since = 0 THEN active_customers END)
         OVER (PARTITION BY cohort_month) AS retention
FROM g
"""

COUNTRY_MONTHLY_SALES_SQL = _SALES + """
SELECT Country, CAST(date_trunc('month', InvoiceDateTS) AS DATE) AS month,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS num_invoices,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS num_customers,
       CAST(round(sum(amt), 2) AS DOUBLE) AS revenue
FROM sales GROUP BY 1, 2
"""

DUPLICATE_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       CAST(count(*) AS BIGINT) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
"""
