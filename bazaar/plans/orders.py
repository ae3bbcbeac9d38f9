"""Nested order jobs over the ``order_docs`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import orders as ops
from ..sources.orders import ORDER_SCHEMA, read_orders_json, read_orders_parquet, write_orders_json
from ..sources.tables import ORDER_DOCS
from ..workspace import fresh_dir
from ._io import csv_output, parquet_output


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order documents read with their declared nested schema."""
    return read_orders_parquet(spark, f"{data_dir.rstrip('/')}/{ORDER_DOCS}.parquet", ORDER_SCHEMA)


def order_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order documents written as JSON lines and read back unchanged."""
    path = fresh_dir(spark, "orders-json")
    write_orders_json(documents(spark, data_dir), path, mode="overwrite")
    return read_orders_json(spark, path)


def order_total_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's stated total against its lines; those that don't add up are also written to a table of their own."""
    checked = parquet_output(ops.reconciled_totals(documents(spark, data_dir)), "order_totals")
    parquet_output(checked.where("status != 'match'"), "order_total_mismatches")
    return checked


def explode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product element, kept as a struct."""
    return ops.explode_products(documents(spark, data_dir))


def flatten_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat order lines written as a Parquet table and read back."""
    return parquet_output(ops.order_lines(documents(spark, data_dir)), "order_lines")


def empty_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without products, with the reason."""
    return ops.empty_orders(documents(spark, data_dir))


def order_product_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product summary ordered by product id, written as headed CSV and read back."""
    summary = ops.product_summary(ops.order_lines(documents(spark, data_dir))).orderBy("product_id")
    return csv_output(summary, "product_summary")


def customer_product_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per customer name and product, in long form."""
    return ops.customer_product_quantities(ops.order_lines(documents(spark, data_dir)))


def order_quantity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer × product quantity table with a Total column."""
    return ops.quantity_pivot(ops.order_lines(documents(spark, data_dir)))


def order_quantity_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer × product quantity table written as headed CSV and read back."""
    return csv_output(order_quantity_pivot(spark, data_dir), "quantity_pivot")


# --- DuckDB statements of the same results --------------------------------------------

_LINES = """
WITH lines AS (
  SELECT order_id, Customer_name, order_date, p.product_id AS product_id, p.name AS name,
         p.quantity AS quantity, p.price AS price, total_amount AS total_amount_per_order_id
  FROM (SELECT *, unnest(products) AS p FROM order_docs)
)
"""

FLAT_ORDER_LINES_SQL = _LINES + "SELECT * FROM lines"

EMPTY_ORDERS_SQL = """
SELECT order_id, Customer_name, order_date, total_amount,
       CASE WHEN products IS NULL THEN 'null_products' ELSE 'no_products' END AS reason
FROM order_docs WHERE products IS NULL OR len(products) = 0
"""

PRODUCT_SUMMARY_SQL = _LINES + """
SELECT product_id, name, price, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT order_id) AS BIGINT) AS num_orders,
       CAST(round(CAST(sum(quantity) AS DECIMAL(20,0))
                  * (CASE WHEN isnan(price) THEN NULL ELSE TRY_CAST(price AS DECIMAL(20,4)) END), 2)
            AS DOUBLE) AS total_revenue
FROM lines GROUP BY product_id, name, price
"""

CUSTOMER_PRODUCT_QUANTITIES_SQL = _LINES + """
SELECT Customer_name, product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM lines GROUP BY Customer_name, product_id
"""
