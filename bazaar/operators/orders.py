"""Nested order documents: flattening, product summary and customer × product tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.retail import PRICE_TYPE


def explode_products(orders: DataFrame) -> DataFrame:
    """One row per product element; empty or NULL arrays give none, a NULL element a NULL struct.

    The order total moves to ``total_amount_per_order_id`` and repeats on each
    line, so it must not be summed per line.
    """
    return orders.select(
        "order_id", "Customer_name", "order_date",
        F.explode("products").alias("product"),
        F.col("total_amount").alias("total_amount_per_order_id"),
    )


def flatten_products(exploded: DataFrame) -> DataFrame:
    """Lift the product fields to columns: product_id, name, quantity (long), price (double)."""
    p = F.col("product")
    return exploded.select(
        "order_id", "Customer_name", "order_date",
        p.getField("product_id").alias("product_id"),
        p.getField("name").alias("name"),
        p.getField("quantity").try_cast("bigint").alias("quantity"),
        p.getField("price").try_cast("double").alias("price"),
        "total_amount_per_order_id",
    )


def order_lines(orders: DataFrame) -> DataFrame:
    """Flat order lines straight from the documents."""
    return flatten_products(explode_products(orders))


def empty_orders(orders: DataFrame) -> DataFrame:
    """Documents that flattening drops: ``null_products`` or ``no_products``."""
    reason = (
        F.when(F.col("products").isNull(), F.lit("null_products"))
        .when(F.size("products") == 0, F.lit("no_products"))
    )
    return (
        orders.select("order_id", "Customer_name", "order_date", "total_amount", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def product_summary(lines: DataFrame) -> DataFrame:
    """Quantity, distinct orders and revenue per (product_id, name, price).

    Lines are first rolled up per order, so the distinct count needs no
    row expansion. Revenue is total quantity × price in exact decimal, to cents.
    """
    keys = ["product_id", "name", "price"]
    per_order = lines.groupBy(*keys, "order_id").agg(F.sum("quantity").alias("_q"))
    summary = per_order.groupBy(*keys).agg(
        F.sum("_q").alias("total_quantity"),
        F.count("order_id").alias("num_orders"),
    )
    unit = F.when(F.isnan("price"), F.lit(None)).otherwise(F.col("price").try_cast(PRICE_TYPE))
    revenue = F.round(F.col("total_quantity").cast("decimal(20,0)") * unit, 2).cast("double")
    return summary.select(*keys, "total_quantity", "num_orders", revenue.alias("total_revenue"))


def customer_product_quantities(lines: DataFrame) -> DataFrame:
    """Quantity per (Customer_name, product_id) in long form; 0 when all quantities are NULL."""
    return lines.groupBy("Customer_name", "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))


def quantity_pivot(lines: DataFrame, values: list | None = None, row_key: str = "Customer_name",
                   column: str = "product_id", total: str = "Total") -> DataFrame:
    """Customer × product quantity table, gaps as 0, plus a ``Total`` column.

    Column names must stay distinct from each other (ignoring case), from the
    row key and from the total column, or lookups by name would be ambiguous.
    Without ``values`` Spark finds the columns itself, up to
    ``spark.sql.pivotMaxValues`` of them.
    """
    table = lines.groupBy(row_key).pivot(column, values).agg(F.sum("quantity"))
    names = table.columns[1:]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError("pivot values collide when case is ignored")
    if total.lower() in lowered or row_key.lower() in lowered:
        raise ValueError(f"a pivot value equals the column name {total!r} or {row_key!r}")
    quoted = [F.col("`" + n.replace("`", "``") + "`") for n in names]
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for c, n in zip(quoted, names)]
    table = table.select(row_key, *filled)
    row_total = F.aggregate(F.array(*quoted), F.lit(0).cast("bigint"), lambda so_far, c: so_far + c)
    return table.withColumn(total, row_total)


def reconciled_totals(docs: DataFrame) -> DataFrame:
    """Stated total, sum of the lines and their difference for each distinct document.

    A line without a quantity or price adds nothing and is counted as incomplete. Totals are exact decimals
    rounded once, half away from zero; NaN counts as missing.
    """
    exact = F.transform("products", lambda p: p["quantity"].cast("decimal(16,0)") * F.when(~F.isnan(p["price"]), p["price"]).try_cast("decimal(18,4)"))
    complete = F.coalesce(F.filter(exact, lambda x: x.isNotNull()), F.array().cast("array<decimal(35,4)>"))
    total = F.aggregate(complete, F.lit(0).cast("decimal(38,4)"), lambda so_far, x: (so_far + x).cast("decimal(38,4)"))
    stated = F.when(~F.isnan("total_amount"), F.col("total_amount")).try_cast("decimal(38,12)")
    sums = docs.distinct().select(
        "order_id", "Customer_name", F.round(stated, 2).alias("_stated"), F.round(total, 2).alias("_lines"),
        (F.coalesce(F.array_size("products"), F.lit(0)) - F.size(complete)).cast("bigint").alias("incomplete_lines"))
    difference = F.col("_stated") - F.col("_lines")
    status = F.when(difference.isNull(), "no_total").when(difference == 0, "match").otherwise("mismatch")
    return sums.select(
        "order_id", "Customer_name", F.col("_stated").cast("double").alias("stated_total"), F.col("_lines").cast("double").alias("lines_total"),
        difference.cast("double").alias("difference"), "incomplete_lines", status.alias("status"))
