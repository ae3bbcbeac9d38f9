"""Cancelled lines traced back to the purchase that they undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.retail import CANCEL_PREFIX


def match_cancellations(typed: DataFrame, cancel_prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Every cancelled line with the customer's latest purchase of the product at or before it.

    At equal times the largest invoice number counts. A purchase needs a customer and a quantity above 0; one may
    serve several cancellations, and quantities need not agree. The three purchase columns are null without a match.

    Purchases and cancellations of a customer and product are first brought down to one row per minute. A window over
    those rows then carries the last purchase forward, so it never grows with the number of lines, and no purchase is
    paired with a cancellation that it does not serve.
    """
    cancelled = F.col("InvoiceNo").startswith(cancel_prefix)
    same = ["CustomerID", "StockCode", "InvoiceDateTS"]
    bought = F.max(F.when(~cancelled & (F.col("Quantity") > 0), F.col("InvoiceNo")))
    moments = typed.where("CustomerID is not null and InvoiceDateTS is not null").groupBy(*same).agg(bought.alias("_bought"), F.max(cancelled).alias("_cancelled"))
    until_now = Window.partitionBy("CustomerID", "StockCode").orderBy("InvoiceDateTS").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    purchase = F.when(F.col("_bought").isNotNull(), F.struct(F.col("_bought").alias("invoice"), F.col("InvoiceDateTS").alias("at")))
    latest = moments.withColumn("_purchase", F.last(purchase, ignorenulls=True).over(until_now)).where("_cancelled").select(*same, "_purchase")
    lines = typed.where(cancelled).join(latest, same, "left")
    return lines.select(
        "InvoiceNo", "StockCode", "CustomerID", "Quantity",
        F.col("InvoiceDateTS").alias("cancelled_at"),
        F.col("_purchase.invoice").alias("purchase_invoice"),
        F.col("_purchase.at").alias("purchased_at"),
        F.datediff("InvoiceDateTS", "_purchase.at").alias("days_to_cancel"),
    )
