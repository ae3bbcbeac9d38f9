"""Invoice size buckets and the loyalty tier.

Segment figures use the exact (unrounded) line amounts summed and then rounded
to cents, unlike the customer summary, which rounds each line first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.retail import MEDIUM_UP_TO, SMALL_BELOW, cents, line_amount, order_size

# The loyalty tier: customers whose spend is strictly above the threshold.
GOLD_THRESHOLD = 2000.0
GOLD_TIER = "Gold"


def invoice_amounts(sales: DataFrame) -> DataFrame:
    """Exact amount per (InvoiceNo, CustomerID), rounded to cents (decimal)."""
    return sales.groupBy("InvoiceNo", "CustomerID").agg(cents(F.sum(line_amount())).alias("order_amount"))


def sized_invoices(sales: DataFrame, small_below: float = SMALL_BELOW,
                   medium_up_to: float = MEDIUM_UP_TO) -> DataFrame:
    """Each invoice's amount and its Small / Medium / Large / Unknown label."""
    amounts = invoice_amounts(sales)
    return amounts.select(
        "InvoiceNo", "CustomerID",
        F.col("order_amount").cast("double").alias("order_amount"),
        order_size(F.col("order_amount"), small_below, medium_up_to).alias("order_size"),
    )


def order_size_mix(sales: DataFrame) -> DataFrame:
    """Number of Small, Medium, Large and Unknown invoices per customer."""
    sized = sized_invoices(sales)

    def n(label: str):
        return F.sum(F.when(F.col("order_size") == label, 1).otherwise(0)).cast("bigint")

    return sized.groupBy("CustomerID").agg(
        n("Small").alias("small_orders"), n("Medium").alias("medium_orders"),
        n("Large").alias("large_orders"), n("Unknown").alias("unknown_orders"))


def loyal_customers(sales: DataFrame, threshold: float = GOLD_THRESHOLD, tier: str = GOLD_TIER) -> DataFrame:
    """Customers whose exact spend, rounded to cents, is strictly above ``threshold``.

    The tier is a constant attached after the aggregate, so no join is needed.
    """
    spend = sales.groupBy("CustomerID").agg(cents(F.sum(line_amount())).alias("_spent"))
    return (
        spend.where(F.col("_spent") > F.lit(threshold))
        .select("CustomerID", F.col("_spent").cast("double").alias("total_spent"),
                F.lit(tier).alias("loyalty_tier"), F.lit(float(threshold)).alias("threshold"))
    )


def invoice_value_quantiles(sales: DataFrame, probabilities=(0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of non-null invoice amounts; rank error about 1/accuracy."""
    amounts = invoice_amounts(sales).where(F.col("order_amount").isNotNull())
    q = F.percentile_approx(F.col("order_amount").cast("double"), list(probabilities), accuracy)
    names = [f"p{round(p * 100)}" for p in probabilities]
    return amounts.agg(q.alias("_q")).select(
        *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(names)])
