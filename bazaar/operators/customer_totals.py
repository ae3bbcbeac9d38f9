"""A stored table of orders and spend per customer that loads of retail lines keep current.

Each load leaves its invoices, one row each, beside the table. A load works out anew only the
customers that it touches, from those invoices and not from lines, so an invoice that is split over
loads counts once. Loading something again replaces what it brought before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.retail import cents
from ..workspace import finished_folders
from .retail import invoice_rollup


class CustomerTotals:
    """The table in ``folder``. Every load adds a folder ``<number>-<load>``, which counts once its table is complete.

    A load that fails leaves the last table as it was and can be repeated. Loads have to come one after another.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def steps(self) -> list[str]:
        """Names of the finished loads' folders, oldest first."""
        return sorted(finished_folders(self.spark, self.folder, "totals"))

    def load(self, name: str, sales: DataFrame) -> None:
        """Take in valid sales under a name, in place of those that came under it before."""
        steps = self.steps()
        here = f"{self.folder}/{int(steps[-1].partition('-')[0]) + 1 if steps else 0:08d}-{name}"
        rollup = invoice_rollup(sales).select("CustomerID", "InvoiceNo", F.col("amount_rounded_lines").alias("spent"), F.col("last_ts").alias("last_purchase"))
        rollup.write.parquet(f"{here}/invoices")
        current = {step.partition("-")[2]: f"{self.folder}/{step}/invoices" for step in steps}
        changed = [f"{here}/invoices", *([current[name]] if name in current else [])]
        read = self.spark.read.schema(rollup.schema)
        touched = read.parquet(*changed).select("CustomerID").distinct()
        invoices = read.parquet(*(current | {name: f"{here}/invoices"}).values())
        totals = (
            invoices.join(touched, "CustomerID", "left_semi")
            .groupBy("CustomerID", "InvoiceNo").agg(F.sum("spent").alias("spent"), F.max("last_purchase").alias("last_purchase"))
            .groupBy("CustomerID").agg(F.count("*").alias("num_orders"), cents(F.sum("spent")).cast("decimal(38,2)").alias("total_spent"), F.max("last_purchase").alias("last_purchase"))
        )
        if steps:
            before = self.spark.read.schema(totals.schema).parquet(f"{self.folder}/{steps[-1]}/totals")
            totals = totals.unionByName(before.join(touched, "CustomerID", "left_anti"))
        totals.write.parquet(f"{here}/totals")

    def table(self) -> DataFrame:
        """``CustomerID``, ``num_orders``, ``total_spent`` and ``last_purchase`` after the last finished load."""
        stored = self.spark.read.parquet(f"{self.folder}/{self.steps()[-1]}/totals")
        return stored.withColumn("total_spent", F.col("total_spent").cast("double"))
