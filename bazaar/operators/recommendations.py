"""What customers are likely to buy next: products for each customer, and products bought one after another."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage

#: Length of a customer's tastes as numbers, and how much more a repeated purchase says than none.
TASTES, WEIGHT = 8, 2.0
#: Customers and products that are scored against each other at once.
CUSTOMERS, PRODUCTS = 500, 4096


def purchase_history(sales: DataFrame) -> DataFrame:
    """Each customer's products with the number of order ``times``, the ``last`` of them, and whether any line has no time."""
    time = F.col("InvoiceDateTS")
    history = sales.groupBy("CustomerID", "StockCode").agg(F.count_distinct(time).alias("times"), F.max(time).alias("last"), F.bool_or(time.isNull()).alias("undated"))
    return cut_lineage(history, "purchase-history")


def purchases_in(history: DataFrame) -> DataFrame:
    """``CustomerID``, ``StockCode`` and the number of order ``times``, with ``place``, the product's place among best-sellers."""
    bought = history.where("StockCode is not null").select("CustomerID", "StockCode", F.greatest("times", F.lit(1)).alias("times"))
    popular = Window.orderBy(F.desc("customers"), "StockCode")  # one row per product of the catalogue
    places = bought.groupBy("StockCode").agg(F.count("*").alias("customers")).select("StockCode", F.row_number().over(popular).alias("place"))
    return cut_lineage(bought.join(places, "StockCode"), "purchases")


def purchases_of(sales: DataFrame) -> DataFrame:
    """:func:`purchases_in` the whole history of ``sales``."""
    return purchases_in(purchase_history(sales))


def owned_places(bought: DataFrame) -> DataFrame:
    """One row per customer with the places of all products that they have bought."""
    return bought.groupBy("CustomerID").agg(F.collect_list("place").alias("owned"))


def best_seller_lists(bought: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most widely bought products that each customer has not bought yet."""
    products = bought.agg(F.max("place")).scalar()
    reach = F.least(F.size("owned") + k, products)  # so far down there are k others, if there are so many
    others = F.slice(F.array_except(F.sequence(F.lit(1), reach), "owned"), 1, k)
    return owned_places(bought).select("CustomerID", F.posexplode(others).alias("rank", "place")).withColumn("rank", F.col("rank") + 1)


def _best_of_block(k: int):
    """Scores of a block of customers for a block of products: the ``k`` best that each has not bought, and any as good as the last."""
    def numbers(column: pa.ListScalar, name: str) -> np.ndarray:
        return column.values.field(name).to_numpy(zero_copy_only=False)

    def factors(column: pa.ListScalar) -> np.ndarray:
        return column.values.field("features").flatten().to_numpy().reshape(-1, TASTES)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for customers, products in zip(batch["customers"], batch["products"], strict=True):
                places, owned = numbers(products, "id"), customers.values.field("owned")
                order = np.argsort(places)
                scores = factors(customers) @ factors(products)[order].T
                places = places[order]
                row, place = np.repeat(np.arange(len(owned)), owned.value_lengths()), owned.flatten().to_numpy()
                at = np.minimum(np.searchsorted(places, place), len(places) - 1)
                here = places[at] == place
                scores[row[here], at[here]] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k, None] if k < len(places) else -np.inf
                row, at = np.nonzero((scores >= least) & (scores > -np.inf))
                yield pa.RecordBatch.from_arrays([pa.array(numbers(customers, "CustomerID")[row]), pa.array(places[at]), pa.array(scores[row, at].astype("float64"))], ["CustomerID", "place", "score"])

    return score


def recommended_lists(bought: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """The ``k`` unbought products that suit each customer best, by collaborative filtering (implicit alternating least squares).

    Blocks of customers meet blocks of products, and what a customer has bought is left out while they are scored. So only
    about ``k`` products per customer and block leave a task, however many the customer has bought.
    """
    model = ALS(rank=TASTES, maxIter=10, regParam=0.1, implicitPrefs=True, alpha=WEIGHT, userCol="CustomerID", itemCol="place", ratingCol="times", seed=seed).fit(bought)
    tastes = model.userFactors.withColumnRenamed("id", "CustomerID")
    block = F.pmod(F.xxhash64("CustomerID"), F.lit(math.ceil(tastes.count() / CUSTOMERS)))
    customers = tastes.join(owned_places(bought), "CustomerID").groupBy(block).agg(F.collect_list(F.struct("CustomerID", "features", "owned")).alias("customers"))
    products = model.itemFactors.groupBy(F.floor(F.col("id") / PRODUCTS)).agg(F.collect_list(F.struct("id", "features")).alias("products"))
    scored = customers.select("customers").crossJoin(products.select("products")).mapInArrow(_best_of_block(k), "CustomerID int, place int, score double")
    best = Window.partitionBy("CustomerID").orderBy(F.desc("score"), "place")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def recommend_products(bought: DataFrame, k: int = 10) -> DataFrame:
    """``rank``, ``StockCode`` and ``score`` of the products recommended to each customer."""
    codes = bought.select("place", "StockCode").distinct()
    return recommended_lists(bought, k).join(codes, "place").select("CustomerID", "rank", "StockCode", "score")


def hit_rates(sales: DataFrame, k: int = 10) -> DataFrame:
    """:func:`hit_rates_in` the whole history of ``sales``."""
    return hit_rates_in(purchase_history(sales), k)


def hit_rates_in(history: DataFrame, k: int = 10) -> DataFrame:
    """How often lists learned without each customer's latest order time name a product first bought then, beside best-sellers.

    Counts customers who bought before that time and bought something new at it.
    """
    latest = history.groupBy("CustomerID").agg(F.max("last").alias("_latest"))
    held = F.coalesce(F.col("last") == F.col("_latest"), F.lit(False))
    marked = history.join(latest, "CustomerID").withColumn("_held", held).withColumn("times", F.col("times") - held.cast("int"))
    marked = cut_lineage(marked.withColumn("_before", F.col("undated") | (F.col("times") > 0)), "held-out")
    bought = purchases_in(marked.where("_before"))
    places = bought.select("StockCode", "place").distinct()
    new = marked.where("_held and (StockCode is null or not _before)").select("CustomerID", "StockCode")
    new = cut_lineage(new.join(bought.select("CustomerID").distinct(), "CustomerID", "left_semi").join(places, "StockCode", "left"), "new-products")
    asked = new.select("CustomerID").distinct().count()
    rates = None
    for method, lists in (("recommended", recommended_lists(bought, k)), ("best_sellers", best_seller_lists(bought, k))):
        hits = lists.join(new, ["CustomerID", "place"], "left_semi").agg(F.count_distinct("CustomerID").alias("hits"))
        found = hits.select(F.lit(method).alias("method"), F.lit(asked).cast("long").alias("customers"), "hits", F.try_divide("hits", F.lit(asked)).alias("hit_rate"))
        rates = found if rates is None else rates.unionByName(found)
    return rates


def purchase_sequences(sales: DataFrame, least_share: float = 0.2) -> DataFrame:
    """Products that at least ``least_share`` of the customers buy one after another, at different order times.

    A code that fewer customers bought cannot be part of a result and is left out before the orders are put in a row.
    """
    orders = cut_lineage(sales.where("InvoiceDateTS is not null").select("CustomerID", "InvoiceDateTS", "StockCode").distinct(), "order-codes")
    customers = orders.select("CustomerID").distinct().count()
    least = max(1, math.ceil(round(least_share * customers, 6)))
    frequent = orders.groupBy("StockCode").agg(F.count_distinct("CustomerID").alias("_n")).where(F.col("_n") >= least).where("StockCode is not null")
    per_time = orders.join(frequent, "StockCode", "left_semi").groupBy("CustomerID", "InvoiceDateTS").agg(F.sort_array(F.collect_list("StockCode")).alias("codes"))
    rows = per_time.groupBy("CustomerID").agg(F.sort_array(F.collect_list(F.struct("InvoiceDateTS", "codes"))).getField("codes").alias("sequence"))
    rows = cut_lineage(rows, "order-sequences")
    share = (least - 0.5) / max(rows.count(), least)
    found = PrefixSpan(minSupport=share, maxPatternLength=2**31 - 1, sequenceCol="sequence").findFrequentSequentialPatterns(rows)
    single = found.where((F.size("sequence") > 1) & F.forall("sequence", lambda codes: F.size(codes) == 1))
    return single.select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("customers"), (F.col("freq") / F.lit(customers)).alias("support"))
