"""Units of each product expected in the coming weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage

#: Weeks ahead, and numbers of past weeks that a forecast may look back.
AHEAD, MEMORIES = 4, (4, 8, 13, 26)


def weekly_quantities(sales: DataFrame) -> DataFrame:
    """Map ``weeks`` from week number (Mondays since 1969-12-29) to units sold, for each stock code with dated sales."""
    week = F.floor((F.unix_date(F.to_date("InvoiceDateTS")) + 3) / 7).cast("int")
    weekly = sales.where("InvoiceDateTS is not null").groupBy("StockCode", week.alias("week")).agg(F.coalesce(F.sum("Quantity"), F.lit(0)).alias("units"))
    return weekly.groupBy("StockCode").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("weeks"))


def units_in(week: Column) -> Column:
    return F.coalesce(F.try_element_at("weeks", week.cast("int")), F.lit(0))


def usual_week(before: int, memory: int) -> Column:
    """Median of the ``memory`` weeks before one, which strays least from them in sum. Weeks with more returned than sold count as 0."""
    units = F.sort_array(F.transform(F.sequence(F.lit(before - memory), F.lit(before - 1)), lambda week: F.greatest(units_in(week), F.lit(0))))
    return (F.element_at(units, (memory + 1) // 2) + F.element_at(units, memory // 2 + 1)) / 2


def error_over(first: int, forecast: Column) -> Column:
    """Summed absolute error of a forecast over the weeks from ``first`` on."""
    return F.sum(sum((F.abs(forecast - units_in(F.lit(first + at))) for at in range(1, AHEAD)), F.abs(forecast - units_in(F.lit(first)))))


def demand_forecast(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecast of each product for the last four weeks, learned without them, and the next four; and its errors.

    How far back to look is learned from the four weeks before the test weeks. The errors over the test weeks stand
    beside those of repeating the week before them.
    """
    codes = cut_lineage(weekly_quantities(sales), "weekly-quantities")
    latest = codes.agg(F.max(F.array_max(F.map_keys("weeks")))).first()[0] or 0
    test = latest - AHEAD + 1
    tried = codes.agg(*[error_over(test - AHEAD, usual_week(test - AHEAD, memory)).alias(str(memory)) for memory in MEMORIES]).first()
    memory = min(MEMORIES, key=lambda weeks: (tried[str(weeks)] or 0, weeks))
    held, coming = usual_week(test, memory), usual_week(latest + 1, memory)
    weeks = [F.struct(F.lit(test + at).alias("week"), held.alias("forecast"), units_in(F.lit(test + at)).alias("actual")) for at in range(AHEAD)]
    weeks += [F.struct(F.lit(latest + at).alias("week"), coming.alias("forecast"), F.lit(None).cast("long").alias("actual")) for at in range(1, AHEAD + 1)]
    rows = codes.select("StockCode", F.inline(F.array(*weeks))).select(
        "StockCode", F.date_from_unix_date(F.col("week") * 7 - 3).alias("week_start"), F.col("forecast").alias("forecast_quantity"), F.col("actual").alias("actual_quantity"))
    errors = codes.agg(
        F.lit(memory).alias("weeks_looked_back"), error_over(test, held).alias("forecast_error"), error_over(test, units_in(F.lit(test - 1)).cast("double")).alias("last_week_error"))
    return rows, errors
