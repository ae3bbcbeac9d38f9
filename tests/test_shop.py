"""Offers, sequences, stored totals, periods, forecasts and documents against plain recounts."""

import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from bazaar.operators import recommendations
from bazaar.operators.customer_totals import CustomerTotals
from bazaar.operators.forecast import demand_forecast, usual_week
from bazaar.operators.retail import type_retail, valid_sales
from bazaar.operators.text import phrases
from bazaar.plans import retail
from bazaar.workspace import fresh_dir


@pytest.fixture(scope="module")
def small(spark, data_root):
    return retail.sales(spark, os.path.join(data_root, "sf0.001")).cache()


def lines(spark, *rows):
    """Made-up invoice lines of invoice, code, quantity, time, price and customer."""
    raw = spark.createDataFrame([(i, c, "made up", q, t, p, k, "UK") for i, c, q, t, p, k in rows],
                                "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, UnitPrice double, CustomerID double, Country string")
    return valid_sales(type_retail(raw))


def test_loads_can_be_repeated_and_replaced(spark):
    totals = CustomerTotals(spark, fresh_dir(spark, "totals"))
    first = lines(spark, ("1", "a", 1, "1/5/2022 9:00", 2.5, 7.0), ("2", "a", 1, None, float("nan"), 8.0))
    second = lines(spark, ("1", "b", 2, "2/1/2022 9:00", 1.005, 7.0), ("3", "b", 1, "2/2/2022 9:00", 1.0, 7.0))
    totals.load("a", first)
    totals.load("b", second)
    both = {(7, 2, 5.51, datetime(2022, 2, 2, 9)), (8, 1, None, None)}
    assert set(map(tuple, totals.table().collect())) == both
    totals.load("a", first)
    assert set(map(tuple, totals.table().collect())) == both
    totals.load("b", second.where("InvoiceNo = '1'"))
    assert set(map(tuple, totals.table().collect())) == {(7, 1, 4.51, datetime(2022, 2, 1, 9)), (8, 1, None, None)}
    totals.load("a", first.where("false"))
    assert [tuple(row) for row in totals.table().collect()] == [(7, 1, 2.01, datetime(2022, 2, 1, 9))]


def test_every_customer_gets_products_of_their_own(spark, small):
    found = recommendations.recommend_products(recommendations.purchases_of(small)).collect()
    bought = defaultdict(set)
    for row in small.select("CustomerID", "StockCode").distinct().collect():
        bought[row.CustomerID].add(row.StockCode)
    lists = defaultdict(list)
    for row in sorted(found, key=lambda row: (row.CustomerID, row["rank"])):
        lists[row.CustomerID].append(row)
    assert set(lists) == set(bought)
    for customer, rows in lists.items():
        assert [row["rank"] for row in rows] == list(range(1, 11)) and len({row.StockCode for row in rows} - bought[customer]) == 10
        assert all(math.isfinite(a.score) and a.score >= b.score for a, b in zip(rows, rows[1:]))
    assert len({tuple(row.StockCode for row in rows) for rows in lists.values()}) > len(lists) / 2
    rates = {row.method: row for row in recommendations.hit_rates(small).collect()}
    assert rates["recommended"].customers == rates["best_sellers"].customers > 0 and rates["recommended"].hits > 0


def test_only_the_best_unbought_products_leave_a_block(spark, small, monkeypatch):
    taste = [1.0] + [0.0] * (recommendations.TASTES - 1)
    customers = [[{"CustomerID": 1, "features": taste, "owned": list(range(1, 91))}, {"CustomerID": 2, "features": taste, "owned": [200]}]]
    products = [[{"id": n, "features": [float(n)] + taste[1:]} for n in range(100, 0, -1)]]
    block = spark.createDataFrame([(customers[0], products[0])], "customers array<struct<CustomerID int, features array<float>, owned array<int>>>, products array<struct<id int, features array<float>>>")
    found = block.mapInArrow(recommendations._best_of_block(3), "CustomerID int, place int, score double").collect()
    assert sorted(map(tuple, found)) == [(c, n, float(n)) for c in (1, 2) for n in (98, 99, 100)]
    bought = recommendations.purchases_of(small)
    whole = recommendations.recommended_lists(bought).select("CustomerID", "rank", "place").collect()
    monkeypatch.setattr(recommendations, "CUSTOMERS", 3)
    monkeypatch.setattr(recommendations, "PRODUCTS", 7)
    assert sorted(recommendations.recommended_lists(bought).select("CustomerID", "rank", "place").collect()) == sorted(whole)


def test_hits_are_products_first_bought_at_the_latest_time(spark):
    """Customer 1 buys something new last, 2 only what they had, 3 has no earlier order, 4 had the product on a line without a time."""
    early, late = datetime(2022, 1, 1), datetime(2022, 2, 1)
    rows = [(1, "a", early), (1, "b", late), (1, "a", late), (2, "b", early), (2, "b", late), (2, "a", None), (3, "a", late), (4, "a", None), (4, "a", late), (4, "b", early)]
    rates = recommendations.hit_rates(spark.createDataFrame(rows, "CustomerID int, StockCode string, InvoiceDateTS timestamp")).collect()
    assert sorted(map(tuple, rates)) == [("best_sellers", 1, 1, 1.0), ("recommended", 1, 1, 1.0)]


def test_sequences_equal_a_plain_search(small):
    share = 0.4
    orders = defaultdict(lambda: defaultdict(set))
    for row in small.where("InvoiceDateTS is not null").select("CustomerID", "InvoiceDateTS", "StockCode").distinct().collect():
        orders[row.CustomerID][row.InvoiceDateTS].add(row.StockCode)
    baskets = [[codes for _, codes in sorted(times.items())] for times in orders.values()]

    def support(sequence):
        count = 0
        for times in baskets:
            left = iter(times)
            count += all(any(code in codes for codes in left) for code in sequence)
        return count

    least, wanted = share * len(baskets), {}
    frequent = [(code,) for code in {code for times in baskets for codes in times for code in codes} if support((code,)) >= least]
    longer = frequent
    while longer:
        longer = [(*sequence, *code) for sequence in longer for code in frequent if support((*sequence, *code)) >= least]
        wanted |= {sequence: support(sequence) for sequence in longer}
    found = recommendations.purchase_sequences(small, share).collect()
    assert wanted and {tuple(row.sequence): row.customers for row in found} == wanted
    assert all(row.support == pytest.approx(row.customers / len(baskets)) for row in found)


def test_forecast_beats_repeating_the_last_week(small):
    forecast, errors = demand_forecast(small)
    rows = forecast.collect()
    weeks = sorted({row.week_start for row in rows})
    assert len(weeks) == 8 and all(week.weekday() == 0 for week in weeks)
    assert len(rows) == 8 * small.where("InvoiceDateTS is not null").select("StockCode").distinct().count()
    assert all(row.forecast_quantity >= 0 and (row.actual_quantity is None) == (row.week_start > weeks[3]) for row in rows)
    found = errors.first()
    assert found.forecast_error == sum(abs(row.forecast_quantity - row.actual_quantity) for row in rows if row.actual_quantity is not None) < found.last_week_error


def test_weeks_of_returns_do_not_cancel_steady_sales(spark):
    weeks = {week: -5 if week < 13 else 2 for week in range(26)}
    assert [spark.createDataFrame([(weeks,)], "weeks map<int,long>").select(usual_week(26, memory)).first()[0] for memory in (4, 13, 26)] == [2, 2, 1]


def test_phrases_equal_a_plain_count(spark):
    # Made-up lines.
    texts = ["New York is big", "new york, New\tYork!", "the york new", "old york-new york", "a big  new york 7", "big old, old big", "", None] * 3 + ["rare pair"]
    stop, pairs = {"the", "a", "an", "is", "are"}, Counter()
    for text in texts:
        tokens = list(re.finditer("[a-z0-9]+", (text or "").lower()))
        for a, b in zip(tokens, tokens[1:]):
            if re.search("[ \t]", text[a.end() : b.start()]) and not {a[0], b[0]} & stop:
                pairs[a[0], b[0]] += 1
    total, firsts, seconds = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    wanted = []
    for (a, b), n in pairs.items():
        f, s = firsts[a], seconds[b]
        cells = [(n, f * s), (f - n, f * (total - s)), (s - n, (total - f) * s), (total - f - s + n, (total - f) * (total - s))]
        if n * total > f * s:
            wanted.append((-round(2 * sum(o * math.log(o * total / e) for o, e in cells if o), 4), a, b, n))
    found = phrases(spark.createDataFrame([(x,) for x in texts], "value string"), k=5).orderBy("rank").collect()
    assert [(row.first_word, row.second_word, row["count"]) for row in found] == [row[1:] for row in sorted(wanted)[:5]]
    assert [row.score for row in found] == pytest.approx([-row[0] for row in sorted(wanted)[:5]], abs=1e-3)
