"""Physical plans: JVM-only expressions and pruned scans."""

import os

import pytest

from bazaar.operators import text as text_ops
from bazaar.plans import orders, retail, sensors, text

JOBS = [
    retail.typed_retail_lines, retail.valid_sales, retail.invoice_line_duplicates, retail.line_amounts, retail.customer_spend,
    retail.product_quantities, retail.top_products, retail.customer_summary, retail.days_since_last_order,
    retail.first_last_products, retail.customer_monthly_spend, retail.customer_rfm,
    retail.cancellation_summary, retail.stock_code_sales, retail.country_sales, retail.invoice_sizes,
    retail.order_size_mix, retail.approx_distinct_customers_monthly, retail.approx_invoice_value_quantiles,
    retail.customer_cohort_retention, retail.country_monthly_sales,
    text.line_tokens, text.content_tokens, text.word_counts, text.word_counts_by_source,
    text.word_length_distribution, text.corpus_stats, text.top_words, text.approx_unique_words,
    text.parse_count_records, text.merge_counts,
    orders.explode_products, orders.empty_orders, orders.customer_product_quantities,
    sensors.parse_sensor_readings, sensors.tumbling_stats_backfill, sensors.sliding_stats_backfill,
    sensors.approx_sensor_median, sensors.sensor_activity_sessions, sensors.stuck_sensor_readings,
    sensors.sensor_hourly_profile,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, data_root, job):
    plan = plan_of(job(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_approx_top_words_stays_in_the_jvm(spark, data_root):
    found = text_ops.words(text.corpus(spark, os.path.join(data_root, "sf0.001")))
    for step in (text_ops.sketched_top_words(found), text_ops.counted_candidates(found, ["one"], 5, 64)):
        plan = plan_of(step)
        assert "Python" not in plan and "Pandas" not in plan


def test_history_customer_window_runs_over_distinct_times(spark, data_root):
    from bazaar.operators import retail as ops

    plan = plan_of(ops.purchase_history(retail.sales(spark, os.path.join(data_root, "sf0.001"))))
    assert plan.count("Window") >= 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
