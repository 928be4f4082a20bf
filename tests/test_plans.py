"""Plan-level properties: no Python evaluation anywhere, pushed filters and
pruned columns at the scan, and results independent of the partition count."""

from __future__ import annotations

import pytest

from shopframe.plans import constraints, listings, orders, sales
from tests.conftest import normalise, spark_rows

JOBS = {
    "top_products_by_sales": sales.top_products_by_sales,
    "monthly_sales": sales.monthly_sales,
    "sales_validation_summary": sales.sales_validation_summary,
    "customer_orders_full": orders.customer_orders_full,
    "order_item_details": orders.order_item_details,
    "expensive_categories": orders.expensive_categories,
    "clean_listings": listings.clean_listings,
    "describe_numeric": listings.describe_numeric,
    "price_outliers": listings.price_outliers,
    "rating_histogram": listings.rating_histogram,
    "foreign_key_violations": constraints.foreign_key_violations,
    "primary_key_audit": constraints.primary_key_audit,
}


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(sales.category_sales(spark, sf001))
    assert "ReadSchema: struct<category:string,sales:decimal(14,4)>" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(orders.orders_active_in_period(spark, sf001))
    assert "GreaterThanOrEqual(order_date,2024-08-10)" in plan and "LessThanOrEqual(order_date,2024-08-25)" in plan
    plan = _plan(sales.sales_above(spark, sf001))
    assert "GreaterThan(sales,1000" in plan


@pytest.mark.parametrize("name", sorted(JOBS))
def test_results_do_not_depend_on_partitions(spark, odd, name):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(normalise(spark_rows(JOBS[name](spark, odd))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_hot_customer_is_split_in_the_outer_join(spark):
    """A customer holding a third of the orders: the rewritten left join lets
    adaptive execution split the hot key; a plain left join keeping the
    customers cannot."""
    from pyspark.sql import functions as F

    from shopframe.operators.joins import outer_join

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        customers = spark.range(300).select(F.col("id").alias("k"), F.concat(F.lit("c"), F.col("id")).alias("name"))
        hot = F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 300)
        orders_ = spark.range(30000).select(hot.alias("k"), F.col("id").alias("order_id"))
        rewritten = outer_join(customers, orders_, "k", ["k", "name", "order_id"], True, False)
        plain = customers.join(orders_, "k", "left").select("k", "name", "order_id")
        got, want = rewritten.collect(), plain.collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))
        assert "skew=true" in rewritten._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" not in plain._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
