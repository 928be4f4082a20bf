"""Order-database questions against the same questions stated in SQL (DuckDB)."""

from __future__ import annotations

import pytest

from shopframe.plans import orders
from tests.conftest import assert_same, duck

CASES = [
    ("customers_scan", False), ("customer_names", False), ("distinct_categories", False),
    ("orders_delivered", False), ("products_category_above", False),
    ("customers_joined_in_state", False), ("orders_active_in_period", False),
    ("orders_on_date", False), ("customers_joined_year", False), ("customers_joined_range", False),
    ("total_orders", False), ("delivered_revenue", False), ("category_average_price", False),
    ("status_summary", True), ("category_price_range", False), ("expensive_categories", False),
    ("price_tiers", False), ("delivery_split", False), ("orders_with_customers", False),
    ("customer_orders_left", False), ("customer_orders_right", False),
    ("customer_orders_full", False), ("customer_orders_union", False),
    ("order_item_details", False),
]


@pytest.mark.parametrize("name,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, ordered, folder, sf01, odd):
    data_dir = sf01 if folder == "sf0.01" else odd
    job = getattr(orders, name)
    sql = getattr(orders, name.upper() + "_SQL")
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered)


def test_year_form_equals_range_form(spark, odd):
    a = orders.customers_joined_year(spark, odd)
    b = orders.customers_joined_range(spark, odd)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_year_form_pushes_both_bounds(spark, sf001):
    plan = orders.customers_joined_year(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(join_date" in plan and "LessThan(join_date" in plan


def test_outer_joins_on_small_rows(spark):
    from shopframe.operators.joins import outer_join

    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, l string")
    right = spark.createDataFrame([(1, "x"), (3, "y"), (None, "z")], "k long, r string")
    cols = ["k", "l", "r"]
    full = outer_join(left, right, "k", cols, True, True)
    assert sorted(full.collect(), key=str) == sorted(
        left.join(right, "k", "full").select(cols).collect(), key=str
    )
    assert full.count() == 5
    union = outer_join(left, right, "k", cols, True, False).unionByName(
        outer_join(left, right, "k", cols, False, True)
    ).distinct()
    assert union.count() == 4


def test_delivery_split_on_empty_table(spark):
    from shopframe.operators.aggregates import split_count

    empty = spark.createDataFrame([], "status string")
    assert tuple(split_count(empty, "status", "Delivered", "a", "b").first()) == (None, None)
    rows = spark.createDataFrame([("Delivered",), ("Pending",), (None,)], "status string")
    assert tuple(split_count(rows, "status", "Delivered", "a", "b").first()) == (1, 1)
    unknown = spark.createDataFrame([(None,), (None,)], "status string")
    assert tuple(split_count(unknown, "status", "Delivered", "a", "b").first()) == (0, 0)


def test_price_tier_bounds(spark):
    from decimal import Decimal

    rows = [(Decimal(v),) if v else (None,) for v in ("999.99", "1000", "3000", "3000.01", None, "0", "-5")]
    df = spark.createDataFrame(rows, "unit_price decimal(10,2)")
    got = [r[0] for r in df.select(orders.price_tier("unit_price")).collect()]
    assert got == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium", "Budget", "Budget"]


def test_january_of_two_years_is_one_month(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from shopframe.operators.aggregates import monthly_totals

    df = spark.createDataFrame(
        [(dt.date(2023, 1, 5), 1.0), (dt.date(2024, 1, 9), 2.0), (None, 4.0)], "d date, sales double"
    )
    got = [tuple(r) for r in monthly_totals(df, F.col("d"), "sales", "total").collect()]
    assert got == [(None, 4.0), (1, 3.0)]
