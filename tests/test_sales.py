"""Sales analysis jobs against the same questions stated in SQL (DuckDB)."""

from __future__ import annotations

import pytest

from shopframe.plans import sales
from tests.conftest import assert_same, duck, normalise, spark_rows

CASES = [
    ("sales_in_region", sales.sales_in_region, sales.SALES_IN_REGION_SQL, False),
    ("sales_in_category", sales.sales_in_category, sales.SALES_IN_CATEGORY_SQL, False),
    ("sales_above", sales.sales_above, sales.SALES_ABOVE_SQL, False),
    ("sales_at_loss", sales.sales_at_loss, sales.SALES_AT_LOSS_SQL, False),
    ("sales_in_period", sales.sales_in_period, sales.SALES_IN_PERIOD_SQL, False),
    ("total_records", sales.total_records, sales.TOTAL_RECORDS_SQL, False),
    ("category_sales", sales.category_sales, sales.CATEGORY_SALES_SQL, False),
    ("region_average_sales", sales.region_average_sales, sales.REGION_AVERAGE_SALES_SQL, False),
    ("segment_line_count", sales.segment_line_count, sales.SEGMENT_LINE_COUNT_SQL, False),
    ("category_quantity", sales.category_quantity, sales.CATEGORY_QUANTITY_SQL, False),
    ("monthly_sales", sales.monthly_sales, sales.MONTHLY_SALES_SQL, True),
    ("repeated_order_ids", sales.repeated_order_ids, sales.REPEATED_ORDER_IDS_SQL, False),
    ("sales_null_checks", sales.sales_null_checks, sales.SALES_NULL_CHECKS_SQL, False),
    ("sales_validation_summary", sales.sales_validation_summary, sales.SALES_VALIDATION_SUMMARY_SQL, False),
    ("top_products_by_sales", sales.top_products_by_sales, sales.TOP_PRODUCTS_BY_SALES_SQL, True),
    ("top_customers_by_sales", sales.top_customers_by_sales, sales.TOP_CUSTOMERS_BY_SALES_SQL, True),
    ("top_cities_by_profit", sales.top_cities_by_profit, sales.TOP_CITIES_BY_PROFIT_SQL, True),
    ("top_products_by_profit", sales.top_products_by_profit, sales.TOP_PRODUCTS_BY_PROFIT_SQL, True),
    ("top_categories_by_sales", sales.top_categories_by_sales, sales.TOP_CATEGORIES_BY_SALES_SQL, True),
    ("monthly_sales_trend", sales.monthly_sales_trend, sales.MONTHLY_SALES_TREND_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, job, sql, ordered, folder, sf01, odd):
    data_dir = sf01 if folder == "sf0.01" else odd
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered)


def test_preview_rows_come_from_the_table(spark, odd):
    got = normalise(spark_rows(sales.sales_preview(spark, odd)))
    assert len(got) == 10
    con = duck(odd)
    for row in got:
        n = con.execute(
            "SELECT count(*) FROM sales_records WHERE row_id = ?", [row[0]]
        ).fetchall()[0][0]
        assert n >= got.count(row)


def test_dates_need_month_day_year(spark):
    from pyspark.sql import functions as F

    from shopframe.functions.parsing import us_date

    df = spark.createDataFrame(
        [("3/7/2019",), ("02/30/2023",), ("12/31/2023",), ("00/00/0000",), ("2023-01-05",), (None,), (" 3/7/2019",)],
        "s string",
    )
    got = [r[0] for r in df.select(us_date(F.col("s"))).collect()]
    assert [str(d) if d else None for d in got] == ["2019-03-07", None, "2023-12-31", None, None, None, None]


def test_top_k_is_planned_without_a_full_sort(spark, sf001):
    plan = sales.top_products_by_sales(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
