"""The related tables behind the sales export."""

from __future__ import annotations

import os

import pytest

from shopframe.plans import sales_schema
from shopframe.sources.catalog import typed_sales
from shopframe.sources.schemas import SALES_RECORDS
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(sales_schema.sales_to_order_schema(spark, data_dir), duck(data_dir), sales_schema.SALES_TO_ORDER_SCHEMA_SQL)


def test_each_column_takes_its_latest_value(spark, tmp_path):
    lines = [
        dict(row_id=k, order_id="o", customer_id="c", product_id=f"p{k % 2}", order_date=date, city=city, segment=segment)
        for k, date, city, segment in [(1, "1/2/2024", "A", "s"), (2, "2024-01-03", None, None), (3, None, "B ", None), (3, None, "B ", None)]
    ]
    sales = typed_sales(spark.createDataFrame([tuple(r.get(c) for c in SALES_RECORDS.names) for r in lines], SALES_RECORDS))
    tables = sales_schema.write_order_schema(sales, f"{tmp_path}/schema")
    (order,) = tables["orders"].collect()
    assert (str(order.order_date), order.ship_date, order.city, order.customer_id) == ("2024-01-02", None, "B ", "c")
    assert tables["customers"].first().segment == "s"
    assert {name: table.count() for name, table in tables.items()} == {"customers": 1, "products": 2, "orders": 1, "items": 3}


def test_lines_are_combined_before_the_shuffle(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/sales_records.parquet")
    plan = sales_schema.split_sales(sales)["customers"]._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_max_by") > plan.index("Exchange")  # the plan lists the last step first
