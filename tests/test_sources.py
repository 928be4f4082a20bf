"""Readers and writers: CSV round trip, typed import, date layout, inventory."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shopframe.sources import catalog, layout
from shopframe.sources.schemas import SHOP_ORDERS
from shopframe.sources.tables import read_table
from tests.conftest import assert_same, duck, normalise, spark_rows


def test_sales_import_matches_sql(spark, odd):
    df = catalog.sales_import(spark, odd)
    assert df.schema["order_date"].dataType.simpleString() == "date"
    assert_same(df, duck(odd), catalog.SALES_IMPORT_SQL)


def test_table_inventory_matches_sql(spark, odd):
    assert_same(catalog.table_inventory(spark, odd), duck(odd), catalog.TABLE_INVENTORY_SQL)


def test_orders_date_layout_matches_sql_and_prunes(spark, odd):
    df = layout.orders_date_layout(spark, odd)
    assert_same(df, duck(odd), layout.ORDERS_DATE_LAYOUT_SQL)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan and "order_year#" in plan
    assert "GreaterThanOrEqual(order_date,2024-08-10)" in plan


def test_layout_keeps_every_row(spark, odd):
    folder = tempfile.mkdtemp(prefix="layout-") + "/orders"
    orders = read_table(spark, odd, "shop_orders")
    layout.write_by_year(orders, "order_date", folder)
    back = spark.read.parquet(folder).drop(layout.YEAR_COLUMN).select(*[f.name for f in SHOP_ORDERS.fields])
    assert normalise(spark_rows(back)) == normalise(spark_rows(orders))
    assert back.where(F.col("order_date").isNull()).count() == orders.where(F.col("order_date").isNull()).count()


def test_one_busy_day_is_spread_over_several_files(spark):
    folder = tempfile.mkdtemp(prefix="busy-") + "/orders"
    # Made-up orders: a third of them on one day.
    rows = [(i, i % 7, dt.date(2024, 8, 15) if i % 3 == 0 else dt.date(2023, 1, 1) + dt.timedelta(days=i % 300),
             "Pending", None) for i in range(3000)]
    df = spark.createDataFrame(rows, SHOP_ORDERS)
    layout.write_by_year(df, "order_date", folder, files=6)
    busy = spark.read.parquet(folder).where(F.col("order_date") == dt.date(2024, 8, 15))
    assert busy.count() == 1000
    assert busy.select(F.input_file_name()).distinct().count() > 1


def test_catalog_inventory_lists_the_order_tables(spark, sf001):
    import uuid

    from shopframe.plans import constraints

    folder = tempfile.mkdtemp(prefix="catalog-")
    db = "orders_" + uuid.uuid4().hex[:8]
    constraints.load_order_schema(spark, sf001, folder, db)
    got = {r["table_name"]: r["row_count"] for r in catalog.catalog_inventory(spark, db).collect()}
    want = {name: read_table(spark, sf001, name).count() for name in constraints.ORDER_TABLES}
    assert got == want
    props = spark.sql(f"SHOW TBLPROPERTIES {db}.shop_products").collect()
    assert any(r["key"] == "constraint.products_price_check" for r in props)
