"""Keeping the orders stored by year up to date with newly accepted orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.plans.changes import run_order_batches
from shopframe.sources.layout import YEAR_COLUMN
from shopframe.sources.schemas import SHOP_ORDERS
from shopframe.sources.tables import read_table
from shopframe.sources.year_store import NO_DATE, YearStore
from shopframe.workspace import new_run_dir


def add_orders(layout: YearStore, orders: DataFrame, step: str) -> DataFrame:
    """Add ``orders`` to ``layout``, once for each ``step``, and report every year that holds orders.

    One row per year, NULL for orders without a date: ``orders``, ``orders_added`` by this step, the exact sum of
    their amounts, the last date, and whether the year's files were ``rewritten``.
    """
    after = layout.add(orders, step)
    before = layout.version(after.number - 1)
    rewritten = [year for year, folder in after.years.items() if before.years.get(year) != folder]
    year = F.year("order_date").alias(YEAR_COLUMN)
    stored = layout.read(after).groupBy(year).agg(
        F.count("*").alias("orders"),
        F.sum("total_amount").alias("total_amount"),
        F.max("order_date").alias("last_order_date"),
    )
    earlier = layout.read(before).groupBy(year).agg(F.count("*").alias("before"))
    return stored.join(earlier, stored[YEAR_COLUMN].eqNullSafe(earlier[YEAR_COLUMN]), "left").select(
        stored[YEAR_COLUMN],
        "orders",
        (F.col("orders") - F.coalesce("before", F.lit(0))).alias("orders_added"),
        "total_amount",
        "last_order_date",
        F.coalesce(stored[YEAR_COLUMN].cast("string"), F.lit(NO_DATE)).isin(rewritten).alias("rewritten"),
    )


def orders_layout_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the orders by year, then add those of the proposed order batches that are accepted."""
    folder = new_run_dir(spark, "orders_layout_update")
    layout = YearStore(spark, f"{folder}/by-year", SHOP_ORDERS, "order_date")
    layout.add(read_table(spark, data_dir, "shop_orders"), "first-load")
    accepted = run_order_batches(spark, data_dir, f"{folder}/batches").written["orders_added"]
    return add_orders(layout, spark.read.schema(SHOP_ORDERS).parquet(accepted), "accepted-orders")
