"""Whether orders add up and whether they can be delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.sources.tables import read_table


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's entered total against the sum of its lines, discounts taken off.

    ``agrees`` is NULL where a line lacks its quantity or price, or where either total is missing.
    """
    items = read_table(spark, data_dir, "shop_order_items").where("order_id IS NOT NULL")
    # In ten-thousandths, as whole numbers: two decimals of the price times two of the discount.
    cents = (F.col("unit_price") * 100).cast("decimal(12,0)")
    rest = ((100 - F.coalesce("discount_pct", F.lit(0))) * 100).cast("decimal(8,0)")
    parts = F.sum(F.col("quantity").cast("decimal(10,0)") * cents * rest).cast("decimal(38,0)")
    sums = items.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("quantity").isNull() | F.col("unit_price").isNull()).alias("unpriced_lines"),
        (parts * F.lit("0.000001").cast("decimal(6,6)")).cast("decimal(34,6)").alias("lines_total"),
    )
    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "total_amount")
    unpriced = F.coalesce("unpriced_lines", F.lit(0))
    return orders.join(sums, "order_id", "left").select(
        "order_id",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        unpriced.alias("unpriced_lines"),
        "lines_total",
        "total_amount",
        (F.col("total_amount") - F.col("lines_total")).cast("decimal(34,6)").alias("difference"),
        F.when(unpriced == 0, F.round("lines_total", 2) == F.col("total_amount")).alias("agrees"),
    )


ORDER_TOTAL_CHECK_SQL = """
WITH sums AS (
    SELECT order_id, count(*) AS lines, count(*) FILTER (quantity IS NULL OR unit_price IS NULL) AS unpriced_lines,
           (sum(quantity::DECIMAL(10,0) * (unit_price * 100)::DECIMAL(12,0) * ((100 - coalesce(discount_pct, 0)) * 100)::DECIMAL(8,0))
            ::DECIMAL(32,0) * 0.000001::DECIMAL(6,6))::DECIMAL(34,6) AS lines_total
    FROM shop_order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.order_id, coalesce(lines, 0) AS lines, coalesce(unpriced_lines, 0) AS unpriced_lines, lines_total, total_amount,
       total_amount - lines_total AS difference,
       CASE WHEN coalesce(unpriced_lines, 0) = 0 THEN round(lines_total, 2) = total_amount END AS agrees
FROM shop_orders o LEFT JOIN sums s ON s.order_id = o.order_id
"""
