"""Questions on the four-table order database (customers, products, orders, items).

Lookups, grouped totals, CASE labels and joins. Text compares byte for byte,
dates are DATE literals so Parquet row groups are skipped by their
statistics, and decimal sums stay exact. Each ``*_SQL`` constant states the
same result in portable SQL for cross-checking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.aggregates import exact_mean, row_count, split_count
from shopframe.operators.joins import outer_join
from shopframe.sources.tables import read_table

# Literals of the order-database questions.
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
CATEGORY = "Electronics"
PRICE_ABOVE = 2000
STATE = "Lonar"
JOIN_YEAR = 2024
ACTIVE_PERIOD = (dt.date(2024, 8, 10), dt.date(2024, 8, 25))
ORDER_DAY = dt.date(2024, 8, 15)
EXPENSIVE_AVERAGE = 2000
# Price tiers: Budget below the first bound, Mid-Range up to the second inclusive.
TIER_BOUNDS = (1000, 3000)

CUSTOMER_ORDER_COLUMNS = ["customer_id", "first_name", "last_name", "order_id", "order_date", "status"]


def customers(spark, data_dir):
    return read_table(spark, data_dir, "shop_customers")


def products(spark, data_dir):
    return read_table(spark, data_dir, "shop_products")


def orders(spark, data_dir):
    return read_table(spark, data_dir, "shop_orders")


def order_items(spark, data_dir):
    return read_table(spark, data_dir, "shop_order_items")


def year_range(year: int) -> tuple[dt.date, dt.date]:
    """First and last day of ``year``: a calendar-year test written as a range.

    ``year(d) = y`` cannot be pushed into a Parquet scan; the range can.
    """
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


# ------------------------------------------------------------ lookups

def customers_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1: every customer, all columns."""
    return customers(spark, data_dir)


CUSTOMERS_SCAN_SQL = "SELECT * FROM shop_customers"


def customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q2: first name, last name and city of every customer."""
    return customers(spark, data_dir).select("first_name", "last_name", "city")


CUSTOMER_NAMES_SQL = "SELECT first_name, last_name, city FROM shop_customers"


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3: distinct product categories, byte for byte, NULL as one value."""
    return products(spark, data_dir).select("category").distinct()


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM shop_products"


def orders_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q7: orders whose status is exactly Delivered."""
    return orders(spark, data_dir).where(F.col("status") == DELIVERED)


ORDERS_DELIVERED_SQL = "SELECT * FROM shop_orders WHERE status = 'Delivered'"


def products_category_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q8: Electronics products priced above 2000."""
    return products(spark, data_dir).where(
        (F.col("category") == CATEGORY) & (F.col("unit_price") > PRICE_ABOVE)
    )


PRODUCTS_CATEGORY_ABOVE_SQL = (
    "SELECT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"
)


def customers_joined_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q9: customers who joined in 2024 and live in the state Lonar."""
    lo, hi = year_range(JOIN_YEAR)
    return customers(spark, data_dir).where(
        F.col("join_date").between(lo, hi) & (F.col("state") == STATE)
    )


CUSTOMERS_JOINED_IN_STATE_SQL = (
    "SELECT * FROM shop_customers WHERE join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' "
    "AND state = 'Lonar'"
)


def orders_active_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q10: orders of 2024-08-10 to 2024-08-25 whose status is known and not Cancelled."""
    lo, hi = ACTIVE_PERIOD
    return orders(spark, data_dir).where(
        F.col("order_date").between(lo, hi) & (F.col("status") != CANCELLED)
    )


ORDERS_ACTIVE_IN_PERIOD_SQL = (
    "SELECT * FROM shop_orders WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' "
    "AND status <> 'Cancelled'"
)


def orders_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q11: orders of one day."""
    return orders(spark, data_dir).where(F.col("order_date") == ORDER_DAY)


ORDERS_ON_DATE_SQL = "SELECT * FROM shop_orders WHERE order_date = DATE '2024-08-15'"


def customers_joined_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q12, year form: customers whose join year is 2024, tested as a pushed-down range."""
    lo, hi = year_range(JOIN_YEAR)
    return customers(spark, data_dir).where(
        (F.col("join_date") >= lo) & (F.col("join_date") < hi + dt.timedelta(days=1))
    )


CUSTOMERS_JOINED_YEAR_SQL = "SELECT * FROM shop_customers WHERE year(join_date) = 2024"


def customers_joined_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q12, range form: customers who joined from 2024-01-01 to 2024-12-31."""
    lo, hi = year_range(JOIN_YEAR)
    return customers(spark, data_dir).where(F.col("join_date").between(lo, hi))


CUSTOMERS_JOINED_RANGE_SQL = (
    "SELECT * FROM shop_customers WHERE join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"
)


# --------------------------------------------------------- aggregates

def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q13: number of orders."""
    return row_count(orders(spark, data_dir), "total_orders")


TOTAL_ORDERS_SQL = "SELECT count(*) AS total_orders FROM shop_orders"


def delivered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q14: exact revenue of Delivered orders; NULL when there is none."""
    return (
        orders(spark, data_dir)
        .where(F.col("status") == DELIVERED)
        .agg(F.sum("total_amount").alias("total_revenue"))
    )


DELIVERED_REVENUE_SQL = (
    "SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue FROM shop_orders "
    "WHERE status = 'Delivered'"
)


def category_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q15: mean product price per category (exact sum over count)."""
    return products(spark, data_dir).groupBy("category").agg(exact_mean("unit_price").alias("average_price"))


CATEGORY_AVERAGE_PRICE_SQL = (
    "SELECT category, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS average_price "
    "FROM shop_products GROUP BY category"
)


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q16: orders and exact revenue per status, by revenue descending."""
    return (
        orders(spark, data_dir)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("status").asc_nulls_first())
    )


STATUS_SUMMARY_SQL = (
    "SELECT status, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue "
    "FROM shop_orders GROUP BY status ORDER BY total_revenue DESC NULLS LAST, status ASC NULLS FIRST"
)


def category_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q17: highest and lowest product price per category."""
    return products(spark, data_dir).groupBy("category").agg(
        F.max("unit_price").alias("highest_price"), F.min("unit_price").alias("lowest_price")
    )


CATEGORY_PRICE_RANGE_SQL = (
    "SELECT category, max(unit_price) AS highest_price, min(unit_price) AS lowest_price "
    "FROM shop_products GROUP BY category"
)


def expensive_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q18: categories whose exact average price is above 2000.

    The test compares the exact decimal sum with 2000 times the count, so no
    rounding of the average can move a category across the line.
    """
    return (
        products(spark, data_dir)
        .groupBy("category")
        .agg(
            F.sum("unit_price").alias("_sum"),
            F.count("unit_price").alias("_n"),
            exact_mean("unit_price").alias("average_price"),
        )
        .where((F.col("_n") > 0) & (F.col("_sum") > F.col("_n") * EXPENSIVE_AVERAGE))
        .select("category", "average_price")
    )


EXPENSIVE_CATEGORIES_SQL = (
    "SELECT category, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS average_price "
    "FROM shop_products GROUP BY category HAVING sum(unit_price) > 2000 * count(unit_price)"
)


def price_tier(price_col: str, bounds: tuple = TIER_BOUNDS) -> Column:
    """Budget below the first bound, Mid-Range up to the second (both ends included), else Premium.

    A NULL price matches neither test and falls through to Premium.
    """
    low, high = bounds
    price = F.col(price_col)
    return (
        F.when(price < low, "Budget").when(price.between(low, high), "Mid-Range").otherwise("Premium")
    ).alias("price_tier")


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q24: Budget / Mid-Range / Premium label per product; a NULL price falls to Premium."""
    return products(spark, data_dir).select("product_id", "product_name", "unit_price", price_tier("unit_price"))


PRICE_TIERS_SQL = (
    "SELECT product_id, product_name, unit_price, CASE WHEN unit_price < 1000 THEN 'Budget' "
    "WHEN unit_price BETWEEN 1000 AND 3000 THEN 'Mid-Range' ELSE 'Premium' END AS price_tier "
    "FROM shop_products"
)


def delivery_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q25: one row of delivered and not-delivered order counts (NULL status on neither side)."""
    return split_count(orders(spark, data_dir), "status", DELIVERED, "delivered_orders", "not_delivered_orders")


DELIVERY_SPLIT_SQL = (
    "SELECT CAST(sum(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered_orders, "
    "CAST(sum(CASE WHEN status <> 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS not_delivered_orders "
    "FROM shop_orders"
)


# -------------------------------------------------------------- joins

def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q19: orders with their customer's names (orders without a customer left out)."""
    return orders(spark, data_dir).join(customers(spark, data_dir), "customer_id", "inner").select(
        "order_id", "order_date", "first_name", "last_name", "total_amount"
    )


ORDERS_WITH_CUSTOMERS_SQL = (
    "SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount "
    "FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id"
)


def _customer_side(spark, data_dir):
    return customers(spark, data_dir).select("customer_id", "first_name", "last_name")


def _order_side(spark, data_dir):
    return orders(spark, data_dir).select("customer_id", "order_id", "order_date", "status")


def customer_orders_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q20: every customer with each of their orders, or NULL order fields."""
    return outer_join(
        _customer_side(spark, data_dir), _order_side(spark, data_dir), "customer_id",
        CUSTOMER_ORDER_COLUMNS, keep_dim=True, keep_fact=False,
    )


CUSTOMER_ORDERS_LEFT_SQL = (
    "SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.status "
    "FROM shop_customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id"
)


def customer_orders_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q22, right side: every order with its customer's names, or NULL names."""
    return outer_join(
        _customer_side(spark, data_dir), _order_side(spark, data_dir), "customer_id",
        CUSTOMER_ORDER_COLUMNS, keep_dim=False, keep_fact=True,
    )


CUSTOMER_ORDERS_RIGHT_SQL = (
    "SELECT o.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.status "
    "FROM shop_customers c RIGHT JOIN shop_orders o ON c.customer_id = o.customer_id"
)


def customer_orders_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q22, full form: matched pairs, customers without orders and orders without customers."""
    return outer_join(
        _customer_side(spark, data_dir), _order_side(spark, data_dir), "customer_id",
        CUSTOMER_ORDER_COLUMNS, keep_dim=True, keep_fact=True,
    )


CUSTOMER_ORDERS_FULL_SQL = (
    "SELECT coalesce(c.customer_id, o.customer_id) AS customer_id, c.first_name, c.last_name, "
    "o.order_id, o.order_date, o.status "
    "FROM shop_customers c FULL JOIN shop_orders o ON c.customer_id = o.customer_id"
)


def customer_orders_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q22, union form: distinct rows of the left and the right join, which are those of the full join."""
    return customer_orders_full(spark, data_dir).distinct()


CUSTOMER_ORDERS_UNION_SQL = f"{CUSTOMER_ORDERS_LEFT_SQL} UNION {CUSTOMER_ORDERS_RIGHT_SQL}"


def order_item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q21: order lines with product name and the line's own price and discount.

    Items keep only orders that exist (a semi-join on order keys) and take the
    product's name by an inner join; the product's own price is never read.
    """
    items = order_items(spark, data_dir)
    order_keys = orders(spark, data_dir).select("order_id")
    names = products(spark, data_dir).select("product_id", "product_name")
    return (
        items.join(order_keys, "order_id", "left_semi")
        .join(names, "product_id", "inner")
        .select("item_id", "order_id", "product_name", "quantity", "unit_price", "discount_pct")
    )


ORDER_ITEM_DETAILS_SQL = (
    "SELECT i.item_id, i.order_id, p.product_name, i.quantity, i.unit_price, i.discount_pct "
    "FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id "
    "JOIN shop_products p ON i.product_id = p.product_id"
)
