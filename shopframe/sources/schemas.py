"""Declared schemas of the store tables.

Reading with a declared schema keeps column types stable whatever a file's
writer inferred, and lets Spark skip schema inference on large folders.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Product listings scraped from web shops; prices are raw text.
LISTINGS = _schema(
    ("listing_id", LongType()),
    ("title", StringType()),
    ("brand", StringType()),
    ("category", StringType()),
    ("initial_price", StringType()),
    ("final_price", StringType()),
    ("currency", StringType()),
    ("rating", DoubleType()),
    ("ratings_count", LongType()),
    ("seller", StringType()),
    ("source", StringType()),
    ("scraped_at", TimestampType()),
)

# Flat sales export, one row per product within an order; dates are text.
SALES_RECORDS = _schema(
    ("row_id", LongType()),
    ("order_id", StringType()),
    ("order_date", StringType()),
    ("ship_date", StringType()),
    ("ship_mode", StringType()),
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("segment", StringType()),
    ("country", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("postal_code", StringType()),
    ("region", StringType()),
    ("product_id", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("product_name", StringType()),
    ("sales", DecimalType(14, 4)),
    ("quantity", IntegerType()),
    ("discount", DecimalType(4, 2)),
    ("profit", DecimalType(14, 4)),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("join_date", DateType()),
    ("is_active", BooleanType()),
)

SHOP_PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("unit_price", DecimalType(10, 2)),
    ("stock_qty", IntegerType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("status", StringType()),
    ("total_amount", DecimalType(12, 2)),
)

SHOP_ORDER_ITEMS = _schema(
    ("item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", DecimalType(10, 2)),
    ("discount_pct", DecimalType(5, 2)),
)

_REQUEST = (("request_id", LongType()), ("batch_id", LongType()))

# Proposed changes: request and batch ids, then the target table's columns.
NEW_CUSTOMERS = StructType(list(_schema(*_REQUEST).fields) + list(SHOP_CUSTOMERS.fields))
NEW_ORDERS = StructType(list(_schema(*_REQUEST).fields) + list(SHOP_ORDERS.fields))
NEW_ORDER_ITEMS = StructType(list(_schema(*_REQUEST).fields) + list(SHOP_ORDER_ITEMS.fields))

SCHEMAS: dict[str, StructType] = {
    "listings": LISTINGS,
    "sales_records": SALES_RECORDS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_items": SHOP_ORDER_ITEMS,
    "new_customers": NEW_CUSTOMERS,
    "new_orders": NEW_ORDERS,
    "new_order_items": NEW_ORDER_ITEMS,
}

# The store's tables in their customary order.
STORE_TABLES = tuple(SCHEMAS)
