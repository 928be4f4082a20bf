"""Splitting the flat sales export into related tables: customers, products, orders and order lines.

The export repeats an order's, a product's and a customer's values on every
line, and the lines don't always agree. Each column takes its latest value:
that of the highest line number on which it isn't missing. The latest value
is an aggregate that merges, so lines of a large account are combined where
they are read, before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.sources.catalog import typed_sales
from shopframe.sources.tables import read_table
from shopframe.workspace import new_run_dir

#: Tables with one row per key, and their other columns.
ENTITIES = {
    "customers": ("customer_id", ["customer_name", "segment"]),
    "products": ("product_id", ["product_name", "category", "sub_category"]),
    "orders": (
        "order_id",
        ["customer_id", "order_date", "ship_date", "ship_mode", "country", "city", "state", "postal_code", "region"],
    ),
}
LINES = ["order_id", "product_id", "sales", "quantity", "discount", "profit"]
COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "ship_date", "ship_mode", "country", "city", "state", "postal_code",
    "region", "customer_name", "segment", "product_name", "category", "sub_category", "sales", "quantity", "discount", "profit",
]


def latest_value(column: str, order: str) -> Column:
    """The value of ``column`` at the highest ``order`` among the rows that have one."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col(order))).alias(column)


def split_sales(sales: DataFrame) -> dict[str, DataFrame]:
    """The four tables behind typed sales lines; lines that share ``row_id`` are copies and count once."""
    tables = {
        name: sales.groupBy(key).agg(*(latest_value(column, "row_id") for column in columns))
        for name, (key, columns) in ENTITIES.items()
    }
    return tables | {"items": sales.select("row_id", *LINES).dropDuplicates(["row_id"])}


def write_order_schema(sales: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the tables behind typed sales lines below ``folder`` and return them as stored."""
    stored = {}
    for name, table in split_sales(sales).items():
        table.write.parquet(f"{folder}/{name}")
        stored[name] = sales.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}")
    return stored


def sales_to_order_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The related tables of the sales export, as one: ``table_name``, ``row_key`` and the columns of all, NULL where a table lacks them."""
    tables = write_order_schema(typed_sales(read_table(spark, data_dir, "sales_records")), new_run_dir(spark, "sales_to_order_schema"))
    keys = {name: key for name, (key, _) in ENTITIES.items()} | {"items": "row_id"}
    named = [
        table.withColumns({"table_name": F.lit(name), "row_key": F.col(keys[name]).cast("string")}) for name, table in tables.items()
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    return every.select("table_name", "row_key", *COLUMNS)


def _sql(name: str, key: str, columns: list[str], source: str) -> str:
    """One table's rows in plain SQL, with NULL for the columns of the others."""
    shown = ", ".join(c if c in (key, *columns) else f"NULL AS {c}" for c in COLUMNS)
    return f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS row_key, {shown} FROM {source}"


def _latest_sql(key: str, columns: list[str]) -> str:
    values = ", ".join(f"arg_max({c}, row_id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in columns)
    return f"(SELECT {key}, {values} FROM typed GROUP BY {key})"


SALES_TO_ORDER_SCHEMA_SQL = (
    "WITH typed AS (SELECT * REPLACE ("
    + ", ".join(
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END AS {c}"
        for c in ("order_date", "ship_date")
    )
    + ") FROM sales_records) "
    + " UNION ALL ".join(_sql(name, key, columns, _latest_sql(key, columns)) for name, (key, columns) in ENTITIES.items())
    + " UNION ALL "
    + _sql("items", "row_id", LINES, "(SELECT DISTINCT ON (row_id) * FROM typed)")
)
