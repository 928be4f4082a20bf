"""Audits of the order database's declared rules, on the stored tables and on
proposed customer rows.

The rules are those of the order schema: a primary key on each table, a
unique and not-null e-mail for customers, a positive product price, and
foreign keys from orders to customers and from items to orders and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.constraints import (
    Constraint,
    check_violations as check_rows,
    key_audit,
    null_violations,
    orphans,
    unique_violations as unique_rows,
    violation_counts,
)
from shopframe.sources.tables import read_table
from shopframe.workspace import new_run_dir

ORDER_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")

PRIMARY_KEYS = {
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "shop_orders": "order_id",
    "shop_order_items": "item_id",
}

# Price rule of the products table.
PRICE_CHECK = "unit_price > 0"

ORDER_SCHEMA = (
    Constraint("customers_pk", "shop_customers", "primary_key", "customer_id"),
    Constraint("customers_email_unique", "shop_customers", "unique", "email"),
    Constraint("customers_email_not_null", "shop_customers", "not_null", "email"),
    Constraint("products_pk", "shop_products", "primary_key", "product_id"),
    Constraint("products_price_check", "shop_products", "check", "unit_price", check=PRICE_CHECK),
    Constraint("orders_pk", "shop_orders", "primary_key", "order_id"),
    Constraint("orders_customer_fk", "shop_orders", "foreign_key", "customer_id",
               parent="shop_customers", parent_column="customer_id"),
    Constraint("items_pk", "shop_order_items", "primary_key", "item_id"),
    Constraint("items_order_fk", "shop_order_items", "foreign_key", "order_id",
               parent="shop_orders", parent_column="order_id"),
    Constraint("items_product_fk", "shop_order_items", "foreign_key", "product_id",
               parent="shop_products", parent_column="product_id"),
)

# Foreign keys as reported per child row: name, child table, child id column, reference, parent.
RELATIONSHIPS = (
    ("orders.customer_id", "shop_orders", "order_id", "customer_id", "shop_customers", "customer_id"),
    ("order_items.order_id", "shop_order_items", "item_id", "order_id", "shop_orders", "order_id"),
    ("order_items.product_id", "shop_order_items", "item_id", "product_id", "shop_products", "product_id"),
)


def _tables(spark, data_dir):
    return {name: read_table(spark, data_dir, name) for name in ORDER_TABLES}


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q4: per table, its key with total rows, NULL keys and repeated key values."""
    tables = _tables(spark, data_dir)
    parts = [
        key_audit(tables[t], k).select(
            F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), "total_rows", "null_keys", "repeated_keys"
        )
        for t, k in PRIMARY_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PRIMARY_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE {k} IS NULL) AS null_keys, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) "
    f"AS repeated_keys FROM {t}"
    for t, k in PRIMARY_KEYS.items()
)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q5: proposed customers whose e-mail is already stored or repeats within their batch."""
    proposed = read_table(spark, data_dir, "new_customers")
    stored = read_table(spark, data_dir, "shop_customers")
    return unique_rows(proposed, "email", existing=stored, within=["batch_id"])


UNIQUE_VIOLATIONS_SQL = (
    "SELECT * FROM new_customers n WHERE n.email IS NOT NULL AND ("
    "EXISTS (SELECT 1 FROM shop_customers c WHERE c.email = n.email) OR "
    "EXISTS (SELECT 1 FROM new_customers m WHERE m.batch_id = n.batch_id AND m.email = n.email "
    "AND m.request_id <> n.request_id))"
)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q5, not-null rule: proposed customers without an e-mail."""
    return null_violations(read_table(spark, data_dir, "new_customers"), "email")


NOT_NULL_VIOLATIONS_SQL = "SELECT * FROM new_customers WHERE email IS NULL"


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q6: products whose price is not above zero (a NULL price passes)."""
    return check_rows(read_table(spark, data_dir, "shop_products"), PRICE_CHECK)


CHECK_VIOLATIONS_SQL = "SELECT * FROM shop_products WHERE NOT (unit_price > 0)"


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q23: child rows whose non-NULL reference has no parent, for all three relationships."""
    tables = _tables(spark, data_dir)
    parts = [
        orphans(tables[child], ref, tables[parent], pkey).select(
            F.lit(name).alias("relationship"), F.col(child_id).alias("child_id"), F.col(ref).alias("missing_key")
        )
        for name, child, child_id, ref, parent, pkey in RELATIONSHIPS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS relationship, c.{child_id} AS child_id, c.{ref} AS missing_key FROM {child} c "
    f"WHERE c.{ref} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{ref})"
    for name, child, child_id, ref, parent, pkey in RELATIONSHIPS
)


def _constraint_sql(c: Constraint) -> str:
    t, col = c.table, c.column
    if c.kind == "primary_key":
        body = (
            f"SELECT count(*) FROM {t} WHERE {col} IS NULL OR {col} IN "
            f"(SELECT {col} FROM {t} GROUP BY {col} HAVING count(*) > 1)"
        )
    elif c.kind == "unique":
        body = (
            f"SELECT count(*) FROM {t} WHERE {col} IN "
            f"(SELECT {col} FROM {t} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"
        )
    elif c.kind == "not_null":
        body = f"SELECT count(*) FROM {t} WHERE {col} IS NULL"
    elif c.kind == "check":
        body = f"SELECT count(*) FROM {t} WHERE NOT ({c.check})"
    else:
        body = (
            f"SELECT count(*) FROM {t} x WHERE x.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {c.parent} p WHERE p.{c.parent_column} = x.{col})"
        )
    return f"SELECT '{c.name}' AS constraint_name, '{t}' AS table_name, ({body}) AS violations"


ORDER_SCHEMA_LOAD_SQL = " UNION ALL ".join(_constraint_sql(c) for c in ORDER_SCHEMA)


def load_order_schema(spark: SparkSession, data_dir: str, location: str, database: str) -> dict[str, DataFrame]:
    """Write the four order tables into ``database`` at ``location`` and declare their rules.

    Spark does not enforce keys or checks on file tables, so each table
    carries its declared rules as table properties and they are audited by
    ``violation_counts``. Returns the stored tables by name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name in ORDER_TABLES:
        read_table(spark, data_dir, name).write.option("path", f"{location}/{name}").saveAsTable(
            f"{database}.{name}"
        )
        props = ", ".join(
            f"'constraint.{c.name}' = '{c.describe()}'" for c in ORDER_SCHEMA if c.table == name
        )
        spark.sql(f"ALTER TABLE {database}.{name} SET TBLPROPERTIES ({props})")
    return {name: spark.table(f"{database}.{name}") for name in ORDER_TABLES}


def order_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order tables with their declared rules and count each rule's violations."""
    run = new_run_dir(spark, "order_schema_load")
    database = "order_db_" + run.rsplit("-", 1)[-1]
    tables = load_order_schema(spark, data_dir, run, database)
    return violation_counts(ORDER_SCHEMA, tables)
