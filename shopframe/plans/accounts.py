"""Customer accounts: what a run of changes makes of them, and merging those of one person.

Both jobs work on a store of tables (see ``shopframe.sources.store``): they start from its current version and
leave the next one.
"""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.plans.changes import apply_order_batches, insert_customers
from shopframe.sources.store import Store
from shopframe.workspace import new_run_dir


def run_store_changes(store: Store, proposals: str, run: str = "changes") -> DataFrame:
    """Insert the proposed customers, then apply the proposed orders, and report every customer's account.

    Each step starts from the tables that the one before made current, so an order of a customer added a moment
    ago is valid. ``run`` names the run: repeated after a stop it goes on where it stopped, and repeated after
    its end it only reports again. The next run, under another name, starts from the tables this one left.

    One row per customer: whether this run added the customer (``is_new``), the number of orders and of those
    that this run added, the sum of their amounts and the date of the last one.
    """
    customers = insert_customers(store, proposals, f"{run}-customers")
    orders = apply_order_batches(store, proposals, f"{run}-orders")
    spark = store.spark
    left = store.version(orders.written["version"])
    before = store.version(orders.written["version"] - 1)
    new_customers = spark.read.parquet(customers.written["customers_added"]).select("customer_id", F.lit(True).alias("added"))
    added = spark.read.parquet(orders.written["orders_added"])
    placed = store.read("shop_orders", before).withColumn("added", F.lit(False)).unionByName(added.withColumn("added", F.lit(True)))
    per_customer = placed.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if("added").alias("orders_added"),
        F.sum("total_amount").alias("total_amount"),
        F.max("order_date").alias("last_order_date"),
    )
    return (
        store.read("shop_customers", left)
        .select("customer_id")
        .join(new_customers, "customer_id", "left")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("added", F.lit(False)).alias("is_new"),
            F.coalesce("orders", F.lit(0)).alias("orders"),
            F.coalesce("orders_added", F.lit(0)).alias("orders_added"),
            "total_amount",
            "last_order_date",
        )
    )


def store_changes_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's account after the proposed customers and orders, in a new store that starts from ``data_dir``."""
    return run_store_changes(Store(spark, new_run_dir(spark, "store_changes_run"), start=data_dir), data_dir)


def email_key(email: str) -> Column:
    """What equal e-mail addresses share: no spaces around them, A-Z in lower case. NULL for an empty address."""
    key = F.translate(F.trim(email), ascii_uppercase, ascii_lowercase)
    return F.when(key != "", key)


def merge_accounts(store: Store, step: str = "account-merge") -> DataFrame:
    """Merge customers that share an e-mail address into the one with the lowest id, once for each ``step``.

    The store's next customers are those that stay, unchanged; in its next orders, merged customers are replaced
    by the one kept. One row per customer of before: ``customer_id``, ``kept_customer_id`` and the number of
    ``orders`` that the account has now.
    """
    spark, version = store.spark, store.current()
    if step not in version.steps:
        attempt = f"{store.state_dir(version, step)}/result-{uuid.uuid4().hex[:12]}"
        written = {name: f"{attempt}/{name}" for name in ("merged", "customers", "orders")}
        customers = store.read("shop_customers", version)
        keyed = customers.select("customer_id", email_key("email").alias("key")).where("key IS NOT NULL")
        shared = keyed.groupBy("key").agg(F.min("customer_id").alias("kept_customer_id"), F.count("*").alias("accounts"))
        merged = keyed.join(shared.where("accounts > 1"), "key").where("customer_id != kept_customer_id")
        merged.select("customer_id", "kept_customer_id").write.parquet(written["merged"])
        merged = spark.read.parquet(written["merged"])
        customers.join(merged, "customer_id", "left_anti").select(customers.columns).write.parquet(written["customers"])
        orders = store.read("shop_orders", version)
        handed = orders.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id"))
        handed.select(orders.columns).write.parquet(written["orders"])
        tables = {"shop_customers": [written["customers"]], "shop_orders": [written["orders"]]}
        version = store.publish(version, tables, step, **written)
    done = version.steps[step]
    before, after = (store.version(done["version"] - k) for k in (1, 0))
    counts = store.read("shop_orders", after).groupBy("customer_id").agg(F.count("*").alias("orders"))
    return (
        store.read("shop_customers", before)
        .select("customer_id")
        .join(spark.read.parquet(done["merged"]), "customer_id", "left")
        .join(counts, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("kept_customer_id", "customer_id").alias("kept_customer_id"),
            F.coalesce("orders", F.lit(0)).alias("orders"),
        )
    )


def customer_account_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customers of ``data_dir`` that share an e-mail address, in a new store."""
    return merge_accounts(Store(spark, new_run_dir(spark, "customer_account_merge"), start=data_dir))


CUSTOMER_ACCOUNT_MERGE_SQL = """
WITH keyed AS (
    SELECT customer_id, nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS key
    FROM shop_customers
), kept AS (
    SELECT customer_id, CASE WHEN key IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY key) END AS kept_customer_id
    FROM keyed
), counts AS (
    SELECT kept_customer_id, count(*) AS orders FROM shop_orders JOIN kept USING (customer_id) GROUP BY kept_customer_id
)
SELECT k.customer_id, k.kept_customer_id, coalesce(c.orders, 0) AS orders
FROM kept k LEFT JOIN counts c ON c.kept_customer_id = k.customer_id
"""
