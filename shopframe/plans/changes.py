"""Changes to the order database: checked customer inserts, order batches with
their lines and stock, and stock updates.

Stored tables are never changed in place. Each job writes the *next*
version of the tables it changes and then makes it the store's current one
(see ``shopframe.sources.store``), where the next job starts. A failed or
refused run leaves the current version as it was. Tables that only grow
(customers, orders, items) get a next version made of the current files plus
a folder of accepted rows, so nothing stored is copied; products, whose stock
changes, are written whole. Batches are judged all or nothing, in ascending
batch_id, against the stored rows plus earlier accepted batches (see
``shopframe.operators.batches``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.batches import broken_rows, resolve_batches
from shopframe.sources.schemas import SHOP_CUSTOMERS, SHOP_ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS
from shopframe.sources.store import Store
from shopframe.sources.tables import read_table
from shopframe.workspace import new_run_dir

OUTCOME_COLUMNS = ["batch_id", "accepted", "orders_added", "items_added", "violations"]


def _keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def stored_hits(proposed: DataFrame, column: str, stored: DataFrame, stored_column: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``proposed.column`` already present in ``stored``.

    Written as an inner join of the proposed keys with the stored keys, so when
    the proposal is small adaptive execution broadcasts it and streams the
    stored table without shuffling it.
    """
    stored_column = stored_column or column
    stored_keys = stored.select(F.col(stored_column).alias(column)).where(F.col(column).isNotNull())
    return _keys(proposed, column).join(stored_keys, column, "inner").distinct().withColumn(f"_in_{column}", F.lit(True))


def repeats_in_batch(proposed: DataFrame, column: str) -> DataFrame:
    """``proposed`` with ``_rep_<column>`` true where its non-NULL value occurs on another row of the same batch.

    Repeats are counted by an aggregation, so one value on most of a batch's rows reaches no single task.
    """
    counts = proposed.where(F.col(column).isNotNull()).groupBy("batch_id", column).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = counts.where("_rows > 1").select("batch_id", column, F.lit(True).alias(f"_rep_{column}"))
    return proposed.join(repeated, ["batch_id", column], "left").withColumn(
        f"_rep_{column}", F.coalesce(F.col(f"_rep_{column}"), F.lit(False))
    )


def _ref(prefix: str) -> F.Column:
    return F.concat(F.lit(prefix), F.col("request_id").cast("string")).alias("row_ref")


def _claims(proposed: DataFrame, prefix: str, kind: str, column: str) -> DataFrame:
    return proposed.where(F.col(column).isNotNull()).select(
        "batch_id", _ref(prefix), F.lit(kind).alias("kind"), F.col(column).cast("string").alias("key")
    )


# ------------------------------------------------------------ order batches

@dataclass
class OrderBatchResult:
    """What an order-batch run wrote, and the tables as it left them."""

    store: Store
    written: dict

    @property
    def outcomes_path(self) -> str:
        return self.written["outcomes"]

    def _table(self, name: str) -> DataFrame:
        return self.store.read(name, self.store.version(self.written["version"]))

    def outcomes(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.outcomes_path)

    def orders(self, spark: SparkSession) -> DataFrame:
        return self._table("shop_orders")

    def items(self, spark: SparkSession) -> DataFrame:
        return self._table("shop_order_items")

    def products(self, spark: SparkSession) -> DataFrame:
        return self._table("shop_products")


def order_batch_rules(customers, products, orders, items, new_orders, new_items):
    """Proposed rows, their static verdicts, the keys they add and the keys they need."""
    # One lookup of the stored order keys serves both proposed orders and lines.
    stored_orders = stored_hits(
        new_orders.select("order_id").unionByName(new_items.select("order_id")), "order_id", orders
    )
    o = (
        repeats_in_batch(new_orders, "order_id")
        .join(stored_orders, "order_id", "left")
        .join(stored_hits(new_orders, "customer_id", customers), "customer_id", "left")
    )
    o_rows = o.select(
        "batch_id",
        _ref("o"),
        (
            F.col("order_id").isNull()
            | F.col("_in_order_id").isNotNull()
            | F.col("_rep_order_id")
            | (F.col("customer_id").isNotNull() & F.col("_in_customer_id").isNull())
        ).alias("broken"),
    )
    own_orders = (
        new_orders.where(F.col("order_id").isNotNull())
        .select("batch_id", "order_id")
        .distinct()
        .withColumn("_own", F.lit(True))
    )
    i = (
        repeats_in_batch(new_items, "item_id")
        .join(stored_hits(new_items, "item_id", items), "item_id", "left")
        .join(stored_hits(new_items, "product_id", products), "product_id", "left")
        .join(stored_orders, "order_id", "left")
        .join(own_orders, ["batch_id", "order_id"], "left")
    )
    i_rows = i.select(
        "batch_id",
        _ref("i"),
        (
            F.col("item_id").isNull()
            | F.col("_in_item_id").isNotNull()
            | F.col("_rep_item_id")
            | (F.col("product_id").isNotNull() & F.col("_in_product_id").isNull())
        ).alias("broken"),
    )
    needs = i.where(
        F.col("order_id").isNotNull() & F.col("_in_order_id").isNull() & F.col("_own").isNull()
    ).select("batch_id", _ref("i"), F.lit("order").alias("kind"), F.col("order_id").cast("string").alias("key"))
    claims = _claims(new_orders, "o", "order", "order_id").unionByName(_claims(new_items, "i", "item", "item_id"))
    return o_rows.unionByName(i_rows), claims, needs


def next_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products with stock lowered by the summed quantity of ``lines`` (NULL quantity as 0).

    Quantities are summed per product before the join (one row per product),
    lines for unknown products are ignored, a NULL stock stays NULL and stock
    may go below zero.
    """
    sold = lines.groupBy("product_id").agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("_sold"))
    return (
        products.join(sold, "product_id", "left")
        .withColumn("stock_qty", (F.col("stock_qty") - F.coalesce(F.col("_sold"), F.lit(0))).cast("int"))
        .select(*[f.name for f in SHOP_PRODUCTS.fields])
    )


def run_order_batches(spark: SparkSession, data_dir: str, state_dir: str, on_round=None) -> OrderBatchResult:
    """Apply the proposed order batches of ``data_dir`` to its tables, keeping the next tables and all state in ``state_dir``.

    Re-running with the same ``state_dir`` after a stop continues from the
    recorded rounds; once a run has completed, re-running returns its result
    without applying anything again.
    """
    return apply_order_batches(Store(spark, state_dir, start=data_dir), data_dir, on_round=on_round)


def apply_order_batches(store: Store, proposals: str, step: str = "order-batches", on_round=None) -> OrderBatchResult:
    """Apply the order batches proposed in the folder ``proposals`` to the store's current tables, once for each ``step``.

    The next orders, items and products become current together, when all of them are written.
    """
    spark, version = store.spark, store.current()
    if step in version.steps:
        return OrderBatchResult(store, version.steps[step])
    state_dir = store.state_dir(version, step)
    customers, products, orders, items = (
        store.read(name, version) for name in ("shop_customers", "shop_products", "shop_orders", "shop_order_items")
    )
    new_orders = read_table(spark, proposals, "new_orders")
    new_items = read_table(spark, proposals, "new_order_items")

    rows, claims, needs = order_batch_rules(customers, products, orders, items, new_orders, new_items)
    outcome, staged = resolve_batches(spark, rows, claims, needs, state_dir, on_round=on_round)
    bad = broken_rows(staged, outcome)

    accepted = outcome.where("accepted").select("batch_id")
    added_orders = new_orders.join(accepted, "batch_id", "left_semi")
    added_items = new_items.join(accepted, "batch_id", "left_semi")
    # Rows per batch by kind and rows breaking a rule, in one aggregation over the staged rows.
    ref = F.col("row_ref")
    per_batch = (
        staged.rows.join(bad.withColumn("_bad", F.lit(1)), "row_ref", "left")
        .groupBy("batch_id")
        .agg(
            F.count_if(ref.startswith("o")).alias("_orders"),
            F.count_if(ref.startswith("i")).alias("_items"),
            F.count("_bad").alias("_violations"),
        )
    )
    taken = F.col("accepted")
    outcomes = outcome.join(per_batch, "batch_id", "left").select(
        "batch_id",
        "accepted",
        F.when(taken, F.col("_orders")).otherwise(F.lit(0)).cast("bigint").alias("orders_added"),
        F.when(taken, F.col("_items")).otherwise(F.lit(0)).cast("bigint").alias("items_added"),
        F.coalesce(F.col("_violations"), F.lit(0)).cast("bigint").alias("violations"),
    )

    attempt = f"{state_dir}/result-{uuid.uuid4().hex[:12]}"
    written = {name: f"{attempt}/{name}" for name in ("outcomes", "orders_added", "items_added", "products")}
    outcomes.write.parquet(written["outcomes"])
    added_orders.select(*SHOP_ORDERS.fieldNames()).write.parquet(written["orders_added"])
    added_items.select(*SHOP_ORDER_ITEMS.fieldNames()).write.parquet(written["items_added"])
    next_products(products, added_items).write.parquet(written["products"])
    tables = {
        "shop_orders": store.added(version, "shop_orders", written["orders_added"]),
        "shop_order_items": store.added(version, "shop_order_items", written["items_added"]),
        "shop_products": [written["products"]],
    }
    return OrderBatchResult(store, store.publish(version, tables, step, **written).steps[step])


def order_batch_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the proposed order batches all or nothing; one outcome row per batch."""
    result = run_order_batches(spark, data_dir, new_run_dir(spark, "order_batch_apply"))
    return result.outcomes(spark).select(*OUTCOME_COLUMNS)


def order_batches_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-batch job in its restartable form, run to completion in a fresh state folder.

    ``run_order_batches`` with a kept ``state_dir`` is what a scheduler calls
    again after a stop; this entry point starts one run from scratch.
    """
    result = run_order_batches(spark, data_dir, new_run_dir(spark, "order_batches_resume"))
    return result.outcomes(spark).select(*OUTCOME_COLUMNS)


# ------------------------------------------------------------- customers

@dataclass
class CustomerInsertResult:
    """What a customer-insert run wrote: the accepted and the violating rows and the outcomes; and the customers it left."""

    store: Store
    written: dict

    def outcomes(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.written["outcomes"])

    def customers(self, spark: SparkSession) -> DataFrame:
        return self.store.read("shop_customers", self.store.version(self.written["version"]))

    def violations(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.written["violations"])


def customer_batch_rules(customers: DataFrame, new_customers: DataFrame):
    """Proposed customers, their static verdicts and the keys (id, e-mail) they add."""
    n = (
        repeats_in_batch(repeats_in_batch(new_customers, "customer_id"), "email")
        .join(stored_hits(new_customers, "customer_id", customers), "customer_id", "left")
        .join(stored_hits(new_customers, "email", customers), "email", "left")
    )
    rows = n.select(
        "batch_id",
        _ref("c"),
        (
            F.col("customer_id").isNull()
            | F.col("_in_customer_id").isNotNull()
            | F.col("_rep_customer_id")
            | F.col("email").isNull()
            | F.col("_in_email").isNotNull()
            | F.col("_rep_email")
        ).alias("broken"),
    )
    claims = _claims(new_customers, "c", "customer", "customer_id").unionByName(
        _claims(new_customers, "c", "email", "email")
    )
    needs = claims.limit(0)
    return rows, claims, needs


def run_customer_inserts(spark: SparkSession, data_dir: str, state_dir: str) -> CustomerInsertResult:
    """Insert the customers proposed in ``data_dir`` into its table, keeping the next table and all state in ``state_dir``."""
    return insert_customers(Store(spark, state_dir, start=data_dir), data_dir)


def insert_customers(store: Store, proposals: str, step: str = "customer-inserts") -> CustomerInsertResult:
    """Insert the customer batches proposed in the folder ``proposals`` that break no key or e-mail rule, once for each ``step``."""
    spark, version = store.spark, store.current()
    if step in version.steps:
        return CustomerInsertResult(store, version.steps[step])
    state_dir = store.state_dir(version, step)
    proposed = read_table(spark, proposals, "new_customers")
    rows, claims, needs = customer_batch_rules(store.read("shop_customers", version), proposed)
    outcome, staged = resolve_batches(spark, rows, claims, needs, state_dir)
    bad = broken_rows(staged, outcome)
    accepted = outcome.where("accepted").select("batch_id")
    attempt = f"{state_dir}/result-{uuid.uuid4().hex[:12]}"
    written = {name: f"{attempt}/{name}" for name in ("customers_added", "violations", "outcomes")}
    added = proposed.join(accepted, "batch_id", "left_semi").select(*SHOP_CUSTOMERS.fieldNames())
    added.write.parquet(written["customers_added"])
    proposed.withColumn("row_ref", _ref("c")).join(bad, "row_ref", "left_semi").drop("row_ref").write.parquet(
        written["violations"]
    )
    flagged = staged.rows.join(bad.withColumn("_bad", F.lit(1)), "row_ref", "left")
    per_batch = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("_bad").alias("violations")
    )
    (
        outcome.join(per_batch, "batch_id", "left")
        .select(
            "batch_id",
            "accepted",
            F.when(F.col("accepted"), F.col("_rows")).otherwise(F.lit(0)).cast("bigint").alias("customers_added"),
            F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        )
        .write.parquet(written["outcomes"])
    )
    tables = {"shop_customers": store.added(version, "shop_customers", written["customers_added"])}
    return CustomerInsertResult(store, store.publish(version, tables, step, **written).steps[step])


def customer_checked_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next customers table: stored rows plus every accepted proposed batch."""
    result = run_customer_inserts(spark, data_dir, new_run_dir(spark, "customer_checked_insert"))
    return result.customers(spark)


def customer_insert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per proposed customer batch: accepted, customers added and rows breaking a rule."""
    result = run_customer_inserts(spark, data_dir, new_run_dir(spark, "customer_insert_outcomes"))
    return result.outcomes(spark)


def order_batch_next_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table after the proposed order batches: stored orders plus accepted ones."""
    return run_order_batches(spark, data_dir, new_run_dir(spark, "order_batch_next_orders")).orders(spark)


def order_batch_next_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-items table after the proposed order batches: stored lines plus accepted ones."""
    return run_order_batches(spark, data_dir, new_run_dir(spark, "order_batch_next_items")).items(spark)


def order_batch_next_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products table after the proposed order batches: stock lowered by accepted lines."""
    return run_order_batches(spark, data_dir, new_run_dir(spark, "order_batch_next_products")).products(spark)


def order_batch_next_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, order lines and products after the proposed order batches, in one table from one run.

    ``table_name`` says whose row it is and ``row_key`` is its key there; columns a table lacks are NULL.
    """
    after = run_order_batches(spark, data_dir, new_run_dir(spark, "order_batch_next_tables"))
    columns = [
        "order_id", "customer_id", "order_date", "status", "total_amount", "product_id", "quantity",
        "unit_price", "discount_pct", "product_name", "category", "brand", "stock_qty",
    ]

    def named(name: str, table: DataFrame, key: str) -> DataFrame:
        own = [c for c in columns if c in table.columns]
        return table.select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), *own)

    return (
        named("orders", after.orders(spark), "order_id")
        .unionByName(named("items", after.items(spark), "item_id"), allowMissingColumns=True)
        .unionByName(named("products", after.products(spark), "product_id"), allowMissingColumns=True)
        .select("table_name", "row_key", *columns)
    )


# ------------------------------------------------------------------ stock

def stock_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with stock lowered by every proposed order line, whatever its batch's fate."""
    return next_products(read_table(spark, data_dir, "shop_products"), read_table(spark, data_dir, "new_order_items"))


STOCK_UPDATE_SQL = (
    "SELECT p.product_id, p.product_name, p.category, p.brand, p.unit_price, "
    "CAST(p.stock_qty - coalesce(s.sold, 0) AS INTEGER) AS stock_qty FROM shop_products p "
    "LEFT JOIN (SELECT product_id, sum(coalesce(quantity, 0)) AS sold FROM new_order_items GROUP BY product_id) s "
    "ON p.product_id = s.product_id"
)
