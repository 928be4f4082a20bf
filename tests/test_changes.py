"""Batch inserts and stock changes against a plain sequential re-computation."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from shopframe.plans import changes
from tests.conftest import assert_same, duck, normalise, spark_rows


def _rows(data_dir, table):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(data_dir, table + '.parquet')}')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def sequential_orders(data_dir):
    """Batches one at a time, in order, exactly as the rules read."""
    customers = {r["customer_id"] for r in _rows(data_dir, "shop_customers")}
    products = {r["product_id"] for r in _rows(data_dir, "shop_products")}
    orders = {r["order_id"] for r in _rows(data_dir, "shop_orders")}
    items = {r["item_id"] for r in _rows(data_dir, "shop_order_items")}
    new_orders, new_items = _rows(data_dir, "new_orders"), _rows(data_dir, "new_order_items")
    out = {}
    for b in sorted({r["batch_id"] for r in new_orders + new_items}):
        bo = [r for r in new_orders if r["batch_id"] == b]
        bi = [r for r in new_items if r["batch_id"] == b]
        ids = [r["order_id"] for r in bo]
        iids = [r["item_id"] for r in bi]
        bad = 0
        for r in bo:
            k = r["order_id"]
            if k is None or k in orders or ids.count(k) > 1 or (
                r["customer_id"] is not None and r["customer_id"] not in customers
            ):
                bad += 1
        for r in bi:
            k = r["item_id"]
            if k is None or k in items or iids.count(k) > 1 or (
                r["order_id"] is not None and r["order_id"] not in orders and r["order_id"] not in ids
            ) or (r["product_id"] is not None and r["product_id"] not in products):
                bad += 1
        ok = bad == 0
        if ok:
            orders |= set(ids)
            items |= set(iids)
        out[b] = (b, ok, len(bo) if ok else 0, len(bi) if ok else 0, bad)
    return out


def sequential_customers(data_dir):
    stored = _rows(data_dir, "shop_customers")
    ids = {r["customer_id"] for r in stored}
    emails = {r["email"] for r in stored if r["email"] is not None}
    proposed = _rows(data_dir, "new_customers")
    added = []
    for b in sorted({r["batch_id"] for r in proposed}):
        rows = [r for r in proposed if r["batch_id"] == b]
        bid = [r["customer_id"] for r in rows]
        bem = [r["email"] for r in rows]
        ok = all(
            r["customer_id"] is not None and r["customer_id"] not in ids and bid.count(r["customer_id"]) == 1
            and r["email"] is not None and r["email"] not in emails and bem.count(r["email"]) == 1
            for r in rows
        )
        if ok:
            ids |= set(bid)
            emails |= set(bem)
            added += rows
    return stored, added


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
def test_order_batches_match_sequential_rules(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["batch_id"]: tuple(r) for r in changes.order_batch_apply(spark, data_dir).collect()}
    assert got == sequential_orders(data_dir)


def test_next_tables_follow_the_outcomes(spark, odd):
    state = tempfile.mkdtemp(prefix="orders-")
    result = changes.run_order_batches(spark, odd, state + "/run")
    outcomes = result.outcomes(spark)
    accepted = outcomes.where("accepted")
    n_orders = result.orders(spark).count()
    stored = changes.read_table(spark, odd, "shop_orders").count()
    assert n_orders == stored + (accepted.groupBy().sum("orders_added").first()[0] or 0)
    products = result.products(spark)
    assert products.count() == changes.read_table(spark, odd, "shop_products").count()
    items = result.items(spark)
    stored_items = changes.read_table(spark, odd, "shop_order_items").count()
    assert items.count() == stored_items + (accepted.groupBy().sum("items_added").first()[0] or 0)
    # Stock falls by exactly the accepted lines' quantities.
    before = changes.read_table(spark, odd, "shop_products").groupBy().sum("stock_qty").first()[0]
    after = products.groupBy().sum("stock_qty").first()[0]
    added = items.join(changes.read_table(spark, odd, "shop_order_items"), "item_id", "left_anti")
    sold = added.join(products.where("stock_qty IS NOT NULL").select("product_id"), "product_id", "left_semi")
    assert before - after == (sold.groupBy().sum("quantity").first()[0] or 0)


def test_stop_and_restart_equals_one_run(spark, odd):
    base = tempfile.mkdtemp(prefix="resume-")
    whole = changes.run_order_batches(spark, odd, base + "/whole").outcomes(spark)

    class Stop(Exception):
        pass

    def stop_after_first(n):
        if n == 0:
            raise Stop()

    with pytest.raises(Stop):
        changes.run_order_batches(spark, odd, base + "/broken", on_round=stop_after_first)
    resumed = changes.run_order_batches(spark, odd, base + "/broken")
    again = changes.run_order_batches(spark, odd, base + "/broken")
    assert normalise(spark_rows(resumed.outcomes(spark))) == normalise(spark_rows(whole))
    assert again.outcomes_path == resumed.outcomes_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_batches_match_sequential_rules(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    stored, added = sequential_customers(data_dir)
    cols = ["customer_id", "first_name", "last_name", "email", "city", "state", "join_date", "is_active"]
    want = normalise([tuple(r[c] for c in cols) for r in stored + added])
    got = normalise(spark_rows(changes.customer_checked_insert(spark, data_dir)))
    assert got == want


def test_stock_update_matches_sql(spark, odd):
    assert_same(changes.stock_update(spark, odd), duck(odd), changes.STOCK_UPDATE_SQL)


def test_two_lines_of_one_product_lower_stock_by_their_sum(spark):
    products = spark.createDataFrame(
        [(206, "phone", "Electronics", "b", 1299.0, 10), (208, "case", "Electronics", "b", 299.0, None)],
        "product_id long, product_name string, category string, brand string, unit_price double, stock_qty int",
    ).withColumn("unit_price", __import__("pyspark.sql.functions", fromlist=["col"]).col("unit_price").cast("decimal(10,2)"))
    lines = spark.createDataFrame([(206, 1), (206, 2), (208, 1), (999, 5)], "product_id long, quantity int")
    got = {r["product_id"]: r["stock_qty"] for r in changes.next_products(products, lines).collect()}
    assert got == {206: 7, 208: None}


def _write_tables(spark, folder, tables):
    from shopframe.sources.schemas import SCHEMAS

    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def _chained_tables(seed):
    import datetime as dt
    import random
    from decimal import Decimal

    rnd = random.Random(seed)
    day = dt.date(2024, 12, 30)
    price = Decimal("10.00")
    tables = {
        "shop_customers": [(c, "f", "l", f"{c}@x", "c", "s", day, True) for c in (1, 2)],
        "shop_products": [(p, "n", "k", "b", price, 100) for p in (1, 2)],
        "shop_orders": [(100, 1, day, "Delivered", price)],
        "shop_order_items": [(1000, 100, 1, 1, price, Decimal("0.00"))],
        "new_orders": [],
        "new_order_items": [],
    }
    req = 0
    for batch in range(1, 25):
        for _ in range(rnd.randint(0, 2)):
            req += 1
            tables["new_orders"].append(
                (req, batch, rnd.choice([101, 102, 103, 100, None]), rnd.choice([1, 2, 2, 9, None]), day, "Pending", price)
            )
        for _ in range(rnd.randint(0, 2)):
            req += 1
            tables["new_order_items"].append(
                (req, batch, rnd.choice([1001, 1002, 1003, 1000, None]), rnd.choice([101, 102, 103, 100, 7, None]),
                 rnd.choice([1, 2, 9]), 1, price, Decimal("0.00"))
            )
    return tables


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chained_batches_on_colliding_keys(spark, seed):
    """Few keys, many batches: orders and items collide across batches and lines
    refer to orders proposed by other batches, so outcomes chain."""
    folder = tempfile.mkdtemp(prefix=f"chain-{seed}-")
    _write_tables(spark, folder, _chained_tables(seed))
    got = {r["batch_id"]: tuple(r) for r in changes.order_batch_apply(spark, folder).collect()}
    assert got == sequential_orders(folder)


def test_restarts_in_later_rounds(spark):
    folder = tempfile.mkdtemp(prefix="chain-restart-")
    _write_tables(spark, folder, _chained_tables(2))
    state = folder + "/state"

    class Stop(Exception):
        pass

    def stop_at(k):
        def hook(n):
            if n == k:
                raise Stop()
        return hook

    for k in (1, 2, 3):
        try:
            changes.run_order_batches(spark, folder, state, on_round=stop_at(k))
        except Stop:
            pass
    got = {r["batch_id"]: tuple(r) for r in changes.run_order_batches(spark, folder, state).outcomes(spark).collect()}
    assert got == sequential_orders(folder)


def test_customer_violations_listed_with_batch(spark, odd):
    state = tempfile.mkdtemp(prefix="customers-")
    result = changes.run_customer_inserts(spark, odd, state + "/run")
    bad = result.violations(spark)
    assert "batch_id" in bad.columns and bad.count() > 0
    added = result.customers(spark).count() - changes.read_table(spark, odd, "shop_customers").count()
    # A refused batch adds nothing: no batch holding a violating row contributes a row.
    refused = bad.select("batch_id").distinct()
    proposed = changes.read_table(spark, odd, "new_customers")
    assert added == proposed.join(refused, "batch_id", "left_anti").count()


def test_no_proposals_change_nothing(spark):
    tables = _chained_tables(1)
    tables["new_orders"], tables["new_order_items"] = [], []
    tables["new_customers"] = []
    folder = tempfile.mkdtemp(prefix="nothing-")
    _write_tables(spark, folder, tables)
    assert changes.order_batch_apply(spark, folder).count() == 0
    assert changes.customer_checked_insert(spark, folder).count() == len(tables["shop_customers"])
    assert changes.stock_update(spark, folder).count() == len(tables["shop_products"])


def test_orders_of_a_batch_are_added_whole_or_not_at_all(spark):
    """A garden shop's batch of two orders lowers the stock by every line; a batch in which one of
    two orders names an unknown customer adds neither."""
    import datetime as dt
    from decimal import Decimal

    day, none = dt.date(2024, 12, 29), Decimal("0.00")
    spade, hose = Decimal("18.40"), Decimal("27.95")
    # Made-up customers, products and orders for the test.
    tables = {
        "shop_customers": [(k, "F", f"L{k}", f"{k}@garden.example", "Lund", "SE", day, True) for k in (31, 32)],
        "shop_products": [(4, "Spade", "Tools", "G", spade, 50), (5, "Hose", "Water", "G", hose, 20)],
        "shop_orders": [(70, 32, day, "Shipped", hose)],
        "shop_order_items": [(900, 70, 5, 1, hose, none)],
        "new_orders": [
            (1, 10, 71, 31, day, "Pending", spade),
            (2, 10, 72, 32, day, "Pending", hose),
            (3, 11, 73, 31, day, "Pending", spade),
            (4, 11, 74, 33, day, "Pending", spade),
        ],
        "new_order_items": [
            (5, 10, 901, 71, 4, 3, spade, none),
            (6, 10, 902, 72, 5, 2, hose, none),
            (7, 10, 903, 72, 4, 6, spade, none),
            (8, 11, 904, 73, 5, 8, hose, none),
            (9, 11, 905, 74, 4, 1, spade, none),
        ],
    }
    folder = tempfile.mkdtemp(prefix="transaction-")
    _write_tables(spark, folder, tables)
    result = changes.run_order_batches(spark, folder, folder + "/state")
    outcome = {r["batch_id"]: tuple(r) for r in result.outcomes(spark).collect()}
    assert outcome == {10: (10, True, 2, 3, 0), 11: (11, False, 0, 0, 1)}
    assert sorted(r["order_id"] for r in result.orders(spark).collect()) == [70, 71, 72]
    assert sorted(r["item_id"] for r in result.items(spark).collect()) == [900, 901, 902, 903]
    assert {r["product_id"]: r["stock_qty"] for r in result.products(spark).collect()} == {4: 41, 5: 18}


def sequential_customer_outcomes(data_dir):
    stored = _rows(data_dir, "shop_customers")
    ids = {r["customer_id"] for r in stored}
    emails = {r["email"] for r in stored if r["email"] is not None}
    proposed = _rows(data_dir, "new_customers")
    out = {}
    for b in sorted({r["batch_id"] for r in proposed}):
        rows = [r for r in proposed if r["batch_id"] == b]
        bid = [r["customer_id"] for r in rows]
        bem = [r["email"] for r in rows]
        bad = sum(
            not (
                r["customer_id"] is not None and r["customer_id"] not in ids and bid.count(r["customer_id"]) == 1
                and r["email"] is not None and r["email"] not in emails and bem.count(r["email"]) == 1
            )
            for r in rows
        )
        ok = bad == 0
        if ok:
            ids |= set(bid)
            emails |= set(bem)
        out[b] = (b, ok, len(rows) if ok else 0, bad)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_outcomes_match_sequential_rules(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["batch_id"]: tuple(r) for r in changes.customer_insert_outcomes(spark, data_dir).collect()}
    assert got == sequential_customer_outcomes(data_dir)


def test_next_order_tables_match_sequential_rules(spark, odd):
    outcome = sequential_orders(odd)
    accepted = {b for b, row in outcome.items() if row[1]}
    new_orders = [r for r in _rows(odd, "new_orders") if r["batch_id"] in accepted]
    new_items = [r for r in _rows(odd, "new_order_items") if r["batch_id"] in accepted]
    orders_ids = sorted([r["order_id"] for r in _rows(odd, "shop_orders")] + [r["order_id"] for r in new_orders])
    got_orders = sorted(r["order_id"] for r in changes.order_batch_next_orders(spark, odd).collect())
    assert got_orders == orders_ids
    item_ids = sorted([r["item_id"] for r in _rows(odd, "shop_order_items")] + [r["item_id"] for r in new_items])
    assert sorted(r["item_id"] for r in changes.order_batch_next_items(spark, odd).collect()) == item_ids
    sold = {}
    for r in new_items:
        sold[r["product_id"]] = sold.get(r["product_id"], 0) + (r["quantity"] or 0)
    want = {
        r["product_id"]: (None if r["stock_qty"] is None else r["stock_qty"] - sold.get(r["product_id"], 0))
        for r in _rows(odd, "shop_products")
    }
    got = {r["product_id"]: r["stock_qty"] for r in changes.order_batch_next_products(spark, odd).collect()}
    assert got == want
