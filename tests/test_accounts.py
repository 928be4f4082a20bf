"""Runs of changes on one store, with stops, and merged accounts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from shopframe.plans import accounts
from shopframe.sources import store as stores
from shopframe.sources.schemas import SHOP_CUSTOMERS, SHOP_ORDERS
from shopframe.sources.store import Store
from tests.conftest import assert_same, duck, normalise, spark_rows
from tests.test_changes import _chained_tables, _rows, _write_tables, sequential_customers, sequential_orders


def expected_accounts(data_dir, monkeypatch):
    """The accounts, from rules applied batch by batch: first all customers, then all orders."""
    stored, added = sequential_customers(data_dir)
    rows = _rows
    monkeypatch.setattr(
        "tests.test_changes._rows", lambda folder, name: stored + added if name == "shop_customers" else rows(folder, name)
    )
    accepted = {b for b, row in sequential_orders(data_dir).items() if row[1]}
    monkeypatch.undo()
    old, new_orders = defaultdict(list), defaultdict(list)
    for r in rows(data_dir, "shop_orders"):
        old[r["customer_id"]].append(r)
    for r in rows(data_dir, "new_orders"):
        if r["batch_id"] in accepted:
            new_orders[r["customer_id"]].append(r)
    out = []
    for customer in stored + added:
        new = new_orders[customer["customer_id"]]
        every = new + old[customer["customer_id"]]
        amounts = [r["total_amount"] for r in every if r["total_amount"] is not None]
        dates = [r["order_date"] for r in every if r["order_date"] is not None]
        out.append((customer["customer_id"], customer in added, len(every), len(new), sum(amounts) if amounts else None, max(dates, default=None)))
    return normalise(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accounts_after_changes(spark, folder, monkeypatch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = normalise(spark_rows(accounts.store_changes_run(spark, data_dir)))
    assert got == expected_accounts(data_dir, monkeypatch)


def proposals(seed):
    """Tables with colliding proposals, and new customers, one of whom orders at once."""
    tables = _chained_tables(seed)
    day, price = tables["shop_orders"][0][2], tables["shop_orders"][0][4]
    tables["new_customers"] = [(1, 1, 50 + seed, "n", "c", f"n{seed}@x", "c", "s", day, True), (2, 2, 1, "n", "c", "o@x", "c", "s", day, True)]
    tables["new_orders"].append((900, 90, 600 + seed, 50 + seed, day, "Pending", price))
    return tables


def test_runs_follow_each_other_and_survive_stops(spark, tmp_path, monkeypatch):
    for seed in (1, 2):
        _write_tables(spark, f"{tmp_path}/{seed}", proposals(seed))
    whole = Store(spark, f"{tmp_path}/whole", start=f"{tmp_path}/1")
    wanted = [normalise(spark_rows(accounts.run_store_changes(whole, f"{tmp_path}/{seed}", f"run{seed}"))) for seed in (1, 2)]
    assert [sum(row[1] for row in rows) for rows in wanted] == [1, 1]
    assert any(row[0] == 51 and row[2] == 1 for row in wanted[1])  # the order of the customer that the first run added

    write, left = DataFrameWriter.parquet, [0]

    class Stop(Exception):
        pass

    def stopping(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        left[0] -= 1
        if left[0] == 0:
            raise Stop

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    broken, stops = Store(spark, f"{tmp_path}/broken", start=f"{tmp_path}/1"), 0
    for seed, rows in zip((1, 2), wanted, strict=True):
        while True:
            left[0] = 1 + stops  # after each write in turn
            try:
                found = accounts.run_store_changes(broken, f"{tmp_path}/{seed}", f"run{seed}")
            except Stop:
                stops += 1
                continue
            break
        left[0] = 0
        assert normalise(spark_rows(found)) == rows
    assert stops > 5
    for name in stores.ORDER_TABLES:
        assert normalise(spark_rows(broken.read(name))) == normalise(spark_rows(whole.read(name)))
    assert broken.current().number == 4


def test_many_small_changes_are_merged_and_versions_stay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MOST_ADDED", 2)
    _write_tables(spark, f"{tmp_path}/data", proposals(1))
    store = Store(spark, f"{tmp_path}/store", start=f"{tmp_path}/data")
    for k in range(5):
        base = store.current()
        spark.createDataFrame([(100 + k, None, "l", None, None, None, None, None)], SHOP_CUSTOMERS).write.parquet(f"{tmp_path}/{k}")
        store.publish(base, {"shop_customers": store.added(base, "shop_customers", f"{tmp_path}/{k}")}, f"step{k}")
    assert len(store.current().tables["shop_customers"]) <= 3
    assert [store.read("shop_customers", store.version(k)).count() for k in range(6)] == [2, 3, 4, 5, 6, 7]
    with pytest.raises(RuntimeError, match="another job"):
        store.publish(base, {}, "late")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_merge(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(accounts.customer_account_merge(spark, data_dir), duck(data_dir), accounts.CUSTOMER_ACCOUNT_MERGE_SQL)


def test_merged_accounts_hand_over_their_orders(spark, tmp_path):
    tables = proposals(1)
    emails = {7: " A@x ", 3: "a@X", 5: "á@x", 6: "Á@x", 8: "", 9: "  ", 10: None, 11: "\ta@x"}
    tables["shop_customers"] = [(k, "f", "l", v, None, None, None, None) for k, v in emails.items()]
    tables["shop_orders"] = [(k, c, None, None, None) for k, c in enumerate([7, 7, 3, 5, 99, None, 9])]
    _write_tables(spark, f"{tmp_path}/data", tables)
    store = Store(spark, f"{tmp_path}/store", start=f"{tmp_path}/data")
    for _ in range(2):
        rows = {tuple(r) for r in accounts.merge_accounts(store).collect()}
        assert rows == {(3, 3, 3), (7, 3, 0), (5, 5, 1), (6, 6, 0), (8, 8, 0), (9, 9, 1), (10, 10, 0), (11, 11, 0)}
    assert {r.customer_id for r in store.read("shop_customers").collect()} == set(emails) - {7}
    orders = store.read("shop_orders")
    assert orders.schema == SHOP_ORDERS
    assert {r.order_id: r.customer_id for r in orders.collect()} == dict(enumerate([3, 3, 3, 5, 99, None, 9]))
