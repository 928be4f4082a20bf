"""Adding orders to a table stored by year."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter
from decimal import Decimal

import pytest

from shopframe.plans.changes import run_order_batches
from shopframe.plans.orders_layout import add_orders, orders_layout_update
from shopframe.sources import year_store
from shopframe.sources.schemas import SHOP_ORDERS
from shopframe.sources.tables import read_table
from shopframe.sources.year_store import YearStore


def _orders(spark, *dates):
    # Made-up orders of one customer.
    rows = [(i, 1, date, "Pending", Decimal("2.50")) for i, date in enumerate(dates)]
    return spark.createDataFrame(rows, SHOP_ORDERS)


def test_only_touched_years_are_rewritten(spark, tmp_path, monkeypatch):
    layout = YearStore(spark, str(tmp_path), SHOP_ORDERS, "order_date")
    layout.add(_orders(spark, dt.date(2022, 5, 1), dt.date(2023, 5, 1), None), "load")
    first = layout.current().years
    more = _orders(spark, dt.date(2023, 7, 1), dt.date(2024, 1, 1))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # stopped after the rows were written
        patched.setattr(year_store, "write_marker", stop)
        with pytest.raises(KeyboardInterrupt):
            layout.add(more, "more")
    assert layout.current().years == first and layout.read().count() == 3

    for _ in range(2):  # the repeated step adds nothing
        report = {r.order_year: (r.orders, r.orders_added, r.rewritten) for r in add_orders(layout, more, "more").collect()}
        assert report == {None: (1, 0, False), 2022: (1, 0, False), 2023: (2, 1, True), 2024: (1, 1, True)}
    years = layout.current().years
    assert {year for year in years if first.get(year) != years[year]} == {"2023", "2024"}
    assert len(glob.glob(f"{years['2023']}/*.parquet")) == 1
    found = layout.read_range(dt.date(2023, 6, 1), dt.date(2024, 12, 31))
    assert sorted(r.order_date for r in found.collect()) == [dt.date(2023, 7, 1), dt.date(2024, 1, 1)]
    assert all("2022" not in file for file in found.inputFiles())


def test_nothing_to_add(spark, tmp_path):
    layout = YearStore(spark, str(tmp_path), SHOP_ORDERS, "order_date")
    assert add_orders(layout, _orders(spark), "load").collect() == []


def test_accepted_orders_appear(spark, odd, tmp_path):
    accepted = run_order_batches(spark, odd, str(tmp_path)).written["orders_added"]
    added = spark.read.schema(SHOP_ORDERS).parquet(accepted).collect()
    orders = read_table(spark, odd, "shop_orders").collect() + added

    def year(row):
        return row.order_date and row.order_date.year

    counts, new = Counter(map(year, orders)), Counter(map(year, added))
    want = set()
    for y, count in counts.items():
        amounts = [r.total_amount for r in orders if year(r) == y and r.total_amount is not None]
        last = max((r.order_date for r in orders if year(r) == y), default=None) if y else None
        want.add((y, count, new[y], sum(amounts) if amounts else None, last, new[y] > 0))
    assert {tuple(r) for r in orders_layout_update(spark, odd).collect()} == want
