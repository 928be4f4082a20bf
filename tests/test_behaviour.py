"""Buying-behaviour jobs and the category report against the same questions stated in SQL (DuckDB)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopframe.operators.scores import with_scores
from shopframe.plans import behaviour, changes, listings
from tests.conftest import assert_same, duck

CASES = [
    (behaviour.customer_retention, behaviour.CUSTOMER_RETENTION_SQL),
    (behaviour.customer_value_segments, behaviour.CUSTOMER_VALUE_SEGMENTS_SQL),
    (behaviour.products_bought_together, behaviour.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (listings.category_market_report, listings.CATEGORY_MARKET_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder, sf01, odd):
    data_dir = sf01 if folder == "sf0.01" else odd
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_products_of_orders_are_found_once(spark, tmp_path):
    """Lines without an order or product, and repeated lines, count as in one pass over the export."""
    lines = [("o1", "a"), ("o1", "b"), ("o1", "b"), ("o2", "a"), ("o2", "b"), ("o3", "c"), (None, "a"), (None, "b"), ("o3", None)]
    rows = spark.createDataFrame(lines, "order_id string, product_id string")
    rows.write.parquet(str(tmp_path / "sales_records.parquet"))
    pairs = behaviour.products_bought_together(spark, str(tmp_path))
    assert [tuple(r) for r in pairs.collect()] == [("a", "b", 2, 3, 3, 2 * 3 / 9)]
    assert not [f for f in pairs.inputFiles() if "sales_records" in f]


@pytest.mark.parametrize("values", [[], [7], [3, 3, 3], [5, 1, 1, 1, 9, 9], list(range(23)) + [4] * 30])
def test_scores_count_strictly_lower_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = sorted(tuple(r) for r in with_scores(df, {"score": F.col("v")}).collect())
    assert got == sorted((v, 1 + 5 * sum(w < v for w in values) // len(values)) for v in values)


def test_next_tables_hold_every_row_of_the_three_tables(spark, odd):
    both = changes.order_batch_next_tables(spark, odd)
    for name, job, key in [
        ("orders", changes.order_batch_next_orders, "order_id"),
        ("items", changes.order_batch_next_items, "item_id"),
        ("products", changes.order_batch_next_products, "product_id"),
    ]:
        want = job(spark, odd)
        shared = [c for c in want.columns if c in both.columns]
        got = both.where(F.col("table_name") == name).select("row_key", *shared)
        rows = want.select(F.col(key).alias("row_key"), *shared)
        assert got.exceptAll(rows).isEmpty() and rows.exceptAll(got).isEmpty()
