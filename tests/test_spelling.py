"""Unified spellings against a plain re-computation."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shopframe.plans.spelling import SPELLED_COLUMNS, folded, respell, unify_store_spellings
from shopframe.sources.tables import read_table


def test_folded():
    assert folded("  Café   STRASSE ") == folded("café straße") == "cafe strasse"
    assert folded("Ørsted") != folded("Orsted") and folded("a\tb") != folded("a b")


def test_tables_and_report(spark, odd, tmp_path):
    report = {tuple(r) for r in unify_store_spellings(spark, odd, str(tmp_path)).collect()}
    want = set()
    for table, columns in SPELLED_COLUMNS.items():
        before = read_table(spark, odd, table)
        rows, spelled = before.collect(), {}
        for column in columns:
            groups = defaultdict(Counter)
            for row in rows:
                if row[column] is not None:
                    groups[folded(row[column])][row[column]] += 1
            for key, counts in groups.items():
                best = min(counts, key=lambda value: (-counts[value], value.encode()))
                spelled[column, key] = best
                want.add((table, column, best, len(counts), counts.total(), counts.total() - counts[best]))
        after = read_table(spark, str(tmp_path), table)
        assert after.columns == before.columns
        expected = Counter(
            str([spelled[c, folded(row[c])] if c in columns and row[c] is not None else row[c] for c in before.columns])
            for row in rows
        )
        assert Counter(str(list(row)) for row in after.collect()) == expected
    assert report == want
    plan = read_table(spark, str(tmp_path), "sales_records").where(F.col("region") == "West")
    assert "EqualTo(region,West)" in plan._jdf.queryExecution().executedPlan().toString()


def test_rows_are_not_dealt_by_value(spark, tmp_path):
    spark.createDataFrame([("West", "a"), ("west", "b"), (None, "c")], "region string, city string").write.parquet(str(tmp_path / "t"))
    changed = spark.createDataFrame([("region", "west", "West")], "column_name string, value string, spelling string")
    out = respell(spark.read.parquet(str(tmp_path / "t")), ["region", "city"], changed)
    assert {tuple(r) for r in out.collect()} == {("West", "a"), ("West", "b"), (None, "c")}
    assert "hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
