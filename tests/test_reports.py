"""The two whole-script reports agree with the single queries they gather."""

from __future__ import annotations

from collections import Counter

from shopframe.plans import reports, sales


def test_sales_report_agrees_with_single_queries(spark, odd):
    by_item = {}
    for r in reports.sales_analysis_report(spark, odd).collect():
        by_item.setdefault(r["item"], []).append(r)

    def answer(job):
        return [tuple(r) for r in getattr(sales, job)(spark, odd).collect()]

    lines = {tuple(r) for r in sales.sales_records(spark, odd).collect()}
    preview = by_item.pop("preview")
    assert len(preview) == 10 and all(tuple(r["line"]) in lines for r in preview)
    for job in ("sales_in_region", "sales_in_category", "sales_above", "sales_at_loss", "sales_in_period"):
        assert Counter(tuple(r["line"]) for r in by_item.pop(job, [])) == Counter(answer(job)), job
    for job in ("category_sales", "segment_line_count", "category_quantity", "repeated_order_ids", "monthly_sales"):
        want = {(None if k is None else str(k)): v for k, v in answer(job)}
        assert {r["key"]: r["value"] for r in by_item.pop(job)} == want, job
    for job in ("top_products_by_sales", "top_customers_by_sales", "top_cities_by_profit", "top_products_by_profit"):
        ranked = sorted(by_item.pop(job), key=lambda r: r["rank"])
        assert [(r["key"], r["value"]) for r in ranked] == answer(job), job
    assert {r["key"]: r["ratio"] for r in by_item.pop("region_average_sales")} == dict(answer("region_average_sales"))
    assert by_item.pop("total_records")[0]["value"] == answer("total_records")[0][0]
    assert (by_item.pop("null_sales")[0]["value"], by_item.pop("null_profit")[0]["value"]) == answer("sales_null_checks")[0]
    assert not by_item


def test_order_report_lists_every_question(spark, sf001):
    rows = reports.order_schema_report(spark, sf001).collect()
    questions = {r["question"] for r in rows}
    assert questions == {f"Q{i}" for i in range(1, 28)} - {"Q26"}
    counts = {r["answer"]: r["rows"] for r in rows}
    assert counts["primary_key_audit"] == 4 and counts["total_orders"] == 1
