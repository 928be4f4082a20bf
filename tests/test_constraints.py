"""Constraint audits against SQL (DuckDB) and the classic refused inserts on built rows."""

from __future__ import annotations

import pytest

from shopframe.operators.constraints import check_violations, orphans, unique_violations
from shopframe.plans import constraints
from tests.conftest import assert_same, duck

CASES = ["primary_key_audit", "unique_violations", "not_null_violations", "check_violations",
         "foreign_key_violations", "order_schema_load"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder, sf01, odd):
    data_dir = sf01 if folder == "sf0.01" else odd
    job = getattr(constraints, name)
    sql = getattr(constraints, name.upper() + "_SQL")
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_audits_report_exactly_the_broken_rows(spark):
    # Made-up members, fees and visits of a climbing hall for the test.
    members = spark.createDataFrame([(1, "ava@hall.example"), (2, ""), (3, None)], "member long, email string")
    joining = spark.createDataFrame(
        [(11, 1, "ava@hall.example"), (12, 1, "Ava@hall.example"), (13, 1, None), (14, 2, ""), (15, 2, "bo@hall.example"),
         (16, 2, "bo@hall.example"), (17, 3, "bo@hall.example")],
        "request_id long, batch_id long, email string",
    )
    repeated = unique_violations(joining, "email", existing=members, within=["batch_id"])
    assert sorted(r.request_id for r in repeated.collect()) == [11, 14, 15, 16]
    fees = spark.createDataFrame([("day", 12), ("guest", 0), ("error", -4), ("open", None)], "kind string, fee int")
    assert [r.kind for r in check_violations(fees, "fee >= 0").collect()] == ["error"]
    visits = spark.createDataFrame([("mon", 2), ("tue", 8), ("wed", None)], "day string, member long")
    assert [r.day for r in orphans(visits, "member", members, "member").collect()] == ["tue"]
