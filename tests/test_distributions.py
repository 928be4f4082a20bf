"""Small built cases for quantiles, histograms, box statistics and coercion."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shopframe.functions.parsing import number_from_text
from shopframe.operators import profiling
from shopframe.operators.cleaning import count_duplicates, drop_duplicates
from shopframe.operators.quantiles import approx_quantiles, exact_quantiles
from shopframe.plans import listings


def _values(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


@pytest.mark.parametrize("range_values", [1, 1_000_000])
def test_quartiles_interpolate(spark, range_values):
    df = _values(spark, [4.0, 1.0, 3.0, 2.0])
    row = exact_quantiles(df, "v", (0.25, 0.5, 0.75), ["a", "b", "c"], range_values=range_values).first()
    assert (row["a"], row["b"], row["c"]) == (1.75, 2.5, 3.25)


@pytest.mark.parametrize("range_values", [7, 50, 400, 1_000_000])
def test_quartiles_agree_with_sorting(spark, range_values):
    values = [float((i * 37) % 101) for i in range(500)] + [7.0] * 300 + [None, float("nan")]
    df = _values(spark, values)
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = exact_quantiles(
        df, "v", probs, [f"q{i}" for i in range(len(probs))], range_values=range_values
    ).first()
    assert got is not None
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    for i, p in enumerate(probs):
        pos = (len(clean) - 1) * p
        lo, hi = math.floor(pos), math.ceil(pos)
        want = clean[lo] + (clean[hi] - clean[lo]) * (pos - lo)
        assert got[f"q{i}"] == pytest.approx(want)


@pytest.mark.parametrize("range_values", [1, 1_000_000])
def test_grouped_quartiles_and_empty_groups(spark, range_values):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 5.0), ("c", None)], "g string, v double")
    got = exact_quantiles(df, "v", (0.5,), ["m"], groups=["g"], range_values=range_values)
    assert {r["g"]: r["m"] for r in got.collect()} == {"a": 1.5, "b": 5.0}


def test_values_are_ranked_across_many_ranges(spark):
    df = spark.range(5000).select((F.col("id") * 1.5).alias("v"))
    got = exact_quantiles(df, "v", (0.5,), ["m"], range_values=100).first()
    assert got["m"] == 2499.5 * 1.5


def test_approx_quartiles_within_one_percent_of_rank(spark):
    n = 20000
    df = spark.range(n).select(((F.col("id") * 7919) % n).cast("double").alias("v"))
    row = approx_quantiles(df, "v", (0.25, 0.5, 0.75), ["a", "b", "c"]).first()
    for name, p in zip("abc", (0.25, 0.5, 0.75)):
        rank = row[name] + 1
        assert abs(rank - math.ceil(p * n)) <= 0.01 * n


def test_histogram_two_values(spark):
    rows = profiling.histogram(_values(spark, [0.0, 5.0]), "v", 10).collect()
    assert [r["count"] for r in rows] == [1, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    assert rows[0]["lower"] == 0.0 and rows[-1]["upper"] == 5.0


def test_histogram_constant_column(spark):
    rows = profiling.histogram(_values(spark, [3.0, 3.0]), "v", 10).collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5
    assert sum(r["count"] for r in rows) == 2


def test_histogram_empty(spark):
    assert profiling.histogram(_values(spark, [None]), "v", 10).count() == 0


def test_box_stats_small_case(spark):
    row = profiling.box_stats(_values(spark, [1.0, 2.0, 3.0, 4.0, 100.0]), "v").first()
    assert (row["q1"], row["median"], row["q3"]) == (2.0, 3.0, 4.0)
    assert (row["lower_whisker"], row["upper_whisker"], row["outlier_count"]) == (1.0, 4.0, 1)
    out = profiling.outliers(_values(spark, [1.0, 2.0, 3.0, 4.0, 100.0]), "v").collect()
    assert [r["v"] for r in out] == [100.0]


def test_box_stats_empty(spark):
    row = profiling.box_stats(_values(spark, [None]), "v").first()
    assert row["q1"] is None and row["outlier_count"] == 0


def test_price_text_rule(spark):
    texts = ["12.5", "1e3", " 1000 ", "$5", "1,299", "12d", "5 USD", "unknown", "nan", "inf", "", None,
             "1e999", "-3", "+.5", "7.", "0x1p3", "N/A", "1.2.3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(number_from_text("t")).collect()]
    assert got == [12.5, 1000.0, 1000.0, None, None, None, None, None, None, None, None, None,
                   None, -3.0, 0.5, 7.0, None, None, None]


def test_duplicates_count_and_drop_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "a int, b string")
    assert count_duplicates(df).first()[0] == 2
    assert drop_duplicates(df).count() == 2


def test_describe_one_value_has_no_deviation(spark):
    row = profiling.describe(_values(spark, [2.0, None, float("nan")]), ["v"]).first()
    assert row["count"] == 1 and row["std"] is None and row["q50"] == 2.0


def test_describe_without_values(spark):
    row = profiling.describe(_values(spark, [None]), ["v"]).first()
    assert row["count"] == 0 and row["mean"] is None and row["q25"] is None


def test_approx_describe_and_box_on_listings(spark, sf01):
    exact = {r["column_name"]: r for r in listings.describe_numeric(spark, sf01).collect()}
    approx = {r["column_name"]: r for r in listings.describe_numeric_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for name in exact:
        for stat in ("count", "mean", "min", "max"):
            assert exact[name][stat] == pytest.approx(approx[name][stat])
    box = listings.price_box_stats_approx(spark, sf01).first()
    assert box["q1"] <= box["median"] <= box["q3"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketched_quartiles_meet_the_rank_bound(spark, folder):
    import os

    from tests.conftest import duck

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(data_dir)
    for row in listings.describe_numeric_approx(spark, data_dir).collect():
        c = row["column_name"]
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c == "rating" else f"CAST({c} AS DOUBLE)"
        n = row["count"]
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            q = row[name]
            below, at_most = con.execute(
                f"SELECT count(*) FILTER (WHERE x < ?), count(*) FILTER (WHERE x <= ?) "
                f"FROM (SELECT {v} AS x FROM listings) WHERE x IS NOT NULL",
                [q, q],
            ).fetchall()[0]
            target = math.ceil(p * n)
            # Some rank held by q (below + 1 .. at_most) is within 0.01 n of the target.
            nearest = min(max(target, below + 1), at_most)
            assert abs(nearest - target) <= 0.01 * n, (c, name)


def test_sketched_box_is_exact_given_its_quartiles(spark, odd):
    from tests.conftest import duck

    row = listings.price_box_stats_approx(spark, odd).first()
    q1, q3 = row["q1"], row["q3"]
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    lo_w, hi_w, outliers = duck(odd).execute(
        f"SELECT min(final_price) FILTER (WHERE final_price >= ?), max(final_price) FILTER (WHERE final_price <= ?), "
        f"count(*) FILTER (WHERE final_price < ? OR final_price > ?) FROM ({listings.CLEAN_LISTINGS_SQL})",
        [low, high, low, high],
    ).fetchall()[0]
    assert row["lower_whisker"] == (q1 if lo_w > q1 else lo_w)
    assert row["upper_whisker"] == (q3 if hi_w < q3 else hi_w)
    assert row["outlier_count"] == outliers
