"""Listing cleaning, profiling and distributions against SQL (DuckDB) and small built cases."""

from __future__ import annotations

import pytest

from shopframe.plans import listings
from tests.conftest import assert_same, duck

CASES = [
    ("table_shape", False), ("column_profile", False), ("missing_counts", False),
    ("listing_profile_report", False), ("describe_numeric", False), ("describe_rating", False),
    ("coerce_prices", False), ("fill_missing", False), ("duplicate_row_count", False),
    ("drop_duplicate_rows", False), ("clean_listings", False), ("price_difference", False),
    ("popularity_metric", False), ("feature_preview", True), ("rating_price_preview", True),
    ("top_categories", True), ("rating_histogram", True), ("price_box_stats", False),
    ("price_outliers", False),
]


@pytest.mark.parametrize("name,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, ordered, folder, sf01, odd):
    data_dir = sf01 if folder == "sf0.01" else odd
    job = getattr(listings, name)
    sql = getattr(listings, name.upper() + "_SQL")
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered)


def test_listing_analysis_stores_cleaned_table_and_reports(spark, odd):
    import tempfile

    out = tempfile.mkdtemp(prefix="listing-") + "/run"
    result = listings.run_listing_analysis(spark, odd, out)
    cleaned = spark.read.parquet(result.cleaned_path)
    assert_same(cleaned, duck(odd), listings.CLEAN_LISTINGS_SQL)
    dup = duck(odd).execute(listings.DUPLICATE_ROW_COUNT_SQL).fetchall()[0][0]
    assert result.duplicates_removed == dup
    stored = spark.read.parquet(f"{result.output_dir}/reports/duplicates_removed")
    assert stored.first()["duplicate_rows"] == dup
    assert result.profile.count() == 12 and result.top_categories.count() == 10
    assert result.rating_histogram.count() == 10 and result.price_box.count() == 1
