"""Streaming ingest and monthly totals: results, cross-batch de-duplication and restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shopframe.sources.tables import read_table
from shopframe.streaming import sales_stream as ss
from tests.conftest import assert_same, duck


def test_ingest_matches_sql(spark, odd):
    assert_same(ss.sales_stream_ingest(spark, odd), duck(odd), ss.SALES_STREAM_INGEST_SQL)


def test_monthly_matches_sql(spark, odd):
    assert_same(ss.sales_stream_monthly(spark, odd), duck(odd), ss.SALES_STREAM_MONTHLY_SQL, ordered=True)


def _landing_files(spark, odd, folder, parts):
    """Split the export into ``parts`` files; copies of one row_id land in different files."""
    rows = read_table(spark, odd, "sales_records")
    rows = rows.withColumn("_part", (F.col("row_id") + F.monotonically_increasing_id()) % parts)
    for i in range(parts):
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i}")


def test_restart_neither_loses_nor_repeats(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-")
    staged = f"{base}/staged"
    _landing_files(spark, odd, staged, 4)
    landing, out, ck = f"{base}/landing", f"{base}/sales", f"{base}/ck"
    for i in (0, 1):
        spark.read.parquet(f"{staged}/part={i}").write.parquet(f"{landing}/part={i}")
    ss.ingest_sales(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new appends nothing.
    before = spark.read.parquet(out).count()
    ss.ingest_sales(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    assert spark.read.parquet(out).count() == before
    # More files arrive, holding copies of rows already ingested.
    for i in (2, 3):
        spark.read.parquet(f"{staged}/part={i}").write.parquet(f"{landing}/part={i}")
    ss.ingest_sales(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("row_id").distinct().count()
    assert_same(got, duck(odd), ss.SALES_STREAM_INGEST_SQL)


def test_monthly_state_survives_restart(spark, odd):
    base = tempfile.mkdtemp(prefix="monthly-")
    staged = f"{base}/staged"
    _landing_files(spark, odd, staged, 3)
    landing, out, ck = f"{base}/landing", f"{base}/totals", f"{base}/ck"
    spark.read.parquet(f"{staged}/part=0").write.parquet(f"{landing}/part=0")
    ss.monthly_sales_totals(spark, landing, out, ck).awaitTermination()
    # More files arrive; the restarted query resumes from its checkpoint.
    for i in (1, 2):
        spark.read.parquet(f"{staged}/part={i}").write.parquet(f"{landing}/part={i}")
    ss.monthly_sales_totals(spark, landing, out, ck).awaitTermination()
    assert_same(ss.latest_totals(spark, out), duck(odd), ss.SALES_STREAM_MONTHLY_SQL, ordered=True)


def test_empty_landing_folder_gives_empty_results(spark):
    import os

    base = tempfile.mkdtemp(prefix="empty-stream-")
    landing = f"{base}/landing"
    os.makedirs(landing)
    ss.ingest_sales(spark, landing, f"{base}/sales", f"{base}/ck").awaitTermination()
    got = ss.read_sales_table(spark, f"{base}/sales")
    assert got.count() == 0 and got.schema["order_date"].dataType.simpleString() == "date"
    ss.monthly_sales_totals(spark, landing, f"{base}/totals", f"{base}/ck2").awaitTermination()
    assert ss.latest_totals(spark, f"{base}/totals").count() == 0
