"""Tables laid out by date so that date-range reads skip unrelated files.

Rows are written into one folder per year of the date column and, within
each task's output, sorted by the date, so a range read prunes whole year
folders by partition filter and skips row groups by their min/max
statistics. The writer range-partitions by date (ties broken by a row hash)
instead of by year, so a busy year, or a busy day, is spread over many tasks
instead of landing on one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shopframe.sources.schemas import SHOP_ORDERS
from shopframe.sources.tables import read_table
from shopframe.workspace import new_run_dir

YEAR_COLUMN = "order_year"

# Rows to a written file, on average, so that a file stays one task's work as the table grows.
FILE_ROWS = 2_000_000


def write_by_year(df: DataFrame, date_col: str, path: str, year_col: str = YEAR_COLUMN, files: int | None = None) -> None:
    """Write ``df`` to ``path`` in one folder per year of ``date_col`` (NULL dates included)."""
    files = files or df.count() // FILE_ROWS + 1
    # A hash of the whole row breaks ties between equal dates, so one busy day
    # is spread over several tasks; it is deterministic, so a re-run task
    # receives the same rows.
    spread = F.xxhash64(*df.columns)
    (
        df.withColumn(year_col, F.year(date_col))
        .repartitionByRange(files, F.col(date_col), spread)
        .sortWithinPartitions(date_col)
        .write.partitionBy(year_col)
        .parquet(path)
    )


def read_date_range(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_col: str,
    lo: dt.date,
    hi: dt.date,
    year_col: str = YEAR_COLUMN,
) -> DataFrame:
    """Rows of a year-laid-out table with ``lo <= date_col <= hi``, the year column dropped.

    The year filter prunes folders; the date filter is pushed into the scan. ``schema`` is the table's,
    so a table without rows, and so without files, reads as empty.
    """
    df = spark.read.schema(StructType([*schema.fields, StructField(year_col, IntegerType())])).parquet(path)
    return df.where(F.col(year_col).between(lo.year, hi.year) & F.col(date_col).between(lo, hi)).drop(year_col)


# The date range read back by the layout job.
LAYOUT_RANGE = (dt.date(2024, 8, 10), dt.date(2024, 8, 25))


def orders_date_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the orders by order year, then read back the orders of 2024-08-10 to 2024-08-25."""
    path = new_run_dir(spark, "orders_date_layout") + "/shop_orders"
    write_by_year(read_table(spark, data_dir, "shop_orders"), "order_date", path)
    lo, hi = LAYOUT_RANGE
    return read_date_range(spark, path, SHOP_ORDERS, "order_date", lo, hi).select(*[f.name for f in SHOP_ORDERS.fields])


ORDERS_DATE_LAYOUT_SQL = (
    "SELECT * FROM shop_orders WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25'"
)
