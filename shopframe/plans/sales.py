"""Sales analysis over the flat sales export (``sales_records``).

Each job takes ``(spark, data_dir)``, reads the export with its declared
schema and returns one DataFrame. Filters keep all columns as stored;
aggregates compare text byte for byte and sum decimals exactly. The SQL
constants state the same results in portable SQL over the stored table and
serve as cross-checks in the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.parsing import us_date
from shopframe.operators.aggregates import (
    exact_mean,
    monthly_totals,
    repeated_keys,
    row_count,
    top_by_total,
)
from shopframe.sources.tables import read_table

# Filter values of the sales script.
REGION = "West"
CATEGORY = "Furniture"
SALES_ABOVE = 1000
PERIOD = (dt.date(2023, 1, 1), dt.date(2023, 12, 31))

# The date test in portable SQL: M/d/yyyy text forming a real day.
ORDER_DATE_SQL = (
    "CASE WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
    "THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END"
)


def sales_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_records")


def year_suffix(c: str, first: int, last: int):
    """Cheap pre-test implied by an M/d/yyyy date in years ``first``..``last``: the text ends in /yyyy.

    It runs before the pattern match and date parse and rejects most rows of other years.
    """
    test = F.lit(False)
    for year in range(first, last + 1):
        test = test | F.col(c).endswith(f"/{year:04d}")
    return test


def with_order_day(df: DataFrame, name: str = "order_day") -> DataFrame:
    """Add the parsed order date (NULL where the text is not a real M/d/yyyy day)."""
    return df.withColumn(name, us_date("order_date"))


# ---------------------------------------------------------------- filters

def sales_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines of the West region, all columns as stored."""
    return sales_records(spark, data_dir).where(F.col("region") == REGION)


SALES_IN_REGION_SQL = "SELECT * FROM sales_records WHERE region = 'West'"


def sales_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines of the Furniture category, all columns as stored."""
    return sales_records(spark, data_dir).where(F.col("category") == CATEGORY)


SALES_IN_CATEGORY_SQL = "SELECT * FROM sales_records WHERE category = 'Furniture'"


def sales_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines whose sales value is strictly above 1000."""
    return sales_records(spark, data_dir).where(F.col("sales") > SALES_ABOVE)


SALES_ABOVE_SQL = "SELECT * FROM sales_records WHERE sales > 1000"


def sales_at_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with negative profit."""
    return sales_records(spark, data_dir).where(F.col("profit") < 0)


SALES_AT_LOSS_SQL = "SELECT * FROM sales_records WHERE profit < 0"


def sales_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines ordered in calendar 2023; the text date must be a real M/d/yyyy day."""
    lo, hi = PERIOD
    return sales_records(spark, data_dir).where(
        year_suffix("order_date", lo.year, hi.year) & us_date("order_date").between(lo, hi)
    )


SALES_IN_PERIOD_SQL = (
    f"SELECT * FROM sales_records WHERE {ORDER_DATE_SQL} BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'"
)


def sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten lines of the sales table (reads only as many files as it needs)."""
    return sales_records(spark, data_dir).limit(10)


# ------------------------------------------------------------- aggregates

def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines of the sales table."""
    return row_count(sales_records(spark, data_dir), "total_records")


TOTAL_RECORDS_SQL = "SELECT count(*) AS total_records FROM sales_records"


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total sales per category."""
    return sales_records(spark, data_dir).groupBy("category").agg(F.sum("sales").alias("total_sales"))


CATEGORY_SALES_SQL = (
    "SELECT category, CAST(sum(sales) AS DECIMAL(24,4)) AS total_sales FROM sales_records GROUP BY category"
)


def region_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales value of a line per region (exact sum over count)."""
    return sales_records(spark, data_dir).groupBy("region").agg(exact_mean("sales").alias("average_sales"))


REGION_AVERAGE_SALES_SQL = (
    "SELECT region, CAST(sum(sales) AS DOUBLE) / count(sales) AS average_sales "
    "FROM sales_records GROUP BY region"
)


def segment_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines per customer segment (lines, not distinct orders)."""
    return sales_records(spark, data_dir).groupBy("segment").agg(F.count(F.lit(1)).alias("total_orders"))


SEGMENT_LINE_COUNT_SQL = "SELECT segment, count(*) AS total_orders FROM sales_records GROUP BY segment"


def category_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity sold per category."""
    return (
        sales_records(spark, data_dir)
        .groupBy("category")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    )


CATEGORY_QUANTITY_SQL = (
    "SELECT category, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM sales_records GROUP BY category"
)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total sales per calendar month, years merged, undated lines as month NULL."""
    return monthly_totals(sales_records(spark, data_dir), us_date("order_date"), "sales", "total_sales")


MONTHLY_SALES_SQL = (
    f"SELECT CAST(month({ORDER_DATE_SQL}) AS INTEGER) AS month, "
    "CAST(sum(sales) AS DECIMAL(24,4)) AS total_sales FROM sales_records "
    "GROUP BY 1 ORDER BY 1 NULLS FIRST"
)


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on more than one line, with the number of lines carrying each."""
    return repeated_keys(sales_records(spark, data_dir), ["order_id"], "duplicate_count")


REPEATED_ORDER_IDS_SQL = (
    "SELECT order_id, count(*) AS duplicate_count FROM sales_records GROUP BY order_id HAVING count(*) > 1"
)


def sales_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines missing their sales value and lines missing their profit, in one scan."""
    return sales_records(spark, data_dir).agg(
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
        F.count_if(F.col("profit").isNull()).alias("null_profit"),
    )


SALES_NULL_CHECKS_SQL = (
    "SELECT CAST(count(*) FILTER (WHERE sales IS NULL) AS BIGINT) AS null_sales, "
    "CAST(count(*) FILTER (WHERE profit IS NULL) AS BIGINT) AS null_profit FROM sales_records"
)


def sales_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality check: lines, NULL sales, NULL profit, order ids on several lines.

    The per-order line counts are aggregated before the shuffle, so an order id
    repeated on a large share of the lines still costs one partial row per task.
    """
    per_order = (
        sales_records(spark, data_dir)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("sales").isNull()).alias("null_sales"),
            F.count_if(F.col("profit").isNull()).alias("null_profit"),
        )
    )
    return per_order.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("null_sales"), F.lit(0)).cast("bigint").alias("null_sales"),
        F.coalesce(F.sum("null_profit"), F.lit(0)).cast("bigint").alias("null_profit"),
        F.count_if(F.col("lines") > 1).alias("repeated_order_ids"),
    )


SALES_VALIDATION_SUMMARY_SQL = (
    "SELECT (SELECT count(*) FROM sales_records) AS total_rows, "
    "(SELECT count(*) FROM sales_records WHERE sales IS NULL) AS null_sales, "
    "(SELECT count(*) FROM sales_records WHERE profit IS NULL) AS null_profit, "
    "(SELECT count(*) FROM (SELECT order_id FROM sales_records GROUP BY order_id HAVING count(*) > 1)) "
    "AS repeated_order_ids"
)


# ---------------------------------------------------------------- top-k

def top_products_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten product names with the highest exact total sales (namesakes merge)."""
    return top_by_total(sales_records(spark, data_dir), "product_name", "sales", 10, "total_sales")


def top_customers_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten customer names with the highest exact total sales."""
    return top_by_total(sales_records(spark, data_dir), "customer_name", "sales", 10, "total_sales")


def top_cities_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cities with the highest exact total profit."""
    return top_by_total(sales_records(spark, data_dir), "city", "profit", 5, "total_profit")


def top_products_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten product names with the highest exact total profit."""
    return top_by_total(sales_records(spark, data_dir), "product_name", "profit", 10, "total_profit")


def _top_sql(key: str, measure: str, total: str, k: int) -> str:
    return (
        f"SELECT {key}, CAST(sum({measure}) AS DECIMAL(24,4)) AS {total} FROM sales_records "
        f"GROUP BY {key} ORDER BY {total} DESC NULLS LAST, {key} ASC NULLS FIRST LIMIT {k}"
    )


TOP_PRODUCTS_BY_SALES_SQL = _top_sql("product_name", "sales", "total_sales", 10)
TOP_CUSTOMERS_BY_SALES_SQL = _top_sql("customer_name", "sales", "total_sales", 10)
TOP_CITIES_BY_PROFIT_SQL = _top_sql("city", "profit", "total_profit", 5)
TOP_PRODUCTS_BY_PROFIT_SQL = _top_sql("product_name", "profit", "total_profit", 10)


# ------------------------------------------------------ added questions

def top_categories_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories ranked by exact total sales, highest first (every category)."""
    return (
        sales_records(spark, data_dir)
        .groupBy("category")
        .agg(F.sum("sales").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


TOP_CATEGORIES_BY_SALES_SQL = (
    "SELECT category, CAST(sum(sales) AS DECIMAL(24,4)) AS total_sales FROM sales_records "
    "GROUP BY category ORDER BY total_sales DESC NULLS LAST, category ASC NULLS FIRST"
)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total sales per calendar year and month, in time order; undated lines first."""
    day = us_date("order_date")
    return (
        sales_records(spark, data_dir)
        .groupBy(F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


MONTHLY_SALES_TREND_SQL = (
    f"SELECT CAST(year({ORDER_DATE_SQL}) AS INTEGER) AS year, CAST(month({ORDER_DATE_SQL}) AS INTEGER) AS month, "
    "CAST(sum(sales) AS DECIMAL(24,4)) AS total_sales, count(*) AS lines FROM sales_records "
    "GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"
)
