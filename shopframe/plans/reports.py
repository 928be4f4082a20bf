"""Whole-script reports: the sales analysis script and the order-database questions,
each run in one go.

The sales report computes every grouped total of the script from one scan:
a ``groupingSets`` aggregation over the dimensions (category, region,
segment, product, customer, city, month, and the grand total) aggregates
partially before its single shuffle. That result is small (one row per
group), is written once to the run folder, and every section of totals
is read from it. The lines that the script's filters list come whole from one
more scan, and its repeated order ids from another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, StringType

from shopframe.plans import changes, constraints, orders, sales
from shopframe.sources import layout
from shopframe.sources.schemas import SALES_RECORDS
from shopframe.workspace import new_run_dir

DIMENSIONS = ["category", "region", "segment", "product_name", "customer_name", "city", "month"]

def sales_filters() -> dict:
    """Row filters of the sales script."""
    return {
        "sales_in_region": F.col("region") == sales.REGION,
        "sales_in_category": F.col("category") == sales.CATEGORY,
        "sales_above": F.col("sales") > sales.SALES_ABOVE,
        "sales_at_loss": F.col("profit") < 0,
        "sales_in_period": F.col("order_day").between(*sales.PERIOD),
    }


def _gid(dim: str | None) -> int:
    """grouping_id of the set holding only ``dim`` (None: the grand total)."""
    full = (1 << len(DIMENSIONS)) - 1
    if dim is None:
        return full
    return full - (1 << (len(DIMENSIONS) - 1 - DIMENSIONS.index(dim)))


def _rows(df: DataFrame, section: str, item, key=None, value=None, ratio=None, rank=None, line=None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.lit(item).alias("item"),
        (key if key is not None else F.lit(None)).cast(StringType()).alias("key"),
        (value if value is not None else F.lit(None)).cast(DecimalType(38, 4)).alias("value"),
        (ratio if ratio is not None else F.lit(None)).cast(DoubleType()).alias("ratio"),
        (rank if rank is not None else F.lit(None)).cast(IntegerType()).alias("rank"),
        (line if line is not None else F.lit(None)).cast(SALES_RECORDS).alias("line"),
    )


def sales_report(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Run the sales analysis script over ``data_dir``; store its totals under ``output_dir``."""
    base = sales.with_order_day(sales.sales_records(spark, data_dir)).withColumn("month", F.month("order_day"))
    grouped = base.groupingSets([[d] for d in DIMENSIONS] + [[]], *DIMENSIONS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales"),
        F.count("sales").alias("sales_n"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").alias("quantity"),
    )
    grouped.write.parquet(f"{output_dir}/totals")
    totals = spark.read.parquet(f"{output_dir}/totals")

    def dim(d):
        return totals.where(F.col("gid") == _gid(d))

    def top(d, measure, k, item):
        ranked = dim(d).orderBy(F.col(measure).desc_nulls_last(), F.col(d).asc_nulls_first()).limit(k)
        # The window numbers the k rows left after the limit, so one partition is enough.
        order = Window.orderBy(F.col(measure).desc_nulls_last(), F.col(d).asc_nulls_first())
        return _rows(ranked, "top", item, key=F.col(d), value=F.col(measure), rank=F.row_number().over(order))

    grand = dim(None)
    null_checks = sales.sales_null_checks(spark, data_dir)
    line = F.struct(*SALES_RECORDS.fieldNames())
    passed = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in sales_filters().items()]))
    filtered = base.select("row_id", line.alias("line"), F.explode(passed).alias("filter"))
    parts = [
        _rows(sales.sales_preview(spark, data_dir), "explore", "preview", key=F.col("row_id"), line=line),
        _rows(grand, "explore", "total_records", value=F.col("lines")),
        _rows(filtered, "filter", F.col("filter"), key=F.col("row_id"), line=F.col("line")),
        _rows(dim("category"), "aggregate", "category_sales", key=F.col("category"), value=F.col("sales")),
        _rows(
            dim("region"), "aggregate", "region_average_sales", key=F.col("region"),
            ratio=F.col("sales").cast(DoubleType()) / F.col("sales_n"),
        ),
        _rows(dim("segment"), "aggregate", "segment_line_count", key=F.col("segment"), value=F.col("lines")),
        _rows(dim("category"), "aggregate", "category_quantity", key=F.col("category"), value=F.col("quantity")),
        top("product_name", "sales", 10, "top_products_by_sales"),
        top("customer_name", "sales", 10, "top_customers_by_sales"),
        top("city", "profit", 5, "top_cities_by_profit"),
        top("product_name", "profit", 10, "top_products_by_profit"),
        _rows(dim("month"), "trend", "monthly_sales", key=F.col("month"), value=F.col("sales")),
        *[_rows(null_checks, "validation", c, value=F.col(c)) for c in null_checks.columns],
        _rows(
            sales.repeated_order_ids(spark, data_dir), "validation", "repeated_order_ids",
            key=F.col("order_id"), value=F.col("duplicate_count"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole sales analysis script as one long table: section, item, key and value, ratio or whole sales line."""
    return sales_report(spark, data_dir, new_run_dir(spark, "sales_analysis_report"))


# Questions of the order-database script and the jobs that answer them. Q26
# asks for an explanation in prose and has nothing to compute.
ORDER_QUESTIONS = (
    ("Q1", "customers_scan", orders.customers_scan),
    ("Q2", "customer_names", orders.customer_names),
    ("Q3", "distinct_categories", orders.distinct_categories),
    ("Q4", "primary_key_audit", constraints.primary_key_audit),
    ("Q5", "unique_violations", constraints.unique_violations),
    ("Q5", "not_null_violations", constraints.not_null_violations),
    ("Q5", "customer_checked_insert", changes.customer_checked_insert),
    ("Q6", "check_violations", constraints.check_violations),
    ("Q7", "orders_delivered", orders.orders_delivered),
    ("Q8", "products_category_above", orders.products_category_above),
    ("Q9", "customers_joined_in_state", orders.customers_joined_in_state),
    ("Q10", "orders_active_in_period", orders.orders_active_in_period),
    ("Q11", "orders_on_date", orders.orders_on_date),
    ("Q11", "orders_date_layout", layout.orders_date_layout),
    ("Q12", "customers_joined_year", orders.customers_joined_year),
    ("Q12", "customers_joined_range", orders.customers_joined_range),
    ("Q13", "total_orders", orders.total_orders),
    ("Q14", "delivered_revenue", orders.delivered_revenue),
    ("Q15", "category_average_price", orders.category_average_price),
    ("Q16", "status_summary", orders.status_summary),
    ("Q17", "category_price_range", orders.category_price_range),
    ("Q18", "expensive_categories", orders.expensive_categories),
    ("Q19", "orders_with_customers", orders.orders_with_customers),
    ("Q20", "customer_orders_left", orders.customer_orders_left),
    ("Q21", "order_item_details", orders.order_item_details),
    ("Q22", "customer_orders_right", orders.customer_orders_right),
    ("Q22", "customer_orders_full", orders.customer_orders_full),
    ("Q22", "customer_orders_union", orders.customer_orders_union),
    ("Q23", "foreign_key_violations", constraints.foreign_key_violations),
    ("Q24", "price_tiers", orders.price_tiers),
    ("Q25", "delivery_split", orders.delivery_split),
    ("Q27", "order_batch_apply", changes.order_batch_apply),
    ("Q27", "stock_update", changes.stock_update),
)


def order_report(spark: SparkSession, data_dir: str, output_dir: str, parallel: int = 8) -> DataFrame:
    """Answer every order-database question, store each answer under ``output_dir``,
    and return an index: question, answer name, rows and where it is stored.

    The questions are independent, so up to ``parallel`` of them are submitted
    at once from driver threads; Spark schedules their jobs side by side.
    """
    paths = [(q, n, f"{output_dir}/answers/{q}_{n}") for q, n, _ in ORDER_QUESTIONS]

    def answer(i: int) -> None:
        _, _, job = ORDER_QUESTIONS[i]
        job(spark, data_dir).write.parquet(paths[i][2])

    with ThreadPoolExecutor(max_workers=max(parallel, 1)) as pool:
        for done in [pool.submit(answer, i) for i in range(len(ORDER_QUESTIONS))]:
            done.result()
    parts = [
        spark.read.parquet(path).agg(
            F.lit(q).alias("question"), F.lit(n).alias("answer"), F.count(F.lit(1)).alias("rows"), F.lit(path).alias("path")
        )
        for q, n, path in paths
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1 to Q27 of the order database in one run (Q26 is prose); one index row per stored answer."""
    return order_report(spark, data_dir, new_run_dir(spark, "order_schema_report"))
