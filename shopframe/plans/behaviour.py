"""Buying behaviour in the flat sales export: retention, customer scores, products bought together.

Re-imported copies of a line share its ``row_id`` and count once. Dates are
read as M/d/yyyy text forming a real day. Each ``*_SQL`` constant states the
same result in portable SQL for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.functions.parsing import us_date
from shopframe.operators.scores import with_scores
from shopframe.plans.sales import ORDER_DATE_SQL, sales_records
from shopframe.workspace import new_run_dir

_LINES_SQL = (
    f"lines AS (SELECT DISTINCT row_id, order_id, customer_id, customer_name, {ORDER_DATE_SQL} AS day, sales "
    "FROM sales_records)"
)


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that customer questions need, one per ``row_id``, with the order date as ``day``."""
    columns = ["row_id", "order_id", "customer_id", "customer_name", us_date("order_date").alias("day"), "sales"]
    return sales_records(spark, data_dir).select(*columns).dropDuplicates(["row_id"])


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month buy again in every later month, and for how much.

    Lines are summed per customer and month before customers are looked at as a
    whole, so an account with a large share of the lines costs a row a month.
    """
    months = (
        distinct_lines(spark, data_dir)
        .where("day IS NOT NULL")
        .groupBy("customer_id", F.trunc("day", "month").alias("month"))
        .agg(F.sum("sales").alias("sales"))
    )
    cells = (
        months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("total_sales"))
    )
    # At most one row per pair of calendar months from here on.
    grid = (
        cells.withColumn("last", F.max("month").over(Window.partitionBy()))
        .where("month = cohort_month")
        .select(
            "cohort_month",
            F.col("active_customers").alias("cohort_size"),
            F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"),
        )
        .withColumn("month", F.add_months("cohort_month", F.col("months_since")))
    )
    return grid.join(cells, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce("total_sales", F.lit(0)).cast("decimal(24,4)").alias("total_sales"),
    )


CUSTOMER_RETENTION_SQL = (
    f"WITH {_LINES_SQL}, firsts AS (SELECT customer_id, date_trunc('month', min(day)) AS cohort FROM lines "
    "WHERE day IS NOT NULL GROUP BY customer_id), "
    "sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort), "
    "ages AS (SELECT cohort, cohort_size, unnest(range(0, 1 + date_diff('month', cohort, "
    "(SELECT max(day) FROM lines)))) AS age FROM sizes), "
    "bought AS (SELECT cohort, date_diff('month', cohort, day) AS age, count(DISTINCT l.customer_id) AS active, "
    "sum(sales) AS total FROM lines l JOIN firsts f ON l.customer_id = f.customer_id WHERE day IS NOT NULL GROUP BY 1, 2) "
    "SELECT CAST(a.cohort AS DATE) AS cohort_month, CAST(a.age AS INTEGER) AS months_since, cohort_size, "
    "coalesce(active, 0) AS active_customers, CAST(coalesce(total, 0) AS DECIMAL(24,4)) AS total_sales "
    "FROM ages a LEFT JOIN bought b ON a.cohort = b.cohort AND a.age = b.age"
)


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with scores from 1 to 5 for how recently, how often and for how much they bought."""
    customers = (
        distinct_lines(spark, data_dir)
        .groupBy("customer_id", "order_id")
        .agg(
            F.max(F.struct("row_id", "customer_name")).alias("latest"),
            F.max("day").alias("day"),
            F.sum("sales").alias("sales"),
        )
        .groupBy("customer_id")
        .agg(
            F.max("latest")["customer_name"].alias("customer_name"),
            F.max("day").alias("last_order_date"),
            F.count("order_id").alias("orders"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(24,4)").alias("total_sales"),
        )
    )
    # A customer without any date ranks below every date.
    day_number = F.coalesce(F.unix_date("last_order_date"), F.lit(-(2**31)))
    return with_scores(
        customers,
        {"recency_score": day_number, "frequency_score": F.col("orders"), "monetary_score": F.col("total_sales")},
    )


def _score_sql(value: str) -> str:
    return f"CAST(1 + (5 * (rank() OVER (ORDER BY {value} ASC NULLS FIRST) - 1)) // count(*) OVER () AS INTEGER)"


CUSTOMER_VALUE_SEGMENTS_SQL = (
    f"WITH {_LINES_SQL}, customers AS (SELECT customer_id, arg_max(customer_name, row_id) AS customer_name, "
    "max(day) AS last_order_date, count(DISTINCT order_id) AS orders, "
    "CAST(coalesce(sum(sales), 0) AS DECIMAL(24,4)) AS total_sales FROM lines GROUP BY customer_id) "
    f"SELECT *, {_score_sql('last_order_date')} AS recency_score, {_score_sql('orders')} AS frequency_score, "
    f"{_score_sql('total_sales')} AS monetary_score FROM customers"
)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share an order, with the number of such orders and the lift over chance.

    Which products each order holds is found and stored once, for the pairs as well as for the totals.
    """
    found = sales_records(spark, data_dir).select("order_id", "product_id").distinct()
    stored = new_run_dir(spark, "order-products")
    found.write.parquet(stored)
    baskets = spark.read.schema(found.schema).parquet(stored)
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    all_orders = baskets.agg(F.count_distinct("order_id").alias("all_orders"))

    def side(name: str) -> DataFrame:
        return baskets.select("order_id", F.col("product_id").alias(f"product_{name}"))

    def totals(name: str) -> DataFrame:
        return sold.select(F.col("product_id").alias(f"product_{name}"), F.col("n").alias(f"orders_{name}"))

    return (
        side("a")
        .join(side("b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .join(totals("a"), "product_a")
        .join(totals("b"), "product_b")
        .join(F.broadcast(all_orders))  # one row
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (
                F.col("orders_together").cast("double")
                * F.col("all_orders")
                / (F.col("orders_a").cast("double") * F.col("orders_b"))
            ).alias("lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = (
    "WITH baskets AS (SELECT DISTINCT order_id, product_id FROM sales_records), "
    "sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id), "
    "pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together "
    "FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2) "
    "SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b, "
    "CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift "
    "FROM pairs JOIN sold a ON product_a = a.product_id JOIN sold b ON product_b = b.product_id"
)
