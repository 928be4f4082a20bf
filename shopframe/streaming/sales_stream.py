"""Structured Streaming over the sales export.

Export files arrive in a landing folder; these jobs read them as a stream
with the declared schema, so no file is re-inferred and a malformed file
cannot change the table's types.

* ``ingest_sales`` appends typed rows to the sales table, dropping a
  repeated ``row_id`` across the whole stream (streaming state keyed by
  ``row_id``, kept in the checkpoint). The file sink commits each micro-batch
  through its own log, and the source offsets live in the checkpoint, so a
  restart neither loses nor repeats rows.
* ``monthly_sales_totals`` keeps exact sales totals per calendar month up
  to date as rows arrive; each micro-batch writes the complete current
  totals tagged with its batch number, and readers take the latest batch.

The de-duplication state grows with the number of distinct row ids. On a
large stream run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so state lives on local
disk and in checkpoint files rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopframe.functions.parsing import us_date
from shopframe.sources.catalog import typed_sales
from shopframe.sources.schemas import SALES_RECORDS
from shopframe.sources.tables import table_path
from shopframe.workspace import new_run_dir


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


TYPED_SALES = "row_id bigint, order_id string, order_date date, ship_date date, ship_mode string, " \
    "customer_id string, customer_name string, segment string, country string, city string, state string, " \
    "postal_code string, region string, product_id string, category string, sub_category string, " \
    "product_name string, sales decimal(14,4), quantity int, discount decimal(4,2), profit decimal(14,4)"
MONTHLY_TOTALS = "month int, total_sales decimal(24,4)"


def read_sales_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested sales table (empty, with its schema, before the first rows arrive)."""
    if not _exists(spark, table_dir):
        return spark.createDataFrame([], TYPED_SALES)
    return spark.read.schema(TYPED_SALES).parquet(table_dir)


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales export files under ``source`` as a stream with the declared schema."""
    reader = spark.readStream.schema(SALES_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Folder names such as ``day=...`` would add partition columns; keep the declared ones.
    return reader.parquet(source).select(*SALES_RECORDS.fieldNames())


def ingest_sales(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from ``source`` into the Parquet sales table at ``table_dir``."""
    typed = typed_sales(sales_stream(spark, source, max_files_per_trigger)).dropDuplicates(["row_id"])
    writer = (
        typed.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_sales_totals(
    spark: SparkSession,
    source: str,
    totals_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps exact sales totals per month at ``totals_dir``."""
    rows = sales_stream(spark, source, max_files_per_trigger).dropDuplicates(["row_id"])
    totals = rows.groupBy(F.month(us_date("order_date")).alias("month")).agg(F.sum("sales").alias("total_sales"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).coalesce(1).write.mode("append").parquet(totals_dir)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The totals written by the latest micro-batch (a replayed batch writes the same rows)."""
    if not _exists(spark, totals_dir):
        return spark.createDataFrame([], MONTHLY_TOTALS)
    stored = spark.read.schema(MONTHLY_TOTALS + ", batch bigint").parquet(totals_dir)
    last = stored.agg(F.max("batch")).first()[0]
    return stored.where(F.col("batch") == last).drop("batch").distinct().orderBy(F.col("month").asc_nulls_first())


def sales_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales export of ``data_dir`` into a typed, de-duplicated table; return the table."""
    run = new_run_dir(spark, "sales_stream_ingest")
    source = streamable_path(spark, table_path(data_dir, "sales_records"))
    ingest_sales(spark, source, f"{run}/sales", f"{run}/checkpoint").awaitTermination()
    return read_sales_table(spark, f"{run}/sales")


def sales_stream_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales export of ``data_dir`` into running monthly totals; return the latest totals."""
    run = new_run_dir(spark, "sales_stream_monthly")
    source = streamable_path(spark, table_path(data_dir, "sales_records"))
    monthly_sales_totals(spark, source, f"{run}/totals", f"{run}/checkpoint").awaitTermination()
    return latest_totals(spark, f"{run}/totals")


SALES_STREAM_INGEST_SQL = (
    "SELECT DISTINCT row_id, order_id, "
    "CASE WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
    "THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS order_date, "
    "CASE WHEN regexp_matches(ship_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
    "THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) END AS ship_date, "
    "ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, "
    "product_id, category, sub_category, product_name, sales, quantity, discount, profit FROM sales_records"
)

SALES_STREAM_MONTHLY_SQL = (
    "SELECT CAST(month(CASE WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
    "THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END) AS INTEGER) AS month, "
    "CAST(sum(sales) AS DECIMAL(24,4)) AS total_sales "
    "FROM (SELECT DISTINCT * FROM sales_records) GROUP BY 1 ORDER BY 1 NULLS FIRST"
)
