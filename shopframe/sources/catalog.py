"""Catalog tables: importing the sales export as a typed table of a database,
and counting the rows of every store table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.parsing import us_date
from shopframe.sources.csv import read_csv_table
from shopframe.sources.schemas import SALES_RECORDS, STORE_TABLES
from shopframe.sources.tables import read_table
from shopframe.workspace import new_run_dir


def typed_sales(export: DataFrame) -> DataFrame:
    """The sales export with ``order_date`` and ``ship_date`` as DATE (M/d/yyyy, else NULL)."""
    return export.withColumns({"order_date": us_date("order_date"), "ship_date": us_date("ship_date")})


def import_sales(
    spark: SparkSession, export: DataFrame, database: str, location: str, table: str = "sales"
) -> DataFrame:
    """Create ``database`` at ``location`` and store the typed export as ``database.table``.

    Every row is kept, re-imported copies included; text is stored as read.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    typed_sales(export).write.option("path", f"{location}/{table}").saveAsTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def import_sales_csv(
    spark: SparkSession, path: str, database: str, location: str, table: str = "sales", multi_line: bool = True
) -> DataFrame:
    """Import a headered CSV sales export into ``database.table`` with real dates.

    The export is read with the declared sales schema (text first, then cast),
    so no type is inferred from the file.
    """
    export = read_csv_table(spark, path, SALES_RECORDS, multi_line=multi_line)
    return import_sales(spark, export, database, location, table)


def sales_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the sales export of ``data_dir`` into a new sales database of this run."""
    run = new_run_dir(spark, "sales_import")
    database = "sales_db_" + run.rsplit("-", 1)[-1]
    return import_sales(spark, read_table(spark, data_dir, "sales_records"), database, run)


SALES_IMPORT_SQL = (
    "SELECT row_id, order_id, "
    "CASE WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
    "THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS order_date, "
    "CASE WHEN regexp_matches(ship_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
    "THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) END AS ship_date, "
    "ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, "
    "product_id, category, sub_category, product_name, sales, quantity, discount, profit FROM sales_records"
)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store table with its row count (copies included).

    Counting reads no column data from Parquet, only row-group row counts.
    """
    parts = [
        read_table(spark, data_dir, name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in STORE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Each table of a catalog ``database`` with its row count.

    Table names come from the catalog (a metadata call); the counts run as one
    Spark job over all tables.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    parts = [
        spark.table(f"{database}.{name}").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in names
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in STORE_TABLES
)
