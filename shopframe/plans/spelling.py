"""One spelling for categories, names, places and statuses that differ only in case, accents or spaces.

Tables are rewritten with each value's common spelling, so that later filters
and totals compare plain text: they are still pushed into the scan and
grouped by hash, which comparing under a collation would prevent.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopframe.sources.tables import read_table, table_path
from shopframe.workspace import new_run_dir

#: The columns of each table whose spellings are unified.
SPELLED_COLUMNS = {
    "listings": ["category"],
    "sales_records": ["region", "category", "segment", "city", "customer_name", "product_name"],
    "shop_customers": ["state"],
    "shop_products": ["category"],
    "shop_orders": ["status"],
}

#: Replaced spellings of a column that every task gets whole; the rows are dealt by value only where there are more.
SENT_SPELLINGS = 200_000


def folded(text: str) -> str:
    """What spellings of one value share: no accents, case, repeated spaces or spaces at the ends."""
    letters = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return re.sub(" +", " ", letters.casefold()).strip(" ")


@F.pandas_udf(StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(folded)


def respell(table: DataFrame, columns: list[str], changed: DataFrame) -> DataFrame:
    """``table`` with values of ``columns`` replaced as the rows of ``changed`` say: ``column_name``, ``value``, ``spelling``.

    A column such as a region has few values. Dealing the rows by them would give most of the table to a few tasks.
    """
    sizes = dict(map(tuple, changed.groupBy("column_name").count().collect()))  # a row for each column
    out = table
    for name in columns:
        if name not in sizes:
            continue
        new = changed.where(F.col("column_name") == name).select(F.col("value").alias(name), F.col("spelling").alias("_spelling"))
        new = F.broadcast(new) if sizes[name] <= SENT_SPELLINGS else new
        out = out.join(new, name, "left").withColumn(name, F.coalesce("_spelling", name)).drop("_spelling")
    return out.select(table.columns)


def unify_spellings(table: DataFrame, columns: list[str], folder: str, target: str) -> DataFrame:
    """Write ``table`` to ``target`` with the values of each of ``columns`` in their most frequent spelling.

    Of equally frequent ones the first in byte order is taken. NULLs, other columns and the number of rows stay.
    One row per column and value: ``column_name``, ``spelling``, its ``variants``, the ``row_count`` of all of them
    and how many rows were ``respelled``. ``folder`` takes the counts of all spellings
    and, beside it, ``folder``-changed the replaced ones.
    """
    spark = table.sparkSession
    cells = table.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("cell")
    ).select("cell.*")
    # Each distinct spelling is folded once, however many rows have it.
    counts = cells.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    counts.withColumn("key", _folded("value")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    values = counts.groupBy("column_name", "key").agg(
        F.min(F.struct((-F.col("rows")).alias("order"), "value"))["value"].alias("spelling"),
        F.count("*").alias("variants"),
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.max("rows")).alias("respelled"),
    )
    changed = counts.join(values.where("variants > 1"), ["column_name", "key"]).where("value != spelling")
    changed.select("column_name", "value", "spelling").write.parquet(f"{folder}-changed")
    respell(table, columns, spark.read.parquet(f"{folder}-changed")).write.parquet(target)
    return values.select("column_name", "spelling", "variants", "row_count", "respelled")


def unify_store_spellings(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the tables of ``SPELLED_COLUMNS`` to ``folder`` with unified spellings; a row per table, column and value."""
    reports = [
        unify_spellings(read_table(spark, data_dir, name), columns, f"{folder}/{name}-spellings", table_path(folder, name))
        .select(F.lit(name).alias("table_name"), "*")
        for name, columns in SPELLED_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def text_spelling_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unify the spellings in the tables of ``data_dir``, written to a new folder, and report every value."""
    return unify_store_spellings(spark, data_dir, new_run_dir(spark, "text_spelling_unify"))
