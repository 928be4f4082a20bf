"""Grouped totals, rankings and counts.

Every aggregate here is decomposable (sum, count, min, max), so Spark runs a
partial aggregation before the shuffle and a key holding a large share of the
rows costs one partial row per task, not one task holding all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as DOUBLE: the exact (decimal) sum divided by the count.

    Spark's ``avg`` of a decimal rounds to a fixed scale first; this keeps the
    sum exact and only rounds once, in the final division.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(DoubleType()) / F.count(col)


def row_count(df: DataFrame, name: str) -> DataFrame:
    """One row with the number of rows of ``df`` in column ``name``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def top_by_total(df: DataFrame, key: str, measure: str, k: int, total: str) -> DataFrame:
    """The ``k`` groups of ``key`` with the largest exact sum of ``measure``.

    NULL totals rank last, ties go to the smaller key. Spark plans the
    ordered limit as a per-partition top-k merged on one task
    (TakeOrderedAndProject), so no global sort runs.
    """
    return (
        df.groupBy(key)
        .agg(F.sum(measure).alias(total))
        .orderBy(F.col(total).desc_nulls_last(), F.col(key).asc_nulls_first())
        .limit(k)
    )


def value_counts(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their row counts (ties by value)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(key).asc_nulls_first())
        .limit(k)
    )


def repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str) -> DataFrame:
    """Key values found on more than one row, with the number of rows carrying each."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def split_count(df: DataFrame, c: str, value, hit: str, miss: str) -> DataFrame:
    """One row: rows whose ``c`` equals ``value``, and rows whose non-NULL ``c`` differs.

    A NULL ``c`` counts on neither side. Sums of 1/0 flags rather than
    ``count_if``, so an empty input gives NULL on both sides, as SQL's SUM does.
    """
    col = F.col(c)
    return df.agg(
        F.sum(F.when(col == value, 1).otherwise(0)).cast("bigint").alias(hit),
        F.sum(F.when(col != value, 1).otherwise(0)).cast("bigint").alias(miss),
    )


def monthly_totals(df: DataFrame, date: Column, measure: str, total: str) -> DataFrame:
    """Exact total of ``measure`` per calendar month number, all years merged.

    Rows without a date form one group with month NULL, listed first.
    """
    return (
        df.groupBy(F.month(date).alias("month"))
        .agg(F.sum(measure).alias(total))
        .orderBy(F.col("month").asc_nulls_first())
    )
