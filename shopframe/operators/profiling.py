"""Profiles and distributions of a table: shape, per-column counts, numeric
summaries, histogram and box-plot statistics.

Per-column counts come from one aggregation over the whole table (one scan,
one partial row per task) and are turned into one row per column afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from shopframe.functions.parsing import is_missing, present
from shopframe.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
    quantiles_from_counts,
    value_counts_table,
)

QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_COLUMNS = ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and number of columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count"))


def missing_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, non_null, missing, total_rows.

    Missing means NULL, or NaN in a floating column; empty strings are values.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_m{i}").alias("missing"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return (
        counts.select(F.col("_total").alias("total_rows"), F.explode(entries).alias("e"))
        .select(
            "e.position",
            "e.column_name",
            "e.data_type",
            (F.col("total_rows") - F.col("e.missing")).alias("non_null"),
            F.col("e.missing").alias("missing"),
            "total_rows",
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and count of values of every column."""
    return missing_profile(df).select(
        "position", "column_name", "data_type", F.col("non_null").alias("non_null_count")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing cells per column (NULL, or NaN in floating columns)."""
    return missing_profile(df).select("column_name", "missing")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def describe(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric columns.

    NULL and NaN are missing. Statistics are NULL for a column without values;
    the deviation is NULL below two values. With ``exact`` the quartiles
    interpolate between neighbours; otherwise they come from a sketch.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    longs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        present(c, types[c]).cast(DoubleType()).alias("value"),
                    )
                    for c in columns
                ]
            )
        ).alias("e")
    ).select("e.column_name", "e.value")

    moments = df.agg(
        *[
            agg(present(c, types[c]).cast(DoubleType())).alias(f"_{name}{i}")
            for i, c in enumerate(columns)
            for name, agg in (
                ("count", F.count),
                ("mean", F.avg),
                ("std", F.stddev_samp),
                ("min", F.min),
                ("max", F.max),
            )
        ]
    )
    stats = moments.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_count{i}").alias("count"),
                        F.col(f"_mean{i}").alias("mean"),
                        F.col(f"_std{i}").alias("std"),
                        F.col(f"_min{i}").alias("min"),
                        F.col(f"_max{i}").alias("max"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("s")
    ).select("s.*")

    names = ["q25", "q50", "q75"]
    if exact:
        quarts = exact_quantiles(longs, "value", QUARTILES, names, groups=["column_name"])
    else:
        quarts = approx_quantiles(longs, "value", QUARTILES, names, groups=["column_name"], accuracy=accuracy)
    # ``stats`` has one row per column and ``quarts`` at most one, so the join is bounded.
    return stats.join(F.broadcast(quarts), "column_name", "left").select(*DESCRIBE_COLUMNS)


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from the smallest to the largest value, empty bins kept.

    A constant column spans its value +/- 0.5. Edges are
    e_i = lo + i * ((hi - lo) / bins) and e_bins = hi; each bin holds
    e_i <= v < e_(i+1), the last one also v = hi. The edges are computed once
    and compared as literals, so one pass with one partial row per task counts
    every bin. No rows for an input without values.
    """
    v = present(value, df.schema[value].dataType).cast(DoubleType())
    lo, hi, n = df.agg(F.min(v), F.max(v), F.count(v)).first()
    if not n:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    edges = [lo + i * step for i in range(bins)] + [hi]
    index = F.lit(0)
    for i in range(1, bins):
        index = F.when(v >= edges[i], F.lit(i)).otherwise(index)
    counts = df.where(v.isNotNull()).agg(
        *[F.count_if(index == i).alias(f"_c{i}") for i in range(bins)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("bin"),
                F.lit(edges[i]).cast(DoubleType()).alias("lower"),
                F.lit(edges[i + 1]).cast(DoubleType()).alias("upper"),
                F.col(f"_c{i}").alias("count"),
            )
            for i in range(bins)
        ]
    )
    return counts.select(F.explode(rows).alias("b")).select("b.*")


def _fences(q1: float, q3: float, whis: float) -> tuple[float, float]:
    iqr = q3 - q1
    return q1 - whis * iqr, q3 + whis * iqr


def box_stats(df: DataFrame, value: str, whis: float = 1.5, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``value`` (one row).

    A whisker is the furthest data value within its fence (q1 - whis * iqr or
    q3 + whis * iqr), or the quartile itself if that value lies inside the
    box. Outliers are the values strictly beyond the whiskers, which are
    exactly the values beyond the fences. With ``exact`` the input is read
    once: quartiles, whiskers and the outlier count all come from the staged
    table of distinct values and their counts.
    """
    names = ["q1", "median", "q3"]
    if exact:
        counts = value_counts_table(df, value)
        quarts = quantiles_from_counts(counts, QUARTILES, names)
        source, v, weight = counts, F.col("_v"), F.col("_n")
    else:
        quarts = approx_quantiles(df, value, QUARTILES, names, accuracy=accuracy)
        source, v, weight = df, present(value, df.schema[value].dataType).cast(DoubleType()), F.lit(1)
    row = quarts.first()
    if row is None or row["q1"] is None:
        return source.agg(
            *[F.lit(None).cast(DoubleType()).alias(c) for c in ("q1", "median", "q3", "lower_whisker", "upper_whisker")],
            F.lit(0).cast("bigint").alias("outlier_count"),
        )
    q1, median, q3 = row["q1"], row["median"], row["q3"]
    low, high = _fences(q1, q3, whis)
    upper = F.max(F.when(v <= high, v))
    lower = F.min(F.when(v >= low, v))
    return source.agg(
        F.lit(q1).cast(DoubleType()).alias("q1"),
        F.lit(median).cast(DoubleType()).alias("median"),
        F.lit(q3).cast(DoubleType()).alias("q3"),
        F.when(lower > q1, F.lit(q1)).otherwise(lower).alias("lower_whisker"),
        F.when(upper < q3, F.lit(q3)).otherwise(upper).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < low) | (v > high), weight)), F.lit(0)).cast("bigint").alias("outlier_count"),
    )


def outliers(df: DataFrame, value: str, whis: float = 1.5) -> DataFrame:
    """Rows whose ``value`` lies beyond the box-plot whiskers (exact quartiles)."""
    quarts = exact_quantiles(df, value, (0.25, 0.75), ["q1", "q3"]).first()
    if quarts is None or quarts["q1"] is None:
        return df.limit(0)
    low, high = _fences(quarts["q1"], quarts["q3"], whis)
    v = F.col(value)
    return df.where((v < low) | (v > high))
