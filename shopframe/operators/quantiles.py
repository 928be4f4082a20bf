"""Quantiles that scale: exact ones by distributed rank selection, approximate ones
by mergeable sketches.

Spark's exact ``percentile`` keeps every value of a group in one buffer on one
task. ``exact_quantiles`` instead

1. counts each distinct value (partial aggregation, so a value repeated on a
   large share of the rows is one row per task) and stages that table in the
   shared work folder; this is the only pass over the input,
2. range-partitions the distinct values, about a million to a range, and writes
   them with their range's number, which cuts the lineage and fixes the
   assignment for every later step, even if a task is re-run,
3. sums the rows of each range, which tells the ranges with the wanted ranks,
4. ranks values with a running sum only inside those ranges.

Quantiles interpolate linearly: sort the n values, q_p lies at 0-based
position (n - 1) p between its two neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shopframe.workspace import new_run_dir

# Distinct values ranked by one task.
RANGE_VALUES = 1_000_000


def _values(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    v = F.col(value).cast(DoubleType())
    return df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))


def _interpolate(lo, hi, frac):
    """lo + (hi - lo) * frac, and exactly lo when both neighbours are equal."""
    return F.when(lo == hi, lo).otherwise(lo + (hi - lo) * frac)


def value_counts_table(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Stage the distinct non-missing values of ``value`` per group with their row counts.

    This is the only pass over the input: partial aggregation collapses a
    value repeated on many rows to one row per task, and the result is
    written to the shared work folder and read back, so every later step
    reads this (usually much smaller) table instead of recomputing the input.
    Columns: the groups, ``_v`` (DOUBLE) and ``_n`` (row count).
    """
    spark = df.sparkSession
    groups = list(groups)
    counts = _values(df, value, groups).groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_n"))
    staged = new_run_dir(spark, "value-counts")
    counts.write.parquet(staged)
    return spark.read.parquet(staged)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    groups: Sequence[str] = (),
    range_values: int = RANGE_VALUES,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group.

    Returns one row per group that has at least one non-missing value, with
    the group columns and one DOUBLE column per name in ``names``.
    """
    counts = value_counts_table(df, value, groups)
    return quantiles_from_counts(counts, probs, names, groups, range_values)


def quantiles_from_counts(
    counts: DataFrame,
    probs: Sequence[float],
    names: Sequence[str],
    groups: Sequence[str] = (),
    range_values: int = RANGE_VALUES,
) -> DataFrame:
    """Exact interpolated quantiles from a staged value-counts table (see ``value_counts_table``)."""
    spark = counts.sparkSession
    groups = list(groups)
    staged = new_run_dir(spark, "quantiles")
    (
        counts.repartitionByRange(counts.count() // range_values + 1, *groups, "_v")
        .withColumn("_part", F.spark_partition_id())
        .write.parquet(staged)
    )
    values = spark.read.parquet(staged)

    # One row per group and range: the rows before it and the group's rows.
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy(*groups, "_part").agg(F.sum("_n").alias("_rows"))
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).withColumn(
        "_total", F.sum("_rows").over(Window.partitionBy(*groups))
    )
    positions = [(F.col("_total") - 1) * F.lit(float(p)) for p in probs]
    wanted = F.lit(False)
    for pos in positions:
        for rank in (F.floor(pos) + 1, F.ceil(pos) + 1):
            wanted = wanted | ((F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_rows")))
    keys = [*groups, "_part"]
    ranges = ranges.where(wanted).select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_before", "_total")

    same = F.lit(True)
    for k in keys:
        same = same & values[k].eqNullSafe(ranges[f"_of_{k}"])
    upto = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.join(ranges, same).withColumn("_cum", F.col("_before") + F.sum("_n").over(upto))

    def at(rank):
        return F.max(F.when((F.col("_cum") - F.col("_n") < rank) & (rank <= F.col("_cum")), F.col("_v")))

    found = ranked.groupBy(*groups).agg(
        *[at(F.floor(pos) + 1).alias(f"_lo{qi}") for qi, pos in enumerate(positions)],
        *[at(F.ceil(pos) + 1).alias(f"_hi{qi}") for qi, pos in enumerate(positions)],
        *[F.max(pos - F.floor(pos)).alias(f"_frac{qi}") for qi, pos in enumerate(positions)],
    )
    quantiles = [_interpolate(*(F.col(f"_{part}{qi}") for part in ("lo", "hi", "frac"))) for qi in range(len(probs))]
    return found.select(*groups, *[q.alias(name) for q, name in zip(quantiles, names)])


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    groups: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch (one pass, no sort).

    Each result is a value of the column whose rank is within n / accuracy of
    the exact rank; there is no interpolation.
    """
    qs = F.percentile_approx("_v", list(probs), accuracy)
    out = _values(df, value, groups).groupBy(*groups).agg(qs.alias("_qs"))
    return out.select(*groups, *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)])
