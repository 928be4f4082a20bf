"""Scores that place each row among all rows, such as fifths by value, without a global sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.workspace import new_run_dir

_VALUE_TYPE = "decimal(24,4)"


def with_scores(df: DataFrame, values: dict[str, Column], steps: int = 5) -> DataFrame:
    """Add one INT column per entry of ``values``: a score from 1 (lowest) to ``steps`` (highest).

    Of n rows, b of them with a strictly lower value, the score is 1 plus the
    whole part of ``steps * b / n``; equal values get equal scores. Values must
    not be NULL and must fit ``decimal(24,4)``. The input is stored once. Its
    distinct values are dealt out by range and counted within each range; what
    leaves the ranges is the lowest value of each score.
    """
    spark = df.sparkSession
    stored, ranges = new_run_dir(spark, "scored-rows"), new_run_dir(spark, "score-ranges")
    df.write.parquet(stored)
    rows = spark.read.schema(df.schema).parquet(stored)

    measures = F.array(
        *[F.struct(F.lit(k).alias("score"), v.cast(_VALUE_TYPE).alias("value")) for k, v in values.items()]
    )
    (
        rows.select(F.inline(measures))
        .groupBy("score", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange("score", "value")
        .withColumn("part", F.spark_partition_id())
        .write.parquet(ranges)
    )
    counts = spark.read.parquet(ranges)
    of_score = Window.partitionBy("score")
    parts = (
        counts.groupBy("score", "part")
        .agg(F.sum("n").alias("in_part"))
        .withColumn("all", F.sum("in_part").over(of_score))
        .withColumn("before", F.sum("in_part").over(of_score.orderBy("part")) - F.col("in_part"))
    )
    upto = Window.partitionBy("score", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumn("upto", F.sum("n").over(upto)).join(F.broadcast(parts), ["score", "part"])
    lower = F.col("before") + F.col("upto") - F.col("n")
    floors = placed.groupBy().agg(
        *[
            F.min(
                F.when((F.col("score") == k) & (lower * steps >= F.col("all") * step), F.col("value"))
            ).alias(f"_{k}_{step}")
            for k in values
            for step in range(1, steps)
        ]
    )

    def reached(name: str, value: Column, step: int) -> Column:
        return F.coalesce(value.cast(_VALUE_TYPE) >= F.col(f"_{name}_{step}"), F.lit(False)).cast("int")

    scores = {k: sum((reached(k, v, step) for step in range(1, steps)), F.lit(1)) for k, v in values.items()}
    return rows.join(F.broadcast(floors)).select(*df.columns, *[score.alias(k) for k, score in scores.items()])
