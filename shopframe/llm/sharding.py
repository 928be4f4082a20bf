"""Cutting a corpus into contiguous shards of nearly equal size.

The documents are put in id order by a range partitioning. Totals of its parts
give every part its global start, so running sums stay within parts and no
task ever orders the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.staging import stage

#: Rows to a part of the range partitioning, on average.
PART_ROWS = 1_000_000


def assign_shards(
    docs: DataFrame, shards: int, overhead: int = 16, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut the documents, in id order, at equal steps of their summed sizes.

    One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus ``overhead``),
    ``text_crc32``, ``shard`` (from 0) and ``slot``, its place in the shard (from 0). A document lies in
    the shard that holds its middle byte, so each shard's size differs from the mean by one document at most.

    A null text counts as empty in the size and has a null checksum. Null ids come first; rows that
    repeat an id, or repeat whole, follow each other and are counted singly. No rows give no rows;
    columns besides the two named are ignored.
    """
    text = F.encode(text_column, "UTF-8")
    sized = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.coalesce(F.octet_length(text_column), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("seen"),  # parts equal ids, however many there are
    )
    sized = stage(sized, "shard-sizes")
    parts = sized.count() // PART_ROWS + 1
    order = ["doc_id", "seen"]
    ranged = stage(
        sized.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "shard-ranges"
    )

    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # One row for each part, a millionth of the corpus' rows: small enough for a single ordered pass.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy(*order)
    running = ranged.join(starts, "part").select(
        "doc_id",
        "size",
        "text_crc32",
        (F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))).alias("upto"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("row"),
        "all_bytes",
    )
    middle = F.col("upto").cast("decimal(38,0)") * 2 - F.col("size")
    shard = F.call_function("div", middle * shards, F.col("all_bytes") * 2).cast("int")
    placed = stage(running.withColumn("shard", shard), "shard-rows")
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> DataFrame:
    """Write ``docs`` (``doc_id`` unique and not null, ``text``) with a folder for each shard; returns the assignment."""
    assigned = assign_shards(docs, shards)
    docs.join(assigned.select("doc_id", "shard"), "doc_id").write.partitionBy("shard").parquet(path)
    return assigned


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in 40 contiguous shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assign_shards(docs, 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
