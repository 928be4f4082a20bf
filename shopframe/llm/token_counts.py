"""Counting the documents of flat token files that have no index.

A flat file is ids of a fixed width, one document after the other, each ended by
a separator id. Files are read in blocks by many tasks; a running sum over the
blocks' separators then gives documents that cross block borders their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.staging import stage

_BLOCKS = "path string, block long, n_ids long, ends array<long>"


def _scan(batches: Iterator[pa.RecordBatch], separator: int, dtype: str, block_bytes: int) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs

    width = np.dtype(dtype).itemsize
    for batch in batches:
        for path, block in zip(*(batch.column(k).to_pylist() for k in range(2)), strict=True):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                data = file.read_at(block_bytes, block * block_bytes)
            ids = np.frombuffer(data, dtype, len(data) // width)
            ends = np.flatnonzero(ids == separator) + 1 + block * (block_bytes // width)
            columns = [([path], pa.string()), ([block], pa.int64()), ([len(ids)], pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(v, t) for v, t in columns), pa.array([ends], pa.list_(pa.int64()))],
                ["path", "block", "n_ids", "ends"],
            )


def count_tokens(
    spark: SparkSession, paths: str | list[str], separator: int, dtype: str = "<u2", block_bytes: int = 16_000_000
) -> DataFrame:
    """The documents in flat token files or folders of them.

    One row per document: ``path``, ``number`` in the file (from 0), ``start`` (ids of the file before it),
    ``n_tokens`` (with the separator) and ``ended`` (false for ids after a file's last separator).

    Separators in a row end documents of one token. Empty files have no documents; bytes after the last
    whole id are left out. ``block_bytes`` must be a multiple of the ids' width.
    """
    sizes = spark.read.format("binaryFile").load(paths).select("path", "length").where("length > 0")
    last = F.floor((F.col("length") - 1) / block_bytes)
    blocks = sizes.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("block"))
    scanned = stage(
        blocks.repartition("path", "block").mapInArrow(lambda b: _scan(b, separator, dtype, block_bytes), _BLOCKS),
        "separator-scan",
    )

    in_file = Window.partitionBy("path").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    totals = scanned.select("path", "block", "n_ids", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    carried = totals.select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last").over(before), F.lit(0)).alias("open_since"),
    )
    ended = (
        scanned.join(carried, ["path", "block"])
        .select("path", "documents_before", "open_since", "ends", F.posexplode("ends").alias("k", "end"))
        .withColumn("start", F.when(F.col("k") == 0, F.col("open_since")).otherwise(F.try_element_at("ends", "k")))
        .select(
            "path",
            (F.col("documents_before") + F.col("k")).alias("number"),
            "start",
            (F.col("end") - F.col("start")).alias("n_tokens"),
            F.lit(True).alias("ended"),
        )
    )
    rests = (
        totals.groupBy("path")
        .agg(F.sum("n").alias("number"), F.coalesce(F.max("last"), F.lit(0)).alias("start"), F.sum("n_ids").alias("n_ids"))
        .where("n_ids > start")
        .select("path", "number", "start", (F.col("n_ids") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
    )
    return ended.unionByName(rests)
