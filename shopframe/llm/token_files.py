"""Token ids of a corpus in compressed, randomly readable files.

The files are Parquet, so Spark commits them whole and reads them from any
store. A row is a shard of whole documents in id order: their ids as a Re-Pair
grammar (``grammar``), and where each document starts. Symbols are stored as two
planes, their low 16 bits and the rest, which the page compression packs well.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.encoding import encoder, tokenizer_path
from shopframe.llm.grammar import Grammar, compress, expand
from shopframe.workspace import new_run_dir

#: Text bytes to a task, and ids to a shard, beyond which no further document joins either.
TASK_BYTES, SHARD_IDS = 64_000_000, 500_000

FILE_SCHEMA = (
    "part int, shard int, doc_ids array<long>, lengths array<long>, base int, "
    "symbols_low binary, symbols_high binary, rules binary, rule_lengths binary"
)
_NAMES = [field.split()[0] for field in FILE_SCHEMA.split(", ")]


def _write_shard(part: int, shard: int, doc_ids: list, texts: list[bytes], base: int) -> pa.RecordBatch:
    g = compress(np.frombuffer(b"".join(texts), "<u4"), base)
    values = [
        part,
        shard,
        doc_ids,
        [len(t) // 4 for t in texts],
        base,
        (g.symbols & 0xFFFF).astype("<u2").tobytes(),
        (g.symbols >> 16).astype("<u2").tobytes(),
        g.rules.astype("<u4").tobytes(),
        g.lengths.astype("<u4").tobytes(),
    ]
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], _NAMES)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    vocabulary: int = 50_257,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every text, end it with ``end_id`` and write the ids to ``path``, in id order.

    A null or empty text is its end id alone. Null ids come first and repeated rows are all written.
    ``vocabulary`` is the number of ids that exist. Columns besides the two named are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        part, shard, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = to_ids(text.as_py() or "") + end
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids) // 4
                if size >= SHARD_IDS:
                    yield _write_shard(part, shard, doc_ids, texts, vocabulary)
                    shard, doc_ids, texts, size = shard + 1, [], [], 0
        if texts:
            yield _write_shard(part, shard, doc_ids, texts, vocabulary)

    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    tasks = (columns.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES + 1
    # The hash parts equal ids, so that no number of repeats ends in one task.
    ordered = columns.repartitionByRange(tasks, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


def _grammar(row: dict) -> Grammar:
    low, high = (np.frombuffer(row[f"symbols_{k}"], "<u2").astype(np.uint32) for k in ("low", "high"))
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    return Grammar(row["base"], rules, np.frombuffer(row["rule_lengths"], "<u4"), low | high << np.uint32(16))


def document_ids(row: dict, number: int) -> np.ndarray:
    """The ids of the shard's document ``number`` (from 0), decoded alone."""
    start = sum(row["lengths"][:number])
    return expand(_grammar(row), start, start + row["lengths"][number])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids_crc32``.

    The checksum is of the decoded ids as little-endian uint32.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = expand(_grammar(row)).astype("<u4").tobytes()
                lengths = np.array(row["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                sums = [zlib.crc32(ids[4 * a : 4 * (a + n)]) for a, n in zip(starts.tolist(), row["lengths"], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(sums), pa.int32()),
                        pa.array([row["shard"]] * len(sums), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts),
                        pa.array(lengths),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "shard", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # A row for each shard of half a million ids: few enough for one running sum.
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    starts = files.select("part", "shard", size.alias("size")).select(
        "part", "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start")
    )
    return (
        files.mapInArrow(decode, "part int, shard int, doc_id long, within long, n_tokens long, ids_crc32 long")
        .join(starts, ["part", "shard"])
        .select("doc_id", (F.col("shard_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and index its documents from them."""
    path = new_run_dir(spark, "token-files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_index(spark, path)
