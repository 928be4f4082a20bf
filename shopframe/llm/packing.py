"""Packing documents into training sequences of a fixed length.

Every document becomes one item of its token ids and an end id; only items
longer than a sequence are cut. Items are placed by the sum-of-squares rule:
an item goes where the sum, over all residual gaps, of the squared number of
open sequences with that gap becomes smallest. That keeps the gaps varied, so
later items find a sequence they fill exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.encoding import encoder, tokenizer_path
from shopframe.llm.memory import small_batches, tidy
from shopframe.llm.staging import stage

#: Items packed together in one task. Each group leaves only its last few sequences partly filled.
GROUP_ITEMS = 25_000
#: Bytes of text that a task hands to Python at once.
BATCH_BYTES = 4 << 20

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, place long"
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def place_items(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each item, by the sum-of-squares rule, longest items first.

    Of equally good gaps the smallest is filled. Lengths must lie between 1 and ``capacity``.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_gap: list[list[int]] = [[] for _ in range(capacity)]
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap; new ones (gap = capacity) aren't counted
    made = 0
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        # By gap from size to capacity: what one sequence more with the gap that stays adds to the
        # sum of squares, less what one sequence fewer with this gap takes from it.
        change = 2 * count[: capacity + 1 - size] + 1
        change[0] = 0
        change[:-1] += np.where(count[size:-1] > 0, 1 - 2 * count[size:-1], np.iinfo(np.int32).max)
        gap = int(change.argmin()) + size
        if gap == capacity:
            number, made = made, made + 1
        else:
            number = with_gap[gap].pop()
            count[gap] -= 1
        sequence[item], offset[item] = number, capacity - gap
        if gap > size:
            with_gap[gap - size].append(number)
            count[gap - size] += 1
    return sequence, offset


@tidy
def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(path).encode, end_id.to_bytes(4, "little")
    # Consecutive places are spread over all groups, so each group gets a mixture of sizes.
    place = TaskContext.get().partitionId() << 32
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encode(text.as_py() or "") + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), place))
                place += 1
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "place"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    One row per piece of a document: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian uint32), ``sequence_id``
    and ``offset`` in the sequence. Documents of up to ``capacity`` ids, the end id included, stay
    whole; longer ones are cut into full sequences and a rest.

    A null or empty text is an item of the end id alone. Repeated rows and rows with a null id are
    packed like any other. No rows give no rows; columns besides the two named are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    with small_batches(docs.sparkSession, BATCH_BYTES):
        pieces = stage(texts.mapInArrow(lambda batches: _pieces(batches, tokenizer, capacity, end_id), _PIECES), "pack-pieces")
    groups = pieces.count() // GROUP_ITEMS + 1

    def pack(key: tuple, items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("place")
        sequence, offset = place_items(items["length"].to_numpy(), capacity)
        return items.assign(sequence_id=key[0] << 32 | sequence, offset=offset).drop(columns="place")

    return pieces.groupBy(F.pmod("place", F.lit(groups)).alias("pack")).applyInPandas(pack, _PLACED)


def packed_ids(docs: DataFrame, placed: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and its ``ids`` in order, from ``pack_documents``' placement.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            out = []
            for text, pieces in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.frombuffer(encode(text.as_py() or "") + end, "<u4")
                for p in pieces.as_py():
                    out.append((p["sequence_id"], p["offset"], ids[p["start"] : p["start"] + p["length"]].tolist()))
            columns = list(zip(*out, strict=True)) or [()] * 3
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["sequence_id", "offset", "part"]
            )

    where = placed.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces")
    )
    parts = docs.join(where, "doc_id").select("text", "pieces")
    return (
        parts.mapInArrow(cut, "sequence_id long, offset long, part array<int>")
        .groupBy("sequence_id")
        .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "part"))), lambda p: p["part"])).alias("ids"))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document of the corpus goes in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
