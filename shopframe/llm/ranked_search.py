"""Ranked word search over documents with a K2-treap.

The words of a block of documents form a grid: a row for each word, a column
for each document, and in each filled cell the word's impact there. A quadtree
holds the filled cells. It divides a square only while it has more than one,
and keeps the largest impact of each square. A search goes down the rows of all
its words at once: a first look at the most promising ranges of documents tells
which score is needed, then every range that can still reach it is opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.memory import small_batches, tidy
from shopframe.llm.near_duplicates import weigh
from shopframe.llm.staging import stage
from shopframe.llm.words import split_words, word_bytes

#: Letters, digits and everything beyond ASCII.
WORDS = word_bytes(ascii_letters + digits)
#: About how much text and how many documents make a block; a longer document makes a larger one.
BLOCK_BYTES, BLOCK_DOCS = 1 << 23, 1 << 14
#: Bytes of texts or of the index that a task takes in at once; a larger block comes alone.
TAKEN_BYTES = 1 << 23
#: Text of the questions that are asked together.
ASKED_BYTES = 1 << 20
#: Ranges of documents that the first look keeps for each question, and word places that are followed at once.
FIRST_LOOK, AT_ONCE = 32, 1 << 19

_ORDER = {"null_placement": "at_start"}  # as Spark sorts


def _words(texts: pa.Array):
    return split_words(texts, WORDS, pc.ascii_lower)


@dataclass
class Treap:
    """Squares from the largest down, each level in the order of its quadrants, with the words and documents of the grid."""

    words: np.ndarray  # the word of each row, ascending
    held: np.ndarray  # documents that hold it
    quadrants: np.ndarray  # which of a square's quadrants are filled, a bit each; 0 for a square with one cell
    impacts: np.ndarray  # the largest in each square
    rows: np.ndarray  # of the squares with one cell
    columns: np.ndarray

    TYPES = {"words": "<u8", "held": "<u4", "quadrants": "u1", "impacts": "<u4", "rows": "<u4", "columns": "<u4"}

    @classmethod
    def build(cls, words: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> Treap:
        """The treap of cells (word, column, impact), of which no two share word and column."""
        known, rows, held = np.unique(words, return_inverse=True, return_counts=True)
        height = _height(len(known), int(columns.max()) + 1)
        place = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(place)
        place, impacts, rows, columns = place[order], impacts[order], rows[order], columns[order]
        quadrants, largest, single = [], [impacts.max(keepdims=True)], []
        if len(place) == 1:
            quadrants, single = [np.zeros(1, np.uint8)], [np.zeros(1, np.int64)]
        left = np.arange(len(place) if len(place) > 1 else 0)
        filled = np.ones(1, bool)  # squares of the level above that are divided
        for level in range(height - 1, -1, -1):
            if not len(left):
                break
            square = place[left] >> np.uint64(2 * level)
            first = np.flatnonzero(np.append(True, square[1:] != square[:-1]))
            of = square[first] >> np.uint64(2)
            parents = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            above = np.zeros(len(filled), np.uint8)
            above[filled] = np.bitwise_or.reduceat((1 << (square[first] & np.uint64(3)).astype(np.uint8)).astype(np.uint8), parents)
            quadrants.append(above)
            largest.append(np.maximum.reduceat(impacts[left], first))
            cells = np.diff(np.append(first, len(left)))
            filled = cells > 1
            single.append(left[first[~filled]])
            left = left[np.repeat(filled, cells)]
        if len(place) > 1:
            quadrants.append(np.zeros(len(filled), np.uint8))
        at = np.concatenate(single)
        values = (known, held, np.concatenate(quadrants), np.concatenate(largest), rows[at], columns[at])
        return cls(*(np.asarray(v).astype(t) for v, t in zip(values, cls.TYPES.values(), strict=True)))


def _height(rows: int, columns: int) -> int:
    """How often the grid's square is halved."""
    return max(rows - 1, columns - 1, 1).bit_length()


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers with a gap after each."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


#: How many of the quadrants before each one are filled.
_BEFORE = np.array([[bin(filled & ((1 << q) - 1)).count("1") for q in range(4)] for filled in range(16)])


class Search:
    """Follows rows of a treap from its largest square to single documents."""

    def __init__(self, treap: Treap):
        self._quadrants, self._impacts = treap.quadrants, treap.impacts.astype(float)
        self._first = 1 + np.cumsum(_BEFORE[treap.quadrants, 3] + (treap.quadrants >> 3))
        self._first = np.append(1, self._first[:-1])
        single = np.cumsum(treap.quadrants == 0) - 1
        self._row, self._column = treap.rows[single].astype(np.int64), treap.columns[single].astype(np.int64)
        self._height = _height(len(treap.words), int(treap.columns.max()) + 1)

    def best(self, asks: np.ndarray, rows: np.ndarray, weights: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """Question, document and score of the ``k`` best documents that score ``least`` or more, ties to the first.

        ``asks``, ``rows`` and ``weights`` list the words of the questions, which are numbered from 0.
        """
        who, _, score = self._descend(asks, rows, weights, least, FIRST_LOOK)
        order = np.lexsort((-score, who))
        rank = _rank(who[order])
        enough = order[rank == k - 1]
        least = least.copy()
        least[who[enough]] = np.maximum(least[who[enough]], score[enough])
        who, document, score = self._descend(asks, rows, weights, least, None)
        order = np.lexsort((document, -score, who))
        order = order[_rank(who[order]) < k]
        return who[order], document[order], score[order]

    def _descend(self, asks, rows, weights, least, most):
        """Question, document and score of documents; ``most`` bounds the ranges that a question keeps on each level."""
        who, start = np.arange(len(least)), np.zeros(len(least), np.int64)  # of each range of documents
        of, square = asks, np.zeros(len(asks), np.int64)  # the range of each followed word, and where it stands
        for level in range(self._height - 1, -1, -1):
            filled, single = self._quadrants[square], self._quadrants[square] == 0
            halves = []
            for half in range(2):
                quadrant = (rows >> level & 1) * 2 + half
                inside = np.where(single, self._column[square] >> level & 1 == half, filled >> quadrant & 1 == 1)
                at = np.flatnonzero(inside)
                below = np.where(single[at], square[at], self._first[square[at]] + _BEFORE[filled[at], quadrant[at]])
                other = (self._quadrants[below] == 0) & (self._row[below] != rows[at])  # a single cell of another word
                halves.append((at[~other], below[~other], half))
            at, square = (np.concatenate([h[k] for h in halves]) for k in range(2))
            of = np.concatenate([of[h[0]] * 2 + h[2] for h in halves])
            rows, weights = rows[at], weights[at]
            bound = np.bincount(of, weights * self._impacts[square], 2 * len(who))
            who, start = np.repeat(who, 2), np.repeat(start, 2)
            start[1::2] += 1 << level
            kept = (bound > 0) & (bound >= least[who])
            if most is not None:
                open_ = np.flatnonzero(kept)
                order = open_[np.lexsort((-bound[open_], who[open_]))]
                kept[order[_rank(who[order]) >= most]] = False
            stays = kept[of]
            of = (np.cumsum(kept) - 1)[of[stays]]
            rows, weights, square = rows[stays], weights[stays], square[stays]
            who, start, bound = who[kept], start[kept], bound[kept]
        return who, start, bound


def _rank(sorted_keys: np.ndarray) -> np.ndarray:
    """The place of each row among those of its key."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64)
    first = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
    return np.arange(len(sorted_keys)) - np.repeat(first, np.diff(np.append(first, len(sorted_keys))))


@tidy
def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.concatenate([np.diff(w.bounds) for w in _words(batch.column(0))] or [np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_pydict({"documents": [int((sizes > 0).sum())], "words": [int(sizes.sum())]})


@dataclass
class Index:
    """Blocks of documents with their treaps, and the numbers that impacts are made from."""

    blocks: DataFrame
    documents: int
    words: int


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Index:
    """The search index of all documents, written block by block.

    Null texts and texts without words have no place in it. Repeated rows are documents of their own. A long
    text is indexed whole; it may make a block of its own. Columns besides the two named are ignored.
    """
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    with small_batches(docs.sparkSession, TAKEN_BYTES):
        counted = named.select("text").mapInArrow(_count, "documents long, words long").agg(F.sum("documents"), F.sum("words")).first()
    documents, words = (int(n or 0) for n in counted)
    id_type = dict(named.dtypes)["id"]

    def block(ids: list[pa.Array], cells: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        every = pa.concat_arrays(ids)
        order = pc.sort_indices(pa.table([every], ["id"]), [("id", "ascending")], **_ORDER).to_numpy()
        column = np.empty(len(order), np.int64)
        column[order] = np.arange(len(order))
        word, owner, impact = (np.concatenate([c[k] for c in cells]) for k in range(3))
        treap = Treap.build(word, column[owner], impact)
        listed = pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), every.take(pa.array(order)))
        parts = [pa.array([getattr(treap, name).tobytes()], pa.binary()) for name in Treap.TYPES]
        return pa.RecordBatch.from_arrays([listed, *parts], ["ids", *Treap.TYPES])

    @tidy
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, cells, size, rows = [], [], 0, 0
        for batch in batches:
            for piece in _words(batch.column(1)):
                lengths = np.diff(piece.bounds)
                filled = np.flatnonzero(lengths)
                if not len(filled):
                    continue
                if rows and (size + len(piece.data) > BLOCK_BYTES or rows + len(filled) > BLOCK_DOCS):
                    yield block(ids, cells)
                    ids, cells, size, rows = [], [], 0, 0
                word, owner, times = weigh(piece.hashes, piece.bounds)
                times = times.astype(np.int64)
                damping = 75 + 25 * lengths * documents // words
                impact = 1_000_000_000 * times // (1000 * times + 12 * damping[owner])
                cells.append((word, rows + np.searchsorted(filled, owner), impact))
                ids.append(batch.column(0).take(pa.array(piece.first_row + filled)))
                size, rows = size + len(piece.data), rows + len(filled)
        if rows:
            yield block(ids, cells)

    schema = f"ids array<{id_type}>, " + ", ".join(f"{name} binary" for name in Treap.TYPES)
    with small_batches(docs.sparkSession, TAKEN_BYTES):
        return Index(stage(named.mapInArrow(build, schema), "search-index", held_bytes=TAKEN_BYTES), documents, words)


def _asked(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the questions, as many at a time as ASKED_BYTES allows."""
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        if ids and size + len(row["text"] or "") > ASKED_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row["id"])
        texts.append(row["text"] or "")
        size += len(texts[-1])
    if ids:
        yield ids, texts


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The columns of each block, the treap's as arrays."""
    for batch in batches:
        for k in range(len(batch)):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            yield {n: np.frombuffer(v.as_buffer(), Treap.TYPES[n]) if n in Treap.TYPES else v.values for n, v in row.items()}


def _among(sorted_words: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``words`` stand in ``sorted_words``, and which of them do."""
    at = np.minimum(np.searchsorted(sorted_words, words), max(len(sorted_words) - 1, 0))
    return at, sorted_words[at] == words if len(sorted_words) else np.zeros(len(words), bool)


def _search(index: Index, asks: np.ndarray, words: np.ndarray, times: np.ndarray, asked: int, k: int) -> DataFrame:
    """``ask``, ``doc_id`` and ``score`` of the best documents of each block, for questions numbered from 0."""
    known = np.unique(words)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _read(batches):
            at, there = _among(known, block["words"])
            yield pa.RecordBatch.from_pydict({"word": at[there], "held": block["held"][there].astype(np.int64)})

    held = np.zeros(len(known), np.int64)
    for row in index.blocks.select("words", "held").mapInArrow(hold, "word long, held long").groupBy("word").agg(F.sum("held")).collect():
        held[row[0]] = row[1]
    weight = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1))) for n in held.tolist()], float)
    weights = times * weight[np.searchsorted(known, words)]

    @tidy
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _read(batches):
            ids = block.pop("ids")
            treap = Treap(**block)
            rows, there = _among(treap.words, words)
            there &= weights > 0
            who, row, value = asks[there], rows[there], weights[there]
            finder = Search(treap)
            # Neighbouring questions go together, as long as the documents with their words aren't too many.
            group = np.cumsum(treap.held[row].astype(np.int64)) // AT_ONCE
            starts = np.unique(who[np.flatnonzero(np.diff(group, prepend=-1))])
            for start, stop in zip(starts, [*starts[1:], asked], strict=True):
                part = slice(*np.searchsorted(who, [start, stop]))
                found = finder.best(who[part] - start, row[part], value[part], k, np.zeros(stop - start))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[0] + start), ids.take(pa.array(found[1])), pa.array(found[2].astype(np.int64))], ["ask", "doc_id", "score"]
                )

    id_type = index.blocks.schema["ids"].dataType.elementType.simpleString()
    return index.blocks.mapInArrow(search, f"ask long, doc_id {id_type}, score long")


def search_documents(index: Index, items: DataFrame, k: int = 20, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item, of those that score above 0.

    One row for each: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Rare words weigh more, repeated
    words of an item count again, and a word's occurrences in a document count less the longer it is. Equal
    scores go by document id.

    Items that are equal in id and text count once. An item without words, as a null text, finds nothing. Items
    are asked in turns of ASKED_BYTES, so their number doesn't matter for memory, but each turn reads the index.
    """
    spark = items.sparkSession
    id_type = dict(items.dtypes)[id_column]
    items = items.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).distinct()
    turns = []
    for ids, texts in _asked(items):
        pieces = [(w.first_row, *weigh(w.hashes, w.bounds)) for w in _words(pa.array(texts, pa.string()))]
        words, times = (np.concatenate([p[c] for p in pieces]) for c in (1, 3))
        asks = np.concatenate([p[0] + p[2] for p in pieces])
        found = _search(index, asks, words, times, len(ids), k)
        best = Window.partitionBy("ask").orderBy(F.desc("score"), F.asc("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        with small_batches(spark, TAKEN_BYTES):
            ranked = stage(ranked, "search-results")
        named = spark.createDataFrame(list(enumerate(ids)), f"ask long, item_id {id_type}")
        turns.append(ranked.join(F.broadcast(named), "ask").select("item_id", "rank", "doc_id", "score"))
    if not turns:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id {index.blocks.schema['ids'].dataType.elementType.simpleString()}, score long")
    return reduce(DataFrame.union, turns)


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark question."""
    index = build_index(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return search_documents(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
