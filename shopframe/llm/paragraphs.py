"""Removing passages that repeat across documents.

Texts are cut into pieces where their wording says so, not where lines end: a
piece begins at a run of three words whose hash is the least within BORDER
words. Anchors, runs of ANCHOR words, are added so densely that every shared
run of REACH + ANCHOR words has one. Pieces and anchors that several documents
have are compared with the first place that has them, word by word to both
sides, so that a passage is found from its first to its last word. Changed words
between or beside equal runs count as part of a passage that is alike as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.memory import tidy
from shopframe.llm.staging import discard, stage
from shopframe.llm.words import Words, mix, shingles, split_words

#: Words on either side that fix a border, so that pieces have 13 words on average and over BORDER at least.
BORDER = 6
#: Words of an anchor. Of any REACH anchors in a row one is chosen, so a passage goes on for fewer words than that after its last.
ANCHOR, REACH = 13, 26
#: Least similarity of five-word runs across changed words, and least number of equal words beyond one.
SIMILARITY, BEYOND = 0.8, 3
#: Words of the shortest passage that counts as one. Shorter repeats are mostly common phrases.
LEAST_WORDS = 50
#: Ties within so many words are passed over, except every seventh, so that a repeated word isn't all anchors.
_TIES = 5

#: Odd factors for the words of a run.
_FACTORS = [np.uint64(0x9E3779B97F4A7C15 * (2 * k + 1) % (1 << 64)) for k in range(2)]
_SIDES = ["before", "before_at", "after", "after_at"]


def paragraph_words(words: Words) -> np.ndarray:
    """The first word of each piece. Texts begin one of their own; words are those of ``split_words``."""
    h, texts = words.hashes, words.bounds[:-1][np.diff(words.bounds) > 0]
    padded = np.concatenate([h, np.zeros(2, np.uint64)])
    runs = mix(padded[:-2] + padded[1:-1] * _FACTORS[0] + padded[2:] * _FACTORS[1])
    around = np.pad(runs, BORDER, constant_values=np.iinfo(np.uint64).max)
    least = sliding_window_view(around, 2 * BORDER + 1).min(axis=1) if len(runs) else runs
    # Of equal runs the first counts, so that one repeated word isn't all borders.
    earlier = sliding_window_view(around[: len(runs) + BORDER - 1], BORDER).min(axis=1) if len(runs) else runs
    return np.union1d(np.flatnonzero((runs == least) & (earlier > runs)), texts)


def _of_windows(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or largest of every ``size`` values in a row."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values, span = choose(values[:-step], values[step:]), span + step
    return values


def anchor_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of each anchor: the runs of least hash among any REACH in a row of a text."""
    count = len(words.hashes)
    padded, runs = np.concatenate([words.hashes, np.zeros(ANCHOR - 1, np.uint64)]), np.zeros(count, np.uint64)
    for k in range(ANCHOR):
        runs = (runs + padded[k : k + count]) * _FACTORS[0]
    place = np.arange(count)
    # Runs that leave their text are 0, which keeps windows that touch them from choosing any.
    runs = np.where(place + ANCHOR <= np.repeat(words.bounds[1:], np.diff(words.bounds)), mix(runs) | np.uint64(1), np.uint64(0))
    least = _of_windows(np.minimum, np.pad(runs, REACH - 1), REACH)
    chosen = (runs > 0) & (runs == _of_windows(np.maximum, least, REACH))
    tied = np.zeros(count, bool)
    for k in range(1, _TIES + 1):
        tied[k:] |= runs[k:] == runs[:-k]
    at = np.flatnonzero(chosen & (~tied | (place % 7 == 0)))
    return at, runs[at]


@tidy
def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces and anchors of ``row``, ``text``, by word numbers; pieces of up to BORDER words are left out."""
    for batch in batches:
        for words in split_words(batch.column(1), lower=pc.ascii_lower):
            if not len(words.hashes):
                continue
            first = paragraph_words(words)
            stop = np.append(first[1:], len(words.hashes))
            runs, bounds = shingles(Words(0, np.append(first, len(words.hashes)), words.hashes, *[words.starts] * 4))
            content, long = np.add.reduceat(mix(runs), bounds[:-1]), stop - first > BORDER
            anchors, hashes = anchor_words(words)
            first, stop = np.concatenate([first[long], anchors]), np.concatenate([stop[long], anchors + ANCHOR])
            text = np.searchsorted(words.bounds, first, "right") - 1
            places = [pa.array((x - words.bounds[text]).astype(np.int32)) for x in (first, stop)]
            content = pa.array(np.concatenate([content[long], hashes]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text + words.first_row)), *places, content], ["row", "first", "stop", "content"])


@tidy
def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each of a text's ``spans``: its bytes, and hashes and bytes of up to REACH words on either side, nearest first."""
    for batch in batches:
        spans = batch.column(3)
        sizes = pc.list_value_length(spans).to_numpy()
        ends, fields = np.concatenate([[0], np.cumsum(sizes)]), spans.flatten().flatten()
        firsts, stops = (f.to_numpy() for f in fields)
        for words in split_words(batch.column(2), lower=pc.ascii_lower):
            rows = np.arange(words.first_row, words.first_row + len(words.bounds) - 1)
            part = slice(ends[rows[0]], ends[rows[-1] + 1])
            text = np.repeat(rows - words.first_row, sizes[rows])
            low, high, zero = words.bounds[text], words.bounds[text + 1], words.offsets[text]
            first, stop = firsts[part] + low, stops[part] + low
            short, sides = words.hashes.astype(np.uint32).view(np.int32), []
            for at, edge in ((first[:, None] - 1 - np.arange(REACH), words.starts), (stop[:, None] + np.arange(REACH), words.ends)):
                inside = (at >= low[:, None]) & (at < high[:, None])
                bounds = np.concatenate([[0], np.cumsum(inside.sum(axis=1))]).astype(np.int32)
                places = (edge[np.where(inside, at, 0)] - zero[:, None])[inside] if len(at) else np.zeros(0)
                sides += [pa.ListArray.from_arrays(bounds, v) for v in (short[at[inside]], places.astype(np.int32))]
            take = pa.array(text + words.first_row)
            spot = [words.starts[first] - zero, words.ends[stop - 1] - zero]
            columns = [batch.column(0).take(take), batch.column(1).take(take), pa.array(firsts[part]), pa.array(stops[part])]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, spot), *sides], ["doc_id", "row", "first", "stop", "start", "end", *_SIDES])


def _row(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column), F.col(text_column))


def _joined(spans: DataFrame, *keys: str) -> DataFrame:
    """``spans`` with ``begin``: where the chain of touching or overlapping spans, equal in ``keys``, begins."""
    order = Window.partitionBy(*keys).orderBy("first", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("first") > reached), F.col("first"))
    chain = F.last("opens", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return spans.withColumn("opens", opens).withColumn("begin", chain).drop("opens")


def _agreeing(one: str | Column, other: str | Column) -> Column:
    """How many words two lists of hashes share before the first that differs."""
    differs = F.array_position(F.zip_with(one, other, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(one)).otherwise(differs - 1).cast("int")


def _alike(equal: Column, changed: Column) -> Column:
    """Whether two runs of ``equal`` words in all are alike with what parts them: ``changed`` words of both texts."""
    return equal - 8 >= SIMILARITY * (equal + changed)


def _past_a_change(one: str, other: str, agreed: str) -> Column:
    """Words of ``one`` that belong to a passage which goes on after a word was replaced, added or left out."""
    reached = [F.col(agreed)]
    for own, others in ((1, 1), (1, 0), (0, 1)):
        more = _agreeing(F.slice(one, F.col(agreed) + own + 1, REACH), F.slice(other, F.col(agreed) + others + 1, REACH))
        alike = _alike(F.expr("left + stop - first + right") + more, F.lit(own + others))
        reached.append(F.when((more >= BEYOND) & alike, F.col(agreed) + own + more))
    return F.greatest(*reached)


def _long_enough(removed: DataFrame, least_words: int) -> DataFrame:
    """The spans that cover ``least_words`` or more of a text, alone or with others that touch them."""
    whole = {"first": F.expr("first - own_left"), "stop": F.expr("stop + own_right"), "span": F.struct("first", "stop")}
    chained = _joined(removed.withColumns(whole), "row")
    covered = F.max("stop").over(Window.partitionBy("row", "begin")) - F.col("begin")
    long = chained.withColumn("covered", covered).where(F.col("covered") >= least_words)
    return long.withColumns({"first": F.col("span")["first"], "stop": F.col("span")["stop"]}).select(removed.columns)


def repeated_paragraphs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """Passages of ``least_words`` or more that several documents have, word for word or nearly.

    One row per passage and place: ``doc_id``, ``row`` (a hash of id and text), ``start`` and ``length`` in bytes
    of UTF-8, ``group_id`` and ``removed``, false for the one of each group that stays. Where a document shares
    neighbouring passages with different others, its places may overlap, and what stays for one group may go with
    a longer passage that stays elsewhere.

    Of passages of REACH + ANCHOR - 1 words or more every one is found, from its first to its last word, and of
    shorter ones many. Changed words go with the equal runs around them if the five-word runs of both texts have a
    Jaccard similarity of 0.8 or more there. Case and punctuation don't count. Repeats within one document alone, passages of up to BORDER
    words, and null or empty texts are never reported. Rows that repeat id and text count as one document. Other
    columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), _row(id_column, text_column).alias("row"), F.col(text_column).alias("text")
    ).where("text IS NOT NULL")
    id_type = dict(texts.dtypes)["doc_id"]
    every = stage(
        texts.select("row", "text").mapInArrow(_pieces, "row long, first int, stop int, content long"), "passage-pieces"
    )
    # Least and largest numbers are found without sorting; most pieces are in one text alone and go here.
    several = every.groupBy("content").agg(F.min("row").alias("kept_row"), F.max("row").alias("last_row")).where("kept_row != last_row")
    pieces = stage(every.join(several.drop("last_row"), "content"), "passage-shared")
    discard(every)
    kept = (
        pieces.where("row = kept_row")
        .groupBy("content", "kept_row")
        .agg(F.min(F.struct("first", "stop")).alias("kept"))
        .select("content", "kept_row", "kept.first", "kept.stop")
    )
    kept = _joined(kept, "kept_row").select(
        "content", "kept_row", F.col("first").alias("kept_first"), F.xxhash64("kept_row", "begin").alias("group_id")
    )
    # Pieces side by side that are kept side by side make one span.
    place = ["row", "kept_row", "shift", "group_id"]
    shared = pieces.drop("kept_row").join(kept, "content").withColumn("shift", F.col("first") - F.col("kept_first"))
    spans = stage(
        _joined(shared.select(*place, "first", "stop").distinct(), "row", "kept_row", "shift")
        .groupBy(*place, F.col("begin").alias("first"))
        .agg(F.max("stop").alias("stop"))
        .withColumn("removed", (F.col("row") != F.col("kept_row")) | (F.col("shift") != 0)),
        "passage-spans",
    )
    discard(pieces)

    there = spans.where("removed").selectExpr("kept_row AS row", "first - shift AS first", "stop - shift AS stop")
    wanted = spans.select("row", "first", "stop").union(there).distinct()
    wanted = wanted.groupBy("row").agg(F.collect_list(F.struct("first", "stop")).alias("spans"))
    around = stage(
        texts.join(wanted, "row")
        .dropDuplicates(["row"])
        .select("doc_id", "row", "text", "spans")
        .mapInArrow(
            _surroundings,
            f"doc_id {id_type}, row long, first int, stop int, start long, end long, "
            "before array<int>, before_at array<int>, after array<int>, after_at array<int>",
        ),
        "passage-surroundings",
    )
    model = around.selectExpr(
        "row AS kept_row", "first AS kept_first", "stop AS kept_stop", "before AS kept_before", "after AS kept_after"
    )
    removed = (
        spans.where("removed")
        .withColumns({"kept_first": F.expr("first - shift"), "kept_stop": F.expr("stop - shift")})
        .join(around, ["row", "first", "stop"])
        .join(model, ["kept_row", "kept_first", "kept_stop"])
        .withColumns({"left": _agreeing("before", "kept_before"), "right": _agreeing("after", "kept_after")})
        .withColumns(
            {
                "own_left": _past_a_change("before", "kept_before", "left"),
                "own_right": _past_a_change("after", "kept_after", "right"),
            }
        )
        .drop("before", "after", "kept_before", "kept_after")
    )
    removed = stage(_long_enough(removed, least_words), "passage-removed")
    # What stays is shown as far as any copy of it goes.
    widest = removed.groupBy("group_id").agg(
        F.min(F.expr("kept_first - left")).alias("low"), F.max(F.expr("kept_stop + right")).alias("high")
    )
    stays = (
        spans.where("NOT removed")
        .join(around, ["row", "first", "stop"])
        .join(widest, "group_id")
        .withColumns({"left": F.expr("greatest(first - low, 0)"), "right": F.expr("greatest(high - stop, 0)")})
    )
    start = "IF({0}left > 0, before_at[{0}left - 1], start)"
    end = "IF({0}right > 0, after_at[{0}right - 1], end)"
    # Changed words between two runs that the same text has go with the later run.
    removed = removed.withColumns(
        {"low": F.expr("first - left"), "high": F.expr("stop + right"), "from": F.expr(start.format("own_")), "to": F.expr(end.format("own_"))}
    )
    order = Window.partitionBy("row", "kept_row").orderBy("first", "stop")
    removed = removed.withColumn("last", F.lag(F.struct("low", "high", "shift", "to")).over(order))
    gap, other = F.expr("low - last.high"), F.expr("low - shift - last.high + last.shift")
    bridged = (gap > 0) & (other >= 0) & _alike(F.expr("high - low + last.high - last.low"), gap + other)
    removed = removed.withColumn("from", F.when(bridged, F.least("from", "last.to")).otherwise(F.col("from")))
    stays = stays.withColumns({"from": F.expr(start.format("")), "to": F.expr(end.format(""))})
    columns = ["doc_id", "row", F.col("from").alias("start"), (F.col("to") - F.col("from")).alias("length"), "group_id", "removed"]
    return removed.select(columns).union(stays.select(columns))


def remove_repeated_paragraphs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with all but one of each group of repeated passages cut out of the texts.

    Every row stays, with all its columns; a text may become empty.
    """

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(place), batch.column(batch.num_columns - 1), strict=True):
                if spans.is_valid:
                    data, kept, at = text.as_py().encode(), [], 0
                    for span in sorted(spans.as_py(), key=lambda s: s["start"]):
                        kept.append(data[at : max(at, span["start"])])
                        at = max(at, span["start"] + span["length"])
                    texts.append(b"".join([*kept, data[at:]]).decode())
                else:
                    texts.append(text.as_py())
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    names, place = docs.columns, docs.columns.index(text_column)
    spans = (
        repeated_paragraphs(docs, id_column, text_column)
        .where("removed")
        .groupBy(F.col("row").alias("__row"))
        .agg(F.collect_set(F.struct("start", "length")).alias("__spans"))
    )
    joined = docs.withColumn("__row", _row(id_column, text_column)).join(spans, "__row", "left")
    return joined.select(*names, "__spans").mapInArrow(cut, docs.schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of the corpus that several documents share."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return repeated_paragraphs(docs).drop("row")
