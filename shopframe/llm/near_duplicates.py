"""Near-duplicate documents by DartMinHash signatures and banding.

A document is a weighted set: its runs of five words, each with its number of
occurrences. Hashed darts fall on the regions of its elements, and a signature
keeps the earliest dart of every coordinate. Only darts up to a time that fills
all coordinates are thrown, so a signature costs little more than one look at
each element. Two documents agree in a coordinate with the probability of their
weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.components import connected_components
from shopframe.llm.memory import tidy
from shopframe.llm.staging import discard, stage
from shopframe.llm.words import mix, shingles, split_words

#: Bands and their coordinates: documents of similarity 0.8 meet in some band with probability 0.997.
BANDS, ROWS = 20, 6
SIMILARITY = 0.8
#: Texts of a band value that are all compared with each other, and slots that frequencies of elements are added up in.
FEW, SLOTS = 32, 1 << 20

_STEP, _AIM = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)


def weigh(elements: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of each set, their set's number and their number of occurrences."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    first = np.ones(len(elements), bool)
    first[1:] = (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    return elements[at], owner[at], np.diff(np.append(at, len(elements))).astype(float)


def dart_signatures(
    elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, sets: int, coordinates: int
) -> np.ndarray:
    """A row of ``coordinates`` 32-bit values for each weighted set; sets without weight get zeros.

    Each unit of weight of an element is a region that darts hit at random times, the same ones in every set.
    A region of less than a unit takes the share of the darts that land inside it.
    """
    out = np.zeros((sets, coordinates), np.uint32)
    units = np.ceil(weights).astype(np.int64)
    copy = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
    regions = mix(np.repeat(elements, units) + copy.astype(np.uint64) * _AIM)
    covered = np.minimum(np.repeat(weights, units) - copy, 1)
    owner = np.repeat(owner, units)
    total = np.bincount(owner, covered, sets)
    until = coordinates * (np.log(coordinates) + 3) / np.maximum(total, 1e-12)
    todo = total > 0
    while todo.any():
        use = todo[owner]
        dart, left, of, time = regions[use], covered[use], owner[use], np.zeros(int(use.sum()))
        slots, times, values = [], [], []
        while len(dart):
            dart = mix(dart + _STEP)
            time = time - np.log1p(-(dart >> np.uint64(11)).astype(float) * 2.0**-53)
            early = time < until[of]
            dart, left, of, time = dart[early], left[early], of[early], time[early]
            aim = mix(dart ^ _AIM)
            hit = (aim >> np.uint64(40)).astype(float) * 2.0**-24 < left
            slots.append((of * coordinates + (aim & np.uint64(0xFFFFFFFF)).astype(np.int64) % coordinates)[hit])
            times.append(time[hit])
            values.append((dart & np.uint64(0xFFFFFFFF)).astype(np.uint32)[hit])
        slot, value = np.concatenate(slots), np.concatenate(values)
        late_first = np.argsort(-np.concatenate(times))
        out.reshape(-1)[slot[late_first]] = value[late_first]
        filled = np.bincount(slot, minlength=out.size).reshape(out.shape) > 0
        todo &= ~filled.all(axis=1)
        until = until * 2
    return out


@tidy
def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by the hashes of its signature's bands."""
    for batch in batches:
        parts = []
        for words in split_words(batch.column(batch.num_columns - 1)):
            elements, bounds = shingles(words)
            sets = len(bounds) - 1
            signature = dart_signatures(*weigh(elements, bounds), sets, BANDS * ROWS).astype(np.uint64)
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (sets, BANDS))
            for k in range(ROWS):
                band = mix(band + signature.reshape(sets, BANDS, ROWS)[:, :, k] * _STEP)
            worded = np.diff(bounds) > 0
            ends = np.concatenate([[0], np.cumsum(worded * BANDS)]).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(ends, band[worded].astype(np.int64).reshape(-1)))
        bands = pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], bands], [*batch.schema.names[:-1], "bands"])


@tidy
def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``digest`` and the text's elements, told apart by occurrence, as 32-bit hashes."""
    for batch in batches:
        for words in split_words(batch.column(1)):
            found, bounds = shingles(words)
            elements, _, weights = weigh(found, bounds)
            units = weights.astype(np.int64)
            copy = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
            hashes = mix(np.repeat(elements, units) + copy.astype(np.uint64) * _AIM).astype(np.uint32).view(np.int32)
            rows = batch.column(0).slice(words.first_row, len(bounds) - 1)
            yield pa.RecordBatch.from_arrays([rows, pa.ListArray.from_arrays(bounds.astype(np.int32), hashes)], ["digest", "elements"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts elements occur, added up by their lowest bits."""
    for batch in batches:
        slots = np.bincount(batch.column(0).flatten().to_numpy().view(np.uint32) % SLOTS)
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(slots[used])], ["slot", "texts"])


def rare_elements(elements: DataFrame) -> DataFrame:
    """``digest`` and ``band``, an element, for so many of each text's rarest elements that no similar pair is missed.

    Similar texts share at least the part SIMILARITY of the larger one's elements. So, in any fixed order, they
    share one of the first fifth. The rarest go first; those that one text alone has are left out. The first that two
    texts share leaves them only the elements after it. So it can join a text of ``size`` elements only with
    texts of ``most`` or fewer.
    """
    texts = np.zeros(SLOTS, np.int64)  # of a fixed size; collisions only make elements seem more frequent
    found = elements.select("elements").mapInArrow(_frequencies, "slot long, texts long").groupBy("slot").agg(F.sum("texts"))
    slots, counts = found.toArrow().columns
    texts[slots.to_numpy()] = counts.to_numpy()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy().astype(np.int64)
            found = batch.column(1).flatten().to_numpy()
            owner, seen = np.repeat(np.arange(len(sizes)), sizes), texts[found.view(np.uint32) % SLOTS]
            order = np.lexsort((found, seen, owner))
            place = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            needed = sizes - np.ceil(SIMILARITY * sizes - 1e-9).astype(np.int64) + 1
            kept = order[(place < needed[owner]) & (seen[order] > 1)]
            size, left = sizes[owner[kept]], (sizes[owner] - place)[(place < needed[owner]) & (seen[order] > 1)]
            most = np.floor(left * (1 + SIMILARITY) / SIMILARITY - size + 1e-6).astype(np.int64)
            columns = [batch.column(0).take(pa.array(owner[kept])), *map(pa.array, (found[kept].astype(np.int64), size, most))]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "band", "size", "most"])

    return elements.mapInArrow(choose, "digest binary, band long, size long, most long")


def text_digest(text: str = "text") -> Column:
    return F.unhex(F.md5(text))


def row_key(id_column: str = "doc_id", text: str = "text") -> Column:
    """A key that only rows equal in id and text share."""
    return F.md5(F.concat_ws(":", F.coalesce(F.col(id_column).cast("string"), F.lit("-")), F.md5(text)))


def _similar(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of exact weighted Jaccard similarity SIMILARITY or more."""
    sides = pairs
    for side in ("a", "b"):
        sides = sides.join(elements.select(F.col("digest").alias(side), F.col("elements").alias(f"of_{side}")), side)
    both = F.size(F.array_intersect("of_a", "of_b"))
    return sides.where(both >= SIMILARITY * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def _to_pivots(members: DataFrame, rank: Column) -> DataFrame:
    """Pairs of every member of a band value with the member of lowest rank."""
    pivots = members.groupBy("band").agg(F.min_by("digest", rank).alias("b"))
    return members.join(pivots, "band").select(F.col("digest").alias("a"), "b").where("a != b").distinct()


def _apart(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the band values whose texts aren't all linked yet, with their ``component`` and the value's number of ``texts``."""
    known = members.join(classes.withColumnRenamed("node", "digest"), "digest", "left")
    known = known.select(*members.columns, F.coalesce("component", "digest").alias("component"))
    sizes = known.groupBy("band").agg(F.count("*").alias("texts"), F.min("component").alias("low"), F.max("component").alias("high"))
    return known.join(sizes.where("low != high").select("band", "texts"), "band")


def _possible_pairs(apart: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of members of a band value that aren't linked and whose sizes allow them to be similar."""
    others = others.select(
        "band", F.col("digest").alias("b"), F.col("component").alias("other"), F.col("size").alias("other_size"), F.col("most").alias("other_most")
    )
    allowed = "component != other AND size <= other_most AND other_size <= most"
    return apart.join(others, "band").where(allowed).select(F.col("digest").alias("a"), "b")


def _with_partners(members: DataFrame) -> DataFrame:
    """Members of a band value that has another one of a size which allows the two to be similar."""
    sizes = members.groupBy("band", "size").agg(F.max("most").alias("most"), F.count("*").alias("texts"))
    sizes = sizes.groupBy("band").agg(F.collect_list(F.struct("size", "most", "texts")).alias("sizes"))
    partner = "exists(sizes, s -> s.size <= most AND size <= s.most AND (s.size != size OR s.texts > 1))"
    return members.join(sizes, "band").where(partner).drop("sizes")


def _among_few(apart: DataFrame) -> DataFrame:
    """All pairs, not linked yet, of band values with up to FEW texts."""
    few = apart.where(F.col("texts") <= FEW)
    return _possible_pairs(few, few).where("a < b")


def _crowded_pivots(apart: DataFrame, count: int) -> DataFrame:
    """``count`` members, drawn anew each time, of every band value with more than FEW texts."""
    drawn = Window.partitionBy("band").orderBy(F.xxhash64("digest", "band", F.lit(count)), "digest")
    return apart.where(F.col("texts") > FEW).withColumn("drawn", F.row_number().over(drawn)).where(F.col("drawn") <= count)


def _link_apart(members: DataFrame, elements: DataFrame, classes: DataFrame) -> DataFrame:
    """The classes once no band value holds similar texts that are apart.

    Small band values are compared whole. Crowded ones are compared with ever more pivots, which then leave,
    until their texts are all linked or all compared.
    """
    pivots, used = 16, [members]
    while True:
        apart = stage(_apart(_with_partners(members), classes), "near-apart")
        discard(*used)
        if apart.isEmpty():
            discard(apart)
            return classes
        chosen = stage(_crowded_pivots(apart, pivots).select(apart.columns), "near-pivots")
        tried = _possible_pairs(apart, chosen).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        pairs = tried.union(_among_few(apart))
        links = stage(_similar(pairs.distinct(), elements), "near-links")
        if not links.isEmpty():
            # A text's link with its class stands for all links found before.
            before, classes = classes, connected_components(links.union(classes))
            discard(before)
        discard(links)
        members = apart.where(F.col("texts") > FEW).select(members.columns).join(chosen, ["band", "digest"], "leftanti")
        pivots, used = pivots * 16, [apart, chosen]


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are equal or nearly so, directly or through others.

    One row per document: ``doc_id``, ``class_id`` (the smallest id of its class), ``row_key`` and ``kept`` (true
    for one of the class, or for rows equal to it). Two texts
    are near duplicates if runs of five words, counted with repeats, have a Jaccard similarity of 0.8 or more.

    Equal texts count once in the comparison, however many there are. Within a band value, texts are first
    compared with two pivots, a random one and the one with most links, which joins large groups. Texts that are
    still apart are compared with each other in small band values. In crowded ones, such as pages with much text
    in common, similar texts are found by a rare element that both have. So no pair that shares a band value is
    missed. Long texts are compared whole. Texts without words are alike only if equal. A null text
    is in a class of its own; repeated rows share a class. Columns besides the two named are ignored.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias("row_key"),
        text_digest(text_column).alias("digest"),
        F.col(text_column).alias("text"),
    )
    id_type = dict(texts.dtypes)["doc_id"]
    rows = stage(
        texts.mapInArrow(_bands, f"doc_id {id_type}, row_key string, digest binary, bands array<long>"), "near-bands"
    )
    every = stage(rows.dropDuplicates(["digest"]).select("digest", F.explode("bands").alias("band")), "near-members")
    crowded = every.groupBy("band").count().where("count > 1").select("band")
    members = stage(every.join(crowded, "band"), "near-members")
    discard(every)
    elements = stage(
        texts.select("digest", "text")
        .join(members.select("digest").distinct(), "digest", "leftsemi")
        .dropDuplicates(["digest"])
        .mapInArrow(_elements, "digest binary, elements array<int>"),
        "near-elements",
    )

    tried = stage(_to_pivots(members, F.xxhash64("digest", "band")), "near-pairs")
    first = stage(_similar(tried, elements), "near-links")
    central = first.groupBy(F.col("b").alias("digest")).agg(F.count("*").alias("links"))
    rank = F.struct(-F.coalesce("links", F.lit(0)), F.xxhash64("digest"))
    more = _to_pivots(members.join(central, "digest", "left"), rank).join(tried, ["a", "b"], "leftanti")
    links = stage(first.union(_similar(more, elements)), "near-links")
    discard(tried, first)

    classes = connected_components(links)
    apart = stage(_apart(members, classes), "near-apart")
    discard(links, members)
    crowded = apart.where(F.col("texts") > FEW).select("digest").distinct()
    rare = rare_elements(elements.join(crowded, "digest", "leftsemi"))
    any_size = [F.lit(size).cast("long") for size in (0, 1 << 40)]
    members = rare.select("band", "digest", "size", "most").union(apart.where(F.col("texts") <= FEW).select("band", "digest", *any_size))
    members = stage(members, "near-members")
    discard(apart)
    classes = _link_apart(members, elements, classes)
    discard(elements)

    classed = rows.join(classes, rows["digest"] == classes["node"], "left").select(
        "doc_id", "row_key", F.coalesce("component", "digest", F.encode("row_key", "UTF-8")).alias("class")
    )
    named = classed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.min(F.struct("doc_id", "row_key")).alias("kept"))
    return classed.join(named, "class").select(
        "doc_id", "class_id", "row_key", (F.col("row_key") == F.col("kept")["row_key"]).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_classes(docs).select("doc_id", "class_id")
