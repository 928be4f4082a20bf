"""Finding benchmark questions in documents, also with other numbers, names and units.

Both sides are brought to templates: numbers, names and units become typed
placeholders. Runs of template words are matched by a hash join, and a match
counts if most of the item's template agrees word by word and its slots are
filled consistently: where the item repeats a value, the document repeats one too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.staging import stage

#: Template words to a window.
WINDOW = 5
#: Share of an item's template words that must agree.
AGREEMENT = 0.8
#: Words that may have been added or left out at one place within an item.
SHIFT = 2
#: Most windows of a benchmark that are listed in the plan itself, a few thousand items' worth.
LISTED_WINDOWS = 100_000

#: Units of measure that are read as a slot when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi g kg mg lb oz t l ml s ms min h hr hrs d kb mb gb tb w kw v a hz khz mhz ghz pa kpa j kj "
    "cal kcal k c f eur usd gbp euro euros dollar dollars cent cents pound pounds percent meter meters metre metres "
    "kilometer kilometers kilometre kilometres mile miles inch inches foot feet gram grams kilogram kilograms litre "
    "litres liter liters second seconds minute minutes hour hours day days week weeks month months year years"
).split()

# Repeated groups are possessive (*+). They match the same, but without a call on the stack for each repeat.
_NUMBER = r"\p{N}+(?:[.,:]\p{N}+)*+"
#: Private-use characters that mark a word as a name or a unit.
_NAME, _UNIT = "\ue000", "\ue001"


def template_words(text: Column) -> Column:
    """The lower-case words of a text; names and units start with a mark, numbers with a digit.

    Neighbouring words of a name are one, so that a name may be replaced by a longer one.
    A name is a capitalised word that follows a word on the same line, so not one that opens a sentence.
    """
    letters = r"[\p{L}\p{M}]+"
    named = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\p{M}\p{N}][,;]? \p{Lu})", f"{_NAME}$0")
    units = F.regexp_replace(F.lower(named), rf"({_NUMBER} ?)({'|'.join(UNITS)})\b", f"$1 {_UNIT}$2")
    return F.regexp_extract_all(units, F.lit(rf"{_NAME}{letters}(?: {_NAME}{letters})*+|{_UNIT}?{letters}|{_NUMBER}"), F.lit(0))


def _is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":")


def _template(word: Column) -> Column:
    """A word, or the placeholder of its type."""
    mark = F.substring(word, 1, 1)
    return F.when(mark.isin(_NAME, _UNIT), mark).when(_is_number(word), "0").otherwise(word)


def _is_slot(word: Column) -> Column:
    return _template(word).isin(_NAME, _UNIT, "0")


def _window(words: Column, first: Column, size: int | Column = WINDOW) -> Column:
    """Hash of the template of ``size`` words from ``first`` (from 0)."""
    return F.xxhash64(F.transform(F.slice(words, first + 1, size), _template))


def _windows(words: Column, size: int, step: int) -> Column:
    """Place and hash of the window of ``size`` words at every ``step`` words."""
    last = F.size(words) - size
    places = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda p: F.struct(p.alias("place"), _window(words, p, size).alias("window")))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Benchmark items that occur in documents, word for word or with other slot values.

    One row per document, item and place: ``doc_id``, ``text_digest`` (MD5 of the text), ``item_id``,
    ``first_word`` (where the item's first word lies, from 0), ``agreement`` (share of the item's template
    found there) and ``refilled`` (whether slots hold other values than the item's).

    Documents are cut into windows that don't overlap and items into windows at every word, so each
    shared run of ``2 * WINDOW - 1`` template words is met. Items of fewer than ``2 * WINDOW`` words match
    only where their whole template occurs. Up to SHIFT words may be added or left out at one place of an item. Items of slots alone match nothing. Null and empty texts match nothing; repeated
    rows are reported each; other columns are ignored.
    """
    items = stage(
        benchmark.select(
            F.col(item_column).alias("item_id"), template_words(F.col(item_text_column)).alias("item_words")
        )
        .where(F.exists("item_words", lambda w: ~_is_slot(w)))
        .distinct(),
        "benchmark-items",
    )
    places = F.sequence(F.lit(0), F.size("item_words") - WINDOW)
    worded = F.filter(
        places, lambda i: F.exists(F.slice("item_words", i + 1, WINDOW), lambda w: ~_is_slot(w))
    )
    short = F.size("item_words") < 2 * WINDOW
    whole = items.where(short).select(
        "item_id", F.lit(0).alias("item_place"), _window(F.col("item_words"), F.lit(0), F.size("item_words")).alias("window")
    )
    lengths = [r[0] for r in items.where(short).select(F.size("item_words")).distinct().collect()]
    item_windows = stage(
        items.where(~short).select("item_id", "item_words", F.explode(worded).alias("item_place")).select(
            "item_id", "item_place", _window(F.col("item_words"), F.col("item_place")).alias("window")
        ).union(whole),
        "benchmark-windows",
    )

    words = F.col("words")
    texts = (
        docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
        .where("text IS NOT NULL")
        .select("*", F.unhex(F.md5("text")).alias("text_digest"), template_words(F.col("text")).alias("words"))
        .withColumn("windows", F.concat(_windows(words, WINDOW, WINDOW), *[_windows(words, n, 1) for n in lengths]))
        .drop("words")
    )
    listed = [r[0] for r in item_windows.select("window").distinct().limit(LISTED_WINDOWS + 1).collect()]
    if 0 < len(listed) <= LISTED_WINDOWS:
        # Texts that share no window with the benchmark go before anything is shuffled. An array gives a row for
        # each of the others; a filter would be moved below the windows and find them twice.
        shared = F.expr(f"filter(windows, w -> w.window IN ({', '.join(f'{window}L' for window in listed)}))")
        some = F.filter(F.array(shared), lambda found: F.size(found) > 0)
        texts = stage(texts.select("doc_id", "text", "text_digest", F.explode(some).alias("windows")), "benchmark-texts")
    windows = texts.select("text_digest", F.inline("windows"))
    met = (
        windows.join(item_windows, "window")
        .groupBy("text_digest")
        .agg(F.collect_set(F.struct("item_id", (F.col("place") - F.col("item_place")).alias("first_word"))).alias("met"))
    )

    # An item's first words are read from one place on and the rest from the same or a near one.
    met = met.select("text_digest", F.inline("met")).select(
        "text_digest", "item_id", F.explode(F.array(*[F.lit(s) for s in range(-SHIFT, SHIFT + 1)])).alias("shift"), "first_word"
    )
    near = F.col("first_word") + F.col("shift")
    met = met.select("text_digest", "item_id", F.col("first_word").alias("head"), near.alias("tail")).union(
        met.select("text_digest", "item_id", near, "first_word")
    )
    met = met.where("head >= 0").groupBy("text_digest").agg(F.collect_set(F.struct("item_id", "head", "tail")).alias("met"))

    def pairs(first: str) -> Column:
        """The item's words, each with the document's word from ``first`` on."""
        missing = F.array_repeat(F.lit(None).cast("string"), F.greatest(-F.col(first), F.lit(0)))
        there = F.concat(missing, F.slice("words", F.greatest(F.col(first), F.lit(0)) + 1, F.size("item_words")))
        return F.arrays_zip(F.col("item_words").alias("item"), F.slice(there, 1, F.size("item_words")).alias("doc"))

    def agrees(pair: Column) -> Column:
        return F.coalesce(_template(pair["item"]) == _template(pair["doc"]), F.lit(False))

    def agreeing(fits: Column) -> Column:
        return F.size(F.filter(fits, lambda fit: fit))

    size = F.size("item_words")

    def best_cut(fits: Column) -> Column:
        """Where to change from the first place to the second so that most words agree."""

        def cut(k: Column) -> Column:
            agreed = agreeing(F.slice(fits["head_fits"], 1, k)) + agreeing(F.slice(fits["tail_fits"], k + 1, size))
            return F.struct(agreed.alias("n"), k.alias("cut"))

        return F.array_max(F.transform(F.sequence(F.lit(0), size), cut))["cut"]

    read = F.concat(F.slice("head_pairs", 1, F.col("cut")), F.slice("tail_pairs", F.col("cut") + 1, size))
    enough = AGREEMENT * size
    return (
        texts.select("doc_id", "text", "text_digest")
        .join(met, "text_digest")
        .select("doc_id", "text_digest", template_words(F.col("text")).alias("words"), "met")
        .select("doc_id", "text_digest", "words", F.inline("met"))
        .join(items, "item_id")
        .withColumns({"head_pairs": pairs("head"), "tail_pairs": pairs("tail")})
        .drop("words")
        .withColumns({"head_fits": F.transform("head_pairs", agrees), "tail_fits": F.transform("tail_pairs", agrees)})
        # No cut can agree in more words than both places together.
        .where(agreeing(F.col("head_fits")) + agreeing(F.col("tail_fits")) >= enough)
        # Where one place alone is enough, it isn't reported again with its neighbours.
        .where((F.col("head") == F.col("tail")) | ((agreeing(F.col("head_fits")) < enough) & (agreeing(F.col("tail_fits")) < enough)))
        # Again as a function's variable: the words are compared once, not for each cut.
        .withColumn("cut", F.transform(F.array(F.struct("head_fits", "tail_fits")), best_cut)[0])
        .withColumn("same", F.filter(read, agrees))
        .withColumnRenamed("head", "first_word")
        .withColumn("agreement", F.size("same") / F.size("item_words"))
        .where(F.col("agreement") >= AGREEMENT)
        .withColumn("slots", F.array_distinct(F.filter("same", lambda p: _is_slot(p["item"]))))
        # Each value of the item stands for one value in the document.
        .where(F.size("slots") == F.size(F.array_distinct(F.col("slots")["item"])))
        .select(
            "doc_id",
            "text_digest",
            "item_id",
            "first_word",
            "agreement",
            F.exists("slots", lambda p: p["item"] != p["doc"]).alias("refilled"),
        )
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, and which."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_leaks(docs, benchmark).drop("text_digest")
