"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character n-grams, hashed to a fixed number of
columns. The inverse document frequencies come from every training document;
the weights are fitted by follow-the-regularised-leader with elastic-net
penalties on a bounded sample, and a temperature calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.memory import release_memory, tidy

#: Hashed feature columns, and the n-gram lengths that share them.
FEATURES, LENGTHS = 1 << 14, (1, 2, 3)
#: Documents of each language that the weights are fitted on, on average; more are left out by a hash.
SAMPLE = 1_500
UNKNOWN = "und"

_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed n-grams of a whole text: lower case, with one space for whatever isn't a letter."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _LETTER[codes]
    codes = np.where(letter, codes, np.uint32(32))[letter | np.concatenate([[True], letter[:-1]])]
    counts, rolled = np.zeros(FEATURES, np.int64), np.zeros(len(codes), np.uint32)
    if not letter.any():
        return counts
    for n in range(1, max(LENGTHS) + 1):
        rolled = rolled[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :]
        if n in LENGTHS:
            hashed = (rolled + np.uint32(n)) * np.uint32(0x9E3779B1)
            counts += np.bincount(hashed >> np.uint32(32 - FEATURES.bit_length() + 1), minlength=FEATURES)
    return counts


def _features(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of a TF-IDF vector of length 1, term frequencies damped by a logarithm."""
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    return at, values / max(float(np.sqrt((values**2).sum())), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
    epochs: int = 3,
) -> np.ndarray:
    """Weights (features by classes) fitted by FTRL-proximal steps; ``l1`` leaves most of them zero."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            at, values, label = examples[k]
            w = weights(at)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squared = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / alpha * w
            n[at] = squared
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that gives the labels their largest likelihood."""
    grid = np.geomspace(0.05, 20, 61)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


@dataclass
class LanguageModel:
    """A fitted classifier; a few hundred kilobytes for each ten languages."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; UNKNOWN and 0 for a text without letters."""
        counts = ngram_counts(text)
        if not counts.any() or not self.languages:
            return UNKNOWN, 0.0
        at, values = _features(counts, self.idf)
        chance = _softmax(values @ self.weights[at] / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


@tidy
def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in batch.column(0):
            seen += ngram_counts(text.as_py()) > 0
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["feature", "documents"])


@tidy
def _example_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [ngram_counts(text.as_py()) for text in batch.column(1)]
        at = [np.flatnonzero(c) for c in counts]
        found = [c[a] for c, a in zip(counts, at, strict=True)]
        arrays = [batch.column(0), *(pa.array(x, pa.list_(pa.int32())) for x in (at, found))]
        yield pa.RecordBatch.from_arrays(arrays, ["lang", "at", "counts"])


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on rows of ``lang`` and ``text``; rows with a null in either are left out.

    Document frequencies cover all rows. Weights and temperature are fitted on about ``sample`` rows of each
    language, chosen by a hash of the text, a tenth of them kept for the temperature. Without rows, the
    model knows no language.
    """
    labelled = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    frequencies = (
        labelled.select("text")
        .mapInArrow(_document_frequencies, "feature long, documents long")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toPandas()
    )
    idf = np.zeros(FEATURES)
    idf[frequencies["feature"]] = np.log((1 + sum(sizes.values())) / (1 + frequencies["documents"])) + 1

    spark = labelled.sparkSession
    shares = spark.createDataFrame([(k, min(1.0, sample / n)) for k, n in sizes.items()], "lang string, share double")
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    chosen = labelled.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select("lang", "text")
    rows = chosen.mapInArrow(_example_counts, "lang string, at array<int>, counts array<int>").toArrow()

    languages = sorted(sizes)
    examples = []
    for lang, at, counts in zip(*rows.columns, strict=True):
        dense = np.zeros(FEATURES, np.int32)
        dense[at.values.to_numpy()] = counts.values.to_numpy()
        at, values = _features(dense, idf)
        examples.append((at.astype(np.int32), values.astype(np.float32), languages.index(lang.as_py())))
    del rows
    checked = examples[::10] if len(examples) >= 100 else examples
    fitted = [e for k, e in enumerate(examples) if k % 10] if len(examples) >= 100 else examples
    weights = fit_ftrl(fitted, len(languages))
    temperature = 1.0
    if checked:
        scores = np.stack([values @ weights[at] for at, values, _ in checked])
        temperature = fit_temperature(scores, np.array([label for *_, label in checked]))
    # The session's own process goes on to other work, and would keep the examples' memory.
    del examples, checked, fitted
    release_memory()
    return LanguageModel(languages, idf, weights, temperature)


def predict_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated probability, from each whole text alone.

    Null texts and texts without letters get UNKNOWN and 0. All rows and columns stay; columns of ``docs``
    that are named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [*docs.schema.fieldNames(), "lang_pred", "score"]
    schema = docs.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    place = docs.columns.index(text_column)

    @tidy
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(place)]
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], fields)

    return docs.mapInArrow(predict, schema)


def in_held_out_fold(id_column: str = "doc_id") -> Column:
    """Every fifth document, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that hasn't seen the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(~in_held_out_fold()))
    texts = docs.select("doc_id", in_held_out_fold().alias("held_out"), "text")
    return predict_languages(texts, model).drop("text")
