"""The corpus pipeline: from raw documents to packed training sequences.

Run ``run(spark, folder)`` on a folder that holds ``documents.parquet`` and
``benchmark.parquet``. Each stage's result is written before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.decontamination import find_leaks
from shopframe.llm.encoding import tokenizer_path
from shopframe.llm.language import UNKNOWN, fit_language_model, predict_languages
from shopframe.llm.near_duplicates import near_duplicate_classes, row_key, text_digest
from shopframe.llm.packing import pack_documents
from shopframe.llm.paragraphs import remove_repeated_paragraphs
from shopframe.llm.staging import stage

#: Least probability of the predicted language. Clean texts of more than a few words lie far above it.
LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labels name; null and letterless texts go."""
    own = {c: f"__own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    judged = predict_languages(docs.withColumnsRenamed(own), fit_language_model(docs))
    kept = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LANGUAGE_SCORE)).drop("lang_pred", "score")
    return kept.withColumnsRenamed({v: k for k, v in own.items()}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal or nearly equal ones, that with the smallest id."""
    kept = near_duplicate_classes(docs).where("kept").select(F.col("row_key").alias("__key")).distinct()
    keyed = docs.withColumn("__key", row_key())
    return keyed.join(kept, "__key").dropDuplicates(["__key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; a document of nothing else goes."""
    cut = remove_repeated_paragraphs(docs)
    return cut.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(F.col("text_digest").alias("__digest")).distinct()
    return docs.withColumn("__digest", text_digest()).join(leaks, "__digest", "leftanti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every kept document in training sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
