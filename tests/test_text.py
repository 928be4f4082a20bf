"""Collated comparison: case- and accent-insensitive matching on request."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from shopframe.functions.text import collated, with_collation


def test_case_and_accent_insensitive_filter(spark):
    # Made-up region and customer names for the test.
    composed = "Renée"
    decomposed = unicodedata.normalize("NFD", composed)
    df = spark.createDataFrame([("West", composed), ("west ", "renee"), ("WEST", decomposed), ("East", "x")], "r string, n string")
    assert df.where(collated("r") == "west").count() == 2
    assert df.where(F.col("r") == "West").count() == 1
    grouped = with_collation(df, ["n"]).groupBy("n").count()
    assert sorted(r["count"] for r in grouped.collect()) == [1, 3]
