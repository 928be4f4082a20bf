"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopframe.llm import ranked_search
from shopframe.llm.ranked_search import Search, Treap, build_index, search_documents
from shopframe.llm.staging import stage


def terms(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranking(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(doc, Counter(terms(text))) for doc, text, *_ in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(word for _, c in counts for word in c)
    out = set()
    for item, text, *_ in items:
        scores = []
        for doc, c in counts:
            damping = 75 + 25 * c.total() * n_docs // max(n_words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * damping))
                for t in terms(text)
                if c[t]
            )
            scores += [(-score, doc)] if score else []
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def texts(rng: random.Random, n: int) -> list[str | None]:
    words = ["the", "of", *(f"w{k}" for k in range(60)), "É", "é", "a_b", "X-y", "Éa1"]
    return [" ".join(rng.choices(words, [60, 40] + [1 + k % 7 for k in range(65)], k=rng.choice([1, 5, 40]))) for _ in range(n)]


@pytest.mark.parametrize("block_docs", [3, 64, 1 << 14])
def test_equals_scoring_every_document(spark, monkeypatch, block_docs):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(ranked_search, "ASKED_BYTES", 200)
    rng = random.Random(block_docs)
    docs = [(k, text, "z") for k, text in enumerate(texts(rng, 300))]
    docs += [(1000 + k, docs[7][1], "z") for k in range(50)]  # copies
    docs += [(2000, None, "z"), (2001, "", "z"), (2002, "?! -", "z"), (2003, "w5 the " * 150_000, "z")]
    items = [(k, text, "z") for k, text in enumerate(texts(rng, 25))] + [(90, None, "z"), (91, "unheard", "z"), (92, docs[7][1], "z"), (92, docs[7][1], "y")]
    rng.shuffle(docs)
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string, ids string").repartition(3))
    found = search_documents(index, spark.createDataFrame(items, "item_id long, text string, rank string"), 20).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == ranking(docs, items[:-1], 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, "one"), (6, None)], "item_id long, text string")
    assert [tuple(r)[:3] for r in search_documents(build_index(docs), items).collect()] == [(5, 1, 1)]
    assert search_documents(build_index(docs.limit(0)), items).count() == 0
    assert search_documents(build_index(docs), items.limit(0)).count() == 0


def test_treap_of_random_grids():
    rng = np.random.default_rng(3)
    for _ in range(200):
        rows, columns = rng.integers(1, [40, 40])
        grid = rng.integers(0, 4, (rows, columns)) * (rng.random((rows, columns)) < rng.choice([0.05, 0.5, 1]))
        row, column = np.nonzero(grid)
        if not len(row):
            continue
        words = np.arange(rows, dtype=np.uint64) * np.uint64(7)
        treap = Treap.build(words[row], column, grid[row, column])
        asked = np.flatnonzero(np.isin(words, treap.words))[:9]
        weights = rng.integers(1, 5, len(asked)).astype(float)
        found = Search(treap).best(
            np.zeros(len(asked), np.int64), np.searchsorted(treap.words, words[asked]), weights, 5, np.zeros(1)
        )
        scores = weights @ grid[asked]
        best = sorted((-s, c) for c, s in enumerate(scores) if s)[:5]
        assert list(zip(-found[2], found[1])) == best


def test_large_rows_are_not_gathered(spark, tmp_path):
    value = "array_join(transform(sequence(1, 10000), k -> sha2(concat(id, ' ', k), 256)), '')"
    rows = spark.range(0, 24, 1, 1).select("id", F.expr(value).alias("value"))
    assert stage(rows, "large-rows", str(tmp_path / "t"), held_bytes=1 << 20).count() == 24
    file = pq.ParquetFile(next((tmp_path / "t").glob("*.parquet")))
    assert max(file.metadata.row_group(k).num_rows for k in range(file.num_row_groups)) <= 4
