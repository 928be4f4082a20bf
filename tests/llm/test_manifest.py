"""The manifest against a plain recomputation of every tree and proof."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopframe.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, part string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text) -> str:
    values = (row[0], row[3], row[2], row[4], text)
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], at: int) -> tuple[str, list[tuple[str, str]]]:
    """The root, and what lies left and right of the node that starts at ``at``, level by level."""
    steps = []
    while len(nodes) > 1:
        first = at - at % 8
        run = nodes[first : first + 8]
        steps.append(("".join(run[: at - first]), "".join(run[at - first + 1 :])))
        nodes, at = [h(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)], at // 8
    return nodes[0], steps


def expected(rows: list[tuple]) -> set[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {v: sorted((r for r in rows if r[2] == v), key=lambda r: r[0]) for v in langs}
    digests = {v: [leaf(r, r[1]) for r in trees[v]] for v in langs}
    subroots = [climb(digests[v], 0)[0] for v in langs]
    out = set()
    for k, lang in enumerate(langs):
        for place, row in enumerate(trees[lang]):
            steps = climb(digests[lang], place)[1] + climb(subroots, k)[1]
            root = climb(subroots, k)[0]
            text = row[1]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
            folded = leaf(row, text)
            for left, right in steps:
                folded = h(left, folded, right)
            out.add((row[0], digests[lang][place], subroots[k], root, h(*(a + b for a, b in steps)), folded, folded == root))
    return out


@pytest.mark.parametrize("part_leaves", [5, 4096])
def test_documents(spark, tmp_path, monkeypatch, part_leaves):
    monkeypatch.setattr(manifest, "PART_LEAVES", part_leaves)
    rng = random.Random(part_leaves)
    langs = ["en"] * 60 + [None, "de", "é", "z", ""] * 5 + [f"l{k}" for k in range(12)]
    rows = [(3 * k, rng.choice(["Ab É", "b", "", None, "Z" * 9]), lang, rng.choice([None, "s"]), rng.choice([None, 7]), "x", "y") for k, lang in enumerate(langs)]
    rows += [(10_000 + k, "Word " * 60_000 if k == 7 else "A b", "en", None, 1, "x", "y") for k in range(70)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.verified_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)


@pytest.mark.parametrize("rows", [[], [(5, "One", None, None, None, "x", "y")], [(None, "a", "en", None, None, "x", "y")] * 3])
def test_small_and_repeated(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    made = manifest.build_manifest(docs, manifest.row_digest(F.col("text")), F.col("lang"), F.col("doc_id"))
    proofs = made.proofs().withColumn("folded", manifest.fold(F.col("digest"), F.col("proof"))).collect()
    assert [r.folded for r in proofs] == [made.root] * len(rows)
    assert (made.root is None) == (not rows)


def test_missing_nodes_are_the_least_set():
    needed = manifest.missing_nodes({0: set(range(8)), 1: {0}}, {0: 17, 1: 1, manifest.TOP: 3})
    assert sorted(needed) == [(manifest.TOP, 0, 2), (0, 1, 1), (0, 1, 2)]
