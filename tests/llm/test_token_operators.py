"""Encoding, packing, token files and the separator scan, against plain re-computations on small rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopframe.llm import grammar, packing, token_counts, token_files
from shopframe.llm.encoding import encoder, tokenizer_path
from shopframe.llm.grammar import compress, expand
from shopframe.workspace import new_run_dir

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, start string, shard string"

#: Made up: nulls, repeats, runs of white space, other scripts, a special token's string and a long text.
ROWS = [
    (3, "One two, three.", "x", "y"),
    (1, "", "x", None),
    (2, None, None, "y"),
    (None, "No id here.", "x", "y"),
    (3, "One two, three.", "x", "y"),
    (7, "  spaces   and\n\n lines\t", "x", "y"),
    (8, "Éa ß 数学 <|endoftext|> don't 12.5", "x", "y"),
    (9, "word " * 9000, "x", "y"),
]


def plain_ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_word_by_word_encoding_is_exact(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    encode = encoder(tokenizer_path(name)).encode

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("abIT .,\n\té́Σİ's1 \x1c"), max_size=30))
    def check(text):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    check()


@given(st.lists(st.integers(0, 5), max_size=400), st.integers(0, 400), st.integers(0, 400))
@settings(deadline=None)
def test_grammar_round_trip(ids, start, stop):
    ids = np.array(ids, np.uint32)
    grammar = compress(ids, 6, least=2, rounds=9)
    assert expand(grammar).tolist() == ids.tolist()
    assert expand(grammar, start, min(stop, len(ids))).tolist() == ids[start:stop].tolist()


def test_grammar_leaves_no_repeated_pair():
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 900, 300)
    ids = np.concatenate([rng.integers(0, 900, 5000), passage, [7] * 1001, passage, passage]).astype(np.uint32)
    grammar = compress(ids, 900)
    pairs = list(zip(grammar.symbols.tolist(), grammar.symbols[1:].tolist(), strict=False))
    assert len(set(pairs)) == len(pairs)
    assert expand(grammar).tolist() == ids.tolist()


def test_grammar_counts_rare_pairs_once(monkeypatch):
    counted, grouped = [], grammar._grouped
    monkeypatch.setattr(grammar, "_grouped", lambda pairs: counted.append(len(pairs)) or grouped(pairs))
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 50_000, 400)
    ids = np.concatenate([rng.integers(0, 50_000, 9000), passage, passage]).astype(np.uint32)
    assert expand(compress(ids, 50_000)).tolist() == ids.tolist()
    assert sum(counted) < 1.5 * len(ids)


@pytest.mark.parametrize("largest", [5, 2**32 - 1])
def test_grouped_pairs_of_any_size(largest):
    halves = np.random.default_rng(6).integers(max(largest - 9, 0), largest, (2, 300), np.uint64, endpoint=True)
    pairs = halves[0] << np.uint64(32) | halves[1]
    distinct, counts, places = grammar._grouped(pairs)
    expected = np.unique(pairs, return_counts=True)
    assert distinct.tolist() == expected[0].tolist() and counts.tolist() == expected[1].tolist()
    assert pairs[places].tolist() == sorted(pairs.tolist())


@given(st.lists(st.integers(1, 50), max_size=200))
@settings(deadline=None)
def test_places_fill_sequences_without_gaps(lengths):
    sequence, offset = packing.place_items(np.array(lengths, np.int64), 50)
    for number in set(sequence.tolist()):
        inside = sorted((offset[i], lengths[i]) for i in np.flatnonzero(sequence == number))
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
        assert sum(n for _, n in inside) <= 50


def test_packing(spark):
    name = tokenizer_path(FILES[1])
    rows = packing.pack_documents(spark.createDataFrame(ROWS, SCHEMA), name).collect()
    want = []
    for doc_id, text, *_ in ROWS:
        ids = np.array([*plain_ids(FILES[1], text), 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            want.append((doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in rows)
    assert len({r.sequence_id for r in rows}) == -(-sum(r.length for r in rows) // 4096)
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), name).count() == 0


def test_packed_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e")], "doc_id long, text string")
    name = tokenizer_path(FILES[1])
    (row,) = packing.packed_ids(docs, packing.pack_documents(docs, name), name).collect()
    assert row.ids == [*plain_ids(FILES[1], "a b c"), 1, *plain_ids(FILES[1], "d e"), 1]


def test_packing_hands_over_little_text_at_once(spark, monkeypatch):
    setting, seen, stage = "spark.sql.execution.arrow.maxBytesPerBatch", [], packing.stage
    monkeypatch.setattr(packing, "stage", lambda *table: seen.append(int(spark.conf.get(setting))) or stage(*table))
    before = spark.conf.get(setting)
    assert packing.pack_documents(spark.createDataFrame(ROWS, SCHEMA), tokenizer_path(FILES[1])).count() > len(ROWS)
    assert seen == [packing.BATCH_BYTES] and spark.conf.get(setting) == before


def test_token_files(spark):
    path = new_run_dir(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame(ROWS, SCHEMA), path, tokenizer_path(FILES[0]), 2)
    rows = sorted(token_files.read_token_index(spark, path).collect(), key=lambda r: r.start)
    ids = {(r[0], r[1]): np.array([*plain_ids(FILES[0], r[1]), 2], "<u4") for r in ROWS}
    start = 0
    for row, doc_id in zip(rows, [None, 1, 2, 3, 3, 7, 8, 9], strict=True):
        text = next(v for (i, _), v in ids.items() if i == doc_id)
        assert tuple(row) == (doc_id, start, len(text), zlib.crc32(text.tobytes()))
        start += len(text)
    shard = spark.read.parquet(path).where("array_contains(doc_ids, 8)").first().asDict()
    assert token_files.document_ids(shard, shard["doc_ids"].index(8)).tolist() == ids[8, ROWS[6][1]].tolist()


def test_separators_across_blocks(spark, tmp_path):
    files = {"a": [5, 0, 0, 7, 7, 7, 7, 7, 7, 0], "b": [1, 2, 3], "c": [], "d": [0]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    rows = token_counts.count_tokens(spark, str(tmp_path), 0, block_bytes=4).collect()
    got = sorted((r.path.rpartition("/")[2], r.number, r.start, r.n_tokens, r.ended) for r in rows)
    assert got == [
        ("a", 0, 0, 2, True),
        ("a", 1, 2, 1, True),
        ("a", 2, 3, 7, True),
        ("b", 0, 0, 3, False),
        ("d", 0, 0, 1, True),
    ]
