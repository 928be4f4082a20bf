"""Duplicates, passages, leaks, languages, scores, shards and neighbours, against brute force on small rows."""

from __future__ import annotations

import math
import random
import re
import time
import weakref
import zlib
from collections import Counter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopframe.llm import (
    components,
    decontamination,
    language,
    near_duplicates,
    neighbours,
    paragraphs,
    sharding,
    staging,
)
from shopframe.llm.staging import stage

SCHEMA = "doc_id long, text string, lang string, size string, row string, score string"
VOCABULARY = [a + b for a in "bcdfglmnprst" for b in ("an", "el", "ir", "ost", "un", "ea")]


def prose(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=words)


def frame(spark, texts):
    rows = texts if texts and isinstance(texts[0], tuple) else list(enumerate(texts))
    return spark.createDataFrame([(*r, None, "x", "y", None)[:6] for r in rows], SCHEMA)


def edited(words: list[str], *places: int) -> list[str]:
    return ["zzz" if k in places else w for k, w in enumerate(words)]


#: Made up: null, empty and wordless texts, and a null id.
ODD = [(90, None), (91, None), (92, ""), (93, ""), (94, "?!"), (None, "odd one out"), (95, "two words")]


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (9, 8), (5, 5), (3, 4), (8, 9), (7, 4)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 7: 1, 8: 8, 9: 8}
    assert components.connected_components(links.limit(0)).count() == 0


def test_components_of_links_that_form_stars_take_no_round(spark, monkeypatch):
    monkeypatch.setattr(components, "_to_least", None)
    links = spark.createDataFrame([(1, 2), (3, 1), (8, 9), (9, 8), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}


def test_only_tables_that_the_result_reads_stay(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(staging, "new_run_dir", lambda spark, job: str(tmp_path / job / uuid4().hex))
    given = staging.stage(spark.range(3), "given", str(tmp_path / "given" / "folder"))
    staging.discard(given)
    a = prose(1, 120)
    docs = frame(spark, [" ".join(a), " ".join(edited(a, 60)), " ".join(prose(2, 60) + a), " ".join(prose(3, 90))])
    classes = near_duplicates.near_duplicate_classes(docs)
    passages = paragraphs.repeated_paragraphs(docs)
    stay = ["components", "given", "near-bands", "passage-removed", "passage-spans", "passage-surroundings"]
    assert sorted(path.parent.name for path in tmp_path.glob("*/*")) == stay
    assert given.count() == 3 and classes.count() == 4 and passages.count() > 0


def test_near_duplicate_classes(spark):
    a, b = prose(1, 120), prose(2, 200)
    texts = [(5, " ".join(a)), (6, " ".join(edited(a, 60)).upper()), (7, " ".join(b)), (8, " ".join(b)), (8, " ".join(b))]
    texts += [(9, " ".join(prose(3, 120))), (10, " ".join(edited(a, *range(0, 120, 9)))), *ODD]
    got = near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()
    classes = {r.doc_id: r.class_id for r in got}
    assert len(got) == len(texts)
    assert classes == {5: 5, 6: 5, 7: 7, 8: 7, 9: 9, 10: 10, 90: 90, 91: 91, 92: 92, 93: 92, 94: 94, None: None, 95: 95}
    assert {r.doc_id for r in got if not r.kept} == {6, 8, 93}
    assert near_duplicates.near_duplicate_classes(frame(spark, []).limit(0)).count() == 0


@pytest.mark.parametrize("few", [32, 4])
def test_near_duplicates_among_pages_with_much_in_common(spark, monkeypatch, few):
    """Pages share most of their text, which makes none of them near duplicates; each has one real partner."""
    monkeypatch.setattr(near_duplicates, "FEW", few)
    common = prose(1, 170)
    pages = [[*common, *prose(100 + k // 2, 13), *prose(1000 + k, 17)] for k in range(160)]
    got = near_duplicates.near_duplicate_classes(frame(spark, [" ".join(p) for p in pages])).collect()
    assert {r.doc_id: r.class_id for r in got} == {k: k - k % 2 for k in range(160)}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    elements = rng.integers(1, 1 << 63, 60).astype(np.uint64)
    one, two = rng.uniform(0.2, 3, 60), rng.uniform(0.2, 3, 60)
    both = near_duplicates.dart_signatures(
        np.tile(elements, 2), np.repeat([0, 1], 60), np.concatenate([one, two]), 2, 4000
    )
    assert (both[0] == both[1]).mean() == pytest.approx(np.minimum(one, two).sum() / np.maximum(one, two).sum(), abs=0.04)


def test_repeated_passages(spark):
    passage = " ".join(prose(10, 70))
    texts = [" ".join(prose(k, 60)) + " " + passage * (k < 3) + " " + " ".join(prose(k + 50, 60)) for k in range(6)]
    docs = frame(spark, [*enumerate(texts), *ODD])
    found = paragraphs.repeated_paragraphs(docs).collect()
    assert {r.doc_id for r in found} == {0, 1, 2}
    assert all(texts[r.doc_id].encode()[r.start :][: r.length].decode() in passage for r in found)
    assert Counter(r.group_id for r in found if not r.removed) == dict.fromkeys({r.group_id for r in found}, 1)
    cut = {r.doc_id: r.text for r in paragraphs.remove_repeated_paragraphs(docs).collect()}
    assert sum(passage in t for t in cut.values() if t) == 1
    assert [cut[k] for k in (3, 4, 5)] == texts[3:] and cut[90] is None and len(cut) == len(texts) + len(ODD)


def test_passages_are_cut_from_end_to_end(spark):
    """Each passage of 51 words stays once, and its copy goes with its first and last words."""
    rows, alone = [], {}
    for k in range(60):
        passage, around = prose(1000 + k, 51), [prose(5000 + 4 * k + n, 40) for n in range(4)]
        for n in (0, 1):
            rows.append((2 * k + n, " ".join([*around[n], "left", str(n), *passage, "right"[n:], *around[n + 2]])))
            alone[2 * k + n] = " ".join([*around[n], "left", str(n), "right"[n:], *around[n + 2]])
    texts = dict(rows)
    cut = {r.doc_id: r.text for r in paragraphs.remove_repeated_paragraphs(frame(spark, rows)).collect()}
    for k in range(0, 120, 2):
        left = [n for n in (k, k + 1) if cut[n] == texts[n]]
        assert len(left) == 1
        assert cut[2 * k + 1 - left[0]].split() == alone[2 * k + 1 - left[0]].split()


def test_shared_pieces_are_found_without_sorting_all(spark, monkeypatch, capsys):
    def explained(table, job):
        if job == "passage-shared":
            table.explain()
        return stage(table, job)

    monkeypatch.setattr(paragraphs, "stage", explained)
    passage = " ".join(f"shared{k}" for k in range(80))
    found = paragraphs.repeated_paragraphs(frame(spark, [(1, passage), (2, f"{passage} more"), (3, "other words")])).collect()
    assert {r.doc_id for r in found} == {1, 2}
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_passages_with_changed_words(spark):
    """A copy goes whole if a word inside it, near its end or several side by side were changed."""
    passage = prose(20, 120)
    copies = [passage, edited(passage, 60), edited(passage, 5, 115), [*passage[:50], "two", "more", *passage[50:]]]
    ends = [(prose(100 + k, 40), prose(200 + k, 40)) for k in range(4)]
    rows = [(k, " ".join([*a, "left", str(k), *copies[k], str(k), "right", *b])) for k, (a, b) in enumerate(ends)]
    cut = {r.doc_id: r.text for r in paragraphs.remove_repeated_paragraphs(frame(spark, rows)).collect()}
    assert sorted(len(t.split()) for t in cut.values())[:3] == [84] * 3
    assert [k for k, t in rows if cut[k] == t]


def test_leaks_with_other_slots(spark):
    item = "A train leaves Rome at 9 and runs 120 km to reach the coast before 9 more trains leave"
    same = "so " + item + " today"
    refilled = item.replace("9", "7").replace("120", "300").replace("Rome", "Oslo")
    uneven = item.replace("at 9", "at 7")
    docs = frame(spark, [(1, same), (2, "We ask: " + refilled), (3, uneven), (4, " ".join(prose(1, 90))), *ODD])
    bench = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.refilled) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(1, 1, False), (2, 1, True)}


def test_leaks_of_short_items_and_longer_names(spark):
    item = "A train leaves Rome at 9 and then the driver meets Anna before the bridge"
    longer = item.replace("Rome", "New York").replace("Anna", "Mary Ann Lee")
    docs = frame(spark, [(1, "so " + longer), (2, "Tell me: how many legs has a spider?"), (3, "how many legs has a"), *ODD])
    bench = spark.createDataFrame([(1, item), (2, "How many legs has a spider?"), (3, "7 8")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.refilled) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(1, 1, True), (2, 2, False)}


def test_leaks_in_texts_of_endless_names_and_numbers(spark):
    item = "how many legs has a spider that lost one of its own"
    docs = frame(spark, [(1, "a" + " Bo" * 50_000 + ". " + item), (2, "1" + ",2" * 50_000 + " " + item)])
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_leaks(docs, bench).collect()} == {1, 2}


def test_texts_that_share_nothing_with_the_benchmark_are_left_out_early(spark, monkeypatch):
    """Repeated rows are reported each; a benchmark too large to be listed in the plan gives the same rows."""
    kept = {}

    def noted(table, job, **more):
        kept[job] = stage(table, job, **more)
        return kept[job]

    monkeypatch.setattr(decontamination, "stage", noted)
    item = "a farmer has some sheep in his field and sells half of them at the market every second week"
    docs = frame(spark, [(1, item), (1, item), (2, f"so {item}"), (3, " ".join(prose(1, 90))), (4, item[:30]), *ODD])
    bench = spark.createDataFrame([(1, item), (2, "Where do sheep sleep?"), (2, None)], "item_id long, text string")
    found = sorted(decontamination.find_leaks(docs, bench).collect())
    assert [(r.doc_id, r.first_word) for r in found] == [(1, 0), (1, 0), (2, 1)]
    assert sorted(r.doc_id for r in kept["benchmark-texts"].collect()) == [1, 1, 2, 4]
    monkeypatch.setattr(decontamination, "LISTED_WINDOWS", 0)
    assert sorted(decontamination.find_leaks(docs, bench).collect()) == found
    assert decontamination.find_leaks(docs, bench.limit(0)).isEmpty()


def test_leaks_with_a_word_more_or_less(spark):
    item = "a farmer has some sheep in his field and sells half of them at the market every second week"
    more, less = item.replace("field", "green field"), item.replace("his field", "field")
    docs = frame(spark, [(1, "so " + more), (2, less), (3, "we ask " + item)])
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = sorted((r.doc_id, r.first_word) for r in decontamination.find_leaks(docs, bench).collect())
    assert found == [(1, 1), (2, 0), (3, 2)]


def test_languages_on_held_out_texts(spark):
    made = {"aa": "bdgan", "bb": "kliot", "cc": "mprsu"}  # made-up languages, told apart by their letters
    rows = []
    for k in range(300):
        lang = list(made)[k % 3]
        rng = random.Random(k)
        rows.append((k, " ".join("".join(rng.choices(made[lang] + "e", k=4)) for _ in range(12)), lang))
    docs = frame(spark, rows)
    model = language.fit_language_model(docs.where("doc_id >= 60"))
    got = language.predict_languages(docs.where("doc_id < 60").unionByName(frame(spark, ODD)), model).collect()
    assert len(got) == 60 + len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang == r.lang_pred for r in got if r.lang) >= 58
    assert {r.lang_pred for r in got if r.doc_id in (90, 92, 94)} == {language.UNKNOWN}
    nothing = language.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.predict_languages(docs.limit(3), nothing).collect()} == {language.UNKNOWN}


def test_language_fit_gives_memory_back(spark, monkeypatch):
    """Once the examples are gone, and not while they are still held."""
    held, released, fit = [], [], language.fit_ftrl

    def watched(examples, classes):
        held.extend(weakref.ref(at) for at, _, _ in examples)
        return fit(examples, classes)

    monkeypatch.setattr(language, "fit_ftrl", watched)
    monkeypatch.setattr(language, "release_memory", lambda: released.append(sum(at() is not None for at in held)))
    docs = spark.createDataFrame([("aa", "one two"), ("bb", "drei vier")] * 5, "lang string, text string")
    language.fit_language_model(docs)
    assert len(held) == 10
    assert released == [0]


def test_staged_table_leaves_no_shuffled_files(spark):
    def shuffled() -> set[Path]:
        return set(Path(spark.conf.get("spark.local.dir", "/tmp")).glob("blockmgr-*/*/shuffle_*.data"))

    before = shuffled()
    grouped = stage(spark.range(1000).groupBy(F.col("id") % 7).count(), "grouped")
    for _ in range(50):  # they may go a moment later
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert grouped.count() == 7


def test_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", 7)
    texts = [(k, "é" * (k % 5)) for k in range(40)] + [(3, "x"), (3, "x"), (None, None)]
    rows = sharding.assign_shards(frame(spark, texts), 4).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((k, 16 + len((t or "").encode())) for k, t in texts)
    assert {r.text_crc32 for r in rows if r.doc_id == 1} == {zlib.crc32("é".encode())}
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in ordered]
    assert ids == sorted(ids)
    for shard in range(4):
        own = [r for r in ordered if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 4) <= 24
    assert sharding.assign_shards(frame(spark, texts).limit(0), 4).count() == 0


def test_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 90)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(600, 8)) * rng.uniform(0.5, 2, size=(600, 1))
    matrix[7] = matrix[8]
    rows = [(k, v.tolist()) for k, v in enumerate(matrix)]
    odd = [(900, None), (901, [0.0] * 8), (902, [math.nan] * 8), (903, [None] * 8), (904, [math.inf] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = matrix @ matrix[query]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r for r, *_ in own] == list(range(1, 11))
        assert all(s == pytest.approx(scores[v]) and v != query for _, v, s in own)
        scores[query] = -np.inf
        hits += len({v for _, v, _ in own} & set(np.argsort(-scores)[:10].tolist()))
    assert len(got) == 300 and hits >= 270
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_few_vectors_are_all_neighbours(spark):
    matrix = np.random.default_rng(4).normal(size=(20, 64))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table, 20).collect()
    assert Counter(r.query_id for r in got) == dict.fromkeys(range(20), 19)


def test_visits_go_on_until_enough_rows_are_met():
    rng = np.random.default_rng(5)
    for _ in range(200):
        vectors = rng.normal(size=(25, 64))
        hashing = neighbours.Hashing(rng.normal(size=(1, 3, 65)), rng.random((1, 3)), np.linalg.norm(vectors, axis=1).max(), 0.4)
        buckets, of, sizes = np.unique(hashing.buckets(vectors, 0), axis=0, return_inverse=True, return_counts=True)
        wave = hashing.visits(vectors, 0, buckets, sizes, 21)
        assert (((wave > 0) * sizes).sum(axis=1) >= 21).all()
        assert (np.sort(wave, axis=1)[:, -1] <= neighbours.waves(len(buckets))[-1]).all()
