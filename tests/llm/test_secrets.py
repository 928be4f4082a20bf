"""Secrets in plain sight and behind layers of encodings. All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import random
import re
import zlib
from urllib.parse import quote

from shopframe.llm.secrets import find_secrets, scan_text

KEY = "AKIA" + "Q7" * 8
ASSIGNED = "api_key = 'zk83hfq0Lmw2'"


def b64(data: bytes | str) -> str:
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


def hidden(text: str) -> list[tuple[str, str, str]]:
    """Kind, covered text and encodings of what isn't in plain sight."""
    return [(kind, text[start:end], how) for kind, start, end, how in scan_text(text)[0] if how]


def plain(text: str) -> list[tuple[str, int, int]]:
    """The plain secrets, found kind by kind in the most literal way."""
    out = []
    for k, (pattern, flags, least) in enumerate([
        (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 8),
        (r"AKIA[A-Z0-9]+", 0, 16),
        (r"[0-9a-f]+", 0, 32),
    ]):
        for m in re.finditer(pattern, text, flags):
            if len(m[2] if k == 0 else m[0]) >= least:
                out.append((m.start(), k, m.end()))
    return [(("assign", "access", "hex")[k], start, end) for start, k, end in sorted(out)]


def test_plain_secrets_equal_a_literal_search():
    rng = random.Random(5)
    pieces = ["token", "secret", "PassWord", "apikey", "api_key", ":", "=", " ", '"', "'", "AKIA", "ABCDEF0123", "abcdef01" * 3, "é", "x", "\n", "ſecret", "-"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert [(kind, start, end) for kind, start, end, how in scan_text(text)[0] if not how] == plain(text), text


def test_layers_are_unwrapped_and_places_mapped():
    assert hidden(f"é see {quote(ASSIGNED)} there") == [("assign", quote(ASSIGNED)[:-3], "url")]
    escaped = "".join(f"\\u{ord(c):04x}" for c in KEY)
    assert hidden(f"😀 {escaped}.") == [("access", escaped, "unicode")]
    assert hidden("".join(f"&#{ord(c)};" for c in KEY))[0][0] == "access"
    run = b64("xyz" + KEY + "  ")  # three letters before the key are four in base64
    assert hidden(f"a {run} b") == [("access", run[4:31], "base64")]
    assert hidden(f"/path/{b64(KEY)}")[0][0] == "access"  # glued to other base64 letters
    lines = base64.encodebytes(("y " * 60 + KEY + " z" * 60).encode()).decode()
    assert [kind for kind, _, _ in hidden(lines)] == ["access"]
    for name, pack in (("gzip", gzip.compress), ("zlib", zlib.compress), ("bzip2", bz2.compress)):
        run = b64(pack(b"so: " + KEY.encode()))
        assert [(kind, how) for kind, _, how in hidden(f"a {run} b")] == [("access", f"base64 {name}")]
    deep = KEY
    for _ in range(3):
        deep = quote(b64(gzip.compress(deep.encode())), safe="")
    assert hidden(deep)[0][2].split().count("gzip") == 3


def test_equal_secrets_in_two_places_and_blocks_too_large():
    run = b64(" " + KEY)
    assert len(hidden(f"{run} {run}")) == 2
    bomb = b64(gzip.compress(b"\0" * 100_000))
    assert scan_text(bomb, most_bytes=99_999)[1] == 1
    assert scan_text(bomb, most_bytes=100_000)[1] == 0


def test_documents(spark, sf001):
    rows = [(1, None, "a"), (2, "", "b"), (2, f"{KEY} " + "word " * 200_000 + KEY, "c"), (None, b64(KEY + "!!"), "d"), (3, "plain", "e")]
    rows.append((4, KEY.replace("A", "\\u0041"), "f"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = sorted(((r.doc_id or 0, [(s.kind, s.start) for s in r.secrets]) for r in find_secrets(docs).collect()))
    assert found == [(0, [("access", 0)]), (1, []), (2, []), (2, [("access", 0), ("access", 1_000_021)]), (3, []), (4, [("access", 0)])]
    assert find_secrets(docs.limit(0)).count() == 0


def test_digests(spark, tmp_path):
    from shopframe.llm.secrets import document_secrets

    texts = [f"{ASSIGNED} and {KEY}", None, "e0" * 20 + " " + b64(KEY + " ")]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_secrets(spark, str(tmp_path)).collect():
        base = ",".join(f"{kind}:{start}:{end}" for kind, start, end in plain(texts[row.doc_id] or ""))
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == [(1, 1, 0), (0, 0, 0), (0, 0, 1)][row.doc_id]
        assert set(base.split(",")) - {""} <= set(row.spans.split(","))
