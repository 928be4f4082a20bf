"""Secrets in texts, also where they hide behind encodings.

Each text starts a worklist of layers. A layer is scanned, and every URL or
Unicode escape, base64 run and compressed block in it makes a further layer,
until no new one appears. A layer knows where its letters lie in the text, so
what is found in it is reported at the place that a reader has to clean.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind, pattern and least length of its last group (or of the whole match).
SECRETS = [
    ("assign", re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 32),
]
ORDER = {kind: k for k, (kind, _, _) in enumerate(SECRETS)}

#: Bytes that the compressed blocks of one text may unfold to, all together; blocks beyond are reported as unopened.
MOST_BYTES = 1 << 26

_URL = re.compile(r"%([0-9A-Fa-f]{2})")
_UNICODE = re.compile(
    r"\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});"
)
_DECIMAL = 6  # the group of _UNICODE that isn't hexadecimal
#: The shortest secret has 14 letters, 19 in base64. Longer runs may be broken into lines.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]+|[A-Za-z0-9+/_-]{19,})")
#: How compressed data begins, and what unfolds it.
_COMPRESSED = [
    ("gzip", re.compile(rb"\x1f\x8b\x08"), lambda: zlib.decompressobj(31)),
    ("zlib", re.compile(rb"\A\x78[\x01\x5e\x9c\xda]"), zlib.decompressobj),
    ("bzip2", re.compile(rb"BZh[1-9]1AY&SY"), bz2.BZ2Decompressor),
    ("xz", re.compile(rb"\xfd7zXZ\x00"), lzma.LZMADecompressor),
]

#: Every text with a secret or a further layer matches this; Arrow checks whole batches with it, a hundred times faster.
_WORTH_A_LOOK = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{12}"""
    r"""|[A-Za-z0-9+/_-]{19}|%[0-9A-Fa-f]{2}|\\[uUx]|&#"""
)

Place = Callable[[int, int], tuple[int, int]]


@dataclass
class Layer:
    """A decoded text, the encodings undone to get it, and the place of its spans in the whole text."""

    text: str
    undone: tuple[str, ...]
    place: Place


def _letter(code: int) -> str:
    return chr(code) if code < 0xD800 or 0xDFFF < code < 0x110000 else "�"


def _unescaped(layer: Layer, name: str, escape: re.Pattern, read: Callable[[re.Match], str]) -> Iterator[Layer]:
    """The layer with each escape replaced by its letter, if it has any."""
    parts, at, shift, last, length = [], [], [0], 0, 0
    for found in escape.finditer(layer.text):
        parts += [layer.text[last : found.start()], read(found)]
        length += found.start() - last + 1
        at.append(length - 1)
        shift.append(shift[-1] + len(found[0]) - 1)
        last = found.end()
    if at:

        def place(start: int, end: int) -> tuple[int, int]:
            return layer.place(start + shift[bisect_left(at, start)], end + shift[bisect_left(at, end)])

        yield Layer("".join(parts) + layer.text[last:], (*layer.undone, name), place)


def _from_base64(layer: Layer, unfold: Callable) -> Iterator[Layer]:
    """What the layer's base64 runs hold. A run may be glued to letters before it, so all four beginnings are tried."""
    for run in _BASE64.finditer(layer.text):
        raw = np.frombuffer(run[0].encode(), np.uint8)
        at = np.flatnonzero(raw > 32)
        letters = raw[at].tobytes().translate(bytes.maketrans(b"-_", b"+/"))
        for skip in range(4):
            part = letters[skip:]
            part = part[: len(part) - (len(part) % 4 == 1)]
            data = base64.b64decode(part + b"=" * (-len(part) % 4))

            def place(start: int, end: int, run=run, at=at, skip=skip) -> tuple[int, int]:
                first, last = skip + start * 4 // 3, skip + (end * 4 + 2) // 3 - 1
                return layer.place(run.start() + int(at[first]), run.start() + int(at[min(last, len(at) - 1)]) + 1)

            inner = Layer(data.decode("latin-1"), (*layer.undone, "base64"), place)
            yield inner
            yield from unfold(inner, data)


def scan_text(text: str, most_bytes: int = MOST_BYTES) -> tuple[list[tuple[str, int, int, str]], int]:
    """The secrets of a text as (kind, start, end, encodings), in order of place, and the number of unopened blocks.

    Places count code points of ``text``. For a secret within an encoded part they cover the letters that
    encode it, and for one in a compressed block the whole block.
    """
    found, seen, left, unopened = {}, set(), most_bytes, set()

    def unfold(layer: Layer, data: bytes) -> Iterator[Layer]:
        nonlocal left
        for name, start, method in _COMPRESSED:
            for begin in start.finditer(data):
                whole = layer.place(begin.start(), len(data))
                try:
                    stream = method()
                    out = stream.decompress(data[begin.start() :], left + 1)
                except (zlib.error, OSError, lzma.LZMAError):
                    continue  # other data that only begins alike
                if len(out) > left:
                    unopened.add(whole)
                    continue
                left -= len(out)
                inner = Layer(out.decode("latin-1"), (*layer.undone, name), lambda start, end, whole=whole: whole)
                yield inner
                yield from unfold(inner, out)

    work = deque([Layer(text, (), lambda start, end: (start, end))])
    while work:
        layer = work.popleft()
        key = (layer.text, layer.place(0, len(layer.text))) if layer.text else None
        if key is None or key in seen:
            continue
        seen.add(key)
        for kind, pattern, least in SECRETS:
            for match in pattern.finditer(layer.text):
                if len(match[match.re.groups]) >= least:
                    found.setdefault((kind, *layer.place(*match.span())), " ".join(layer.undone))
        work.extend(_unescaped(layer, "url", _URL, lambda m: _letter(int(m[1], 16)) if m[1] < "8" else "�"))
        work.extend(_unescaped(layer, "unicode", _UNICODE, lambda m: _letter(int(m[m.lastindex], 10 if m.lastindex == _DECIMAL else 16))))
        work.extend(_from_base64(layer, unfold))
    rows = [(*span, undone) for span, undone in found.items()]
    return sorted(rows, key=lambda f: (f[1], ORDER[f[0]], f[2])), len(unopened)


_FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("encodings", pa.string())]))
_NAMES = _FINDINGS.value_type.names


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, unopened = [[]] * len(batch), [0] * len(batch)
        worth = pc.fill_null(pc.match_substring_regex(batch.column(1), _WORTH_A_LOOK), False)
        for row in np.flatnonzero(worth.to_numpy(zero_copy_only=False)):
            secrets, unopened[row] = scan_text(batch.column(1)[row].as_py())
            found[row] = [dict(zip(_NAMES, secret, strict=True)) for secret in secrets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, _FINDINGS), pa.array(unopened, pa.int32())], ["doc_id", "secrets", "unopened"]
        )


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of every document: ``doc_id``, ``secrets`` (``kind``, ``start``, ``end``, ``encodings``) and ``unopened``.

    ``encodings`` names what was undone to see a secret, outermost first, and is empty where it stands in plain
    sight. ``unopened`` counts compressed blocks that would unfold to more than MOST_BYTES.

    One row per document, repeated rows included. A null or empty text has no secrets. Long texts are scanned
    whole, each in one task. Columns besides the two named are ignored.
    """
    named = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    fields = "secrets array<struct<kind:string,start:long,end:long,encodings:string>>, unopened int"
    return named.mapInArrow(_scan, f"doc_id {dict(named.dtypes)['doc_id']}, {fields}")


def _listed(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind each document shows, with a digest of their places and the places of all found."""
    plain = F.filter("secrets", lambda s: s["encodings"] == "")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", *map(count, ORDER), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"), "unopened"
    )
