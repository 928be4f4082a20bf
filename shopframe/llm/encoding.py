"""Fast exact encoding of whole texts with vocabulary files of the tokenizers library.

Text repeats its words, so each word is encoded once per Python worker and
looked up afterwards. Splitting at single spaces is exact for the two
supported kinds of file: no match of their split patterns crosses a space
that follows a non-space character. Texts with runs of white space, where
that does not hold, are encoded whole.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from threading import Timer
from time import monotonic
from unicodedata import is_normalized

import numpy as np

from shopframe.llm.memory import release_memory

#: Words kept per worker before the older ones are forgotten; about 270 bytes each.
CACHE_WORDS = 400_000
#: Seconds without a text after which a worker forgets its words, since its next tasks may need the memory for other work.
IDLE_SECONDS = 4

#: Punctuation that may end a word; the apostrophe isn't among it, since "'s" and its like are pieces of their own.
MARKS = ".,;:!?*$%&#)\"-"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or, by default, in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies print each byte: visible Latin-1 as itself, the rest from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _WhiteSpaceRun(Exception):
    """A text holds white space that makes word-by-word encoding inexact."""


class _Words(dict):
    """Word -> its ids as little-endian uint32 bytes, with ``prefix`` put before each word."""

    def __init__(self, tokenizer, prefix: str, fold_case: bool):
        super().__init__()
        self._tokenizer, self._prefix, self._fold = tokenizer, prefix, fold_case
        self._model = tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._printed_prefix = self._print(prefix)
        self._older: dict[str, bytes] = {}
        self._tails: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _print(self, text: str) -> str:
        """How the vocabulary prints ``text``; ASCII letters print as themselves."""
        return text.encode().decode("latin-1").translate(self._letters)

    def _is_letters(self, word: str) -> bool:
        """Whether the split patterns see ``word`` as one run of letters, also once it is folded.

        Folding must equal lower(): the files normalise first and then lower letter by letter.
        """
        if not word.isalpha():
            return False
        if word.isascii() or not self._fold:
            return True
        low = word.lower()
        return len(low) == len(word) and "\u03a3" not in word and is_normalized("NFC", word + low)

    def _tail(self, marks: str) -> bytes:
        """The ids of punctuation that follows a letter; the split patterns always part the two."""
        ids = self._tails.get(marks)
        if ids is None:
            ids = self._whole("a" + marks)[4:]
            if len(marks) <= 3:
                self._tails[marks] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        if self._is_letters(word):
            text = word.lower() if self._fold else word
            text = self._printed_prefix + (text if text.isascii() else self._print(text))
            return array("I", [t.id for t in self._model(text)]).tobytes()
        stem = word.rstrip(MARKS)
        if len(stem) < len(word) and self._is_letters(stem):
            return self[stem] + self._tail(word[len(stem) :])
        if not self._fold and (not word or not word.isprintable()):
            raise _WhiteSpaceRun
        return self._whole(self._prefix + word)

    def forget(self) -> None:
        """Drop all words."""
        self._older = {}
        self.clear()

    def __missing__(self, word: str) -> bytes:
        ids = self._older.pop(word, None)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= CACHE_WORDS:
            self._older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts to ids with one vocabulary file, special tokens read as ordinary text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._spaces_matter = self._tokenizer.normalizer is None
        if self._spaces_matter:
            self._first = _Words(self._tokenizer, "", False)
            self._later = _Words(self._tokenizer, " ", False)
            self._newline = self._first._whole("\n")
        else:
            self._first = self._later = _Words(self._tokenizer, "", True)
        self._used, self._watch = monotonic(), None

    def _forget_when_idle(self) -> None:
        idle = monotonic() - self._used
        if idle < IDLE_SECONDS:
            self._watch = Timer(IDLE_SECONDS - idle, self._forget_when_idle)
            self._watch.daemon = True
            self._watch.start()
        else:
            self._watch = None
            self._first.forget()
            self._later.forget()
            release_memory()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian uint32 bytes; no bytes for an empty text."""
        self._used = monotonic()
        if self._watch is None:
            self._forget_when_idle()
        if not self._spaces_matter:
            return b"".join(map(self._later.__getitem__, text.replace("\n", " ").split(" ")))
        try:
            lines = []
            for line in text.split("\n"):
                first, *later = line.split(" ")
                lines.append(self._first[first] + b"".join(map(self._later.__getitem__, later)))
            return self._newline.join(lines)
        except _WhiteSpaceRun:
            return self._first._whole(text)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a file; it keeps its words from task to task."""
    return Encoder(path)
