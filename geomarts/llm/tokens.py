"""Token ids of whole texts, remembering words the worker has seen."""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterable

from tokenizers import Tokenizer

# Distinct words and word parts a worker remembers before it starts anew.
WORDS, PARTS = 800_000, 400_000

# What the vocabulary's own pre-tokenizer cuts a lower-case word into, for the
# characters of _PLAIN; other words go through the whole tokenizer.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|(?:[^\w]|_)+")
_PLAIN = re.compile(r"[!-;=-~À-įı-ž]+")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as a printable character: itself, or one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class WordTokenizer:
    """Ids of a vocabulary that drops white space, such as a BPE with word ends.

    A token of such a vocabulary never reaches over a space or line break, so
    a text's ids are those of its words in a row, and a word is tokenized once
    while the worker remembers it.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.part_ids = self.whole.model.tokenize
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            shown = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[part] = _packed([t.id for t in self.part_ids(shown)])
        return ids

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._part(word.lower())
        if _PLAIN.fullmatch(word):
            return b"".join(map(self._part, _PARTS.findall(word.lower())))
        return _packed(self.whole.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The text's ids, four bytes each, little-endian."""
        if len(self.words) > WORDS:
            self.words.clear()
        if len(self.parts) > PARTS:
            self.parts.clear()
        known, words = self.words, text.replace("\n", " ").split(" ")
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            for w in words:
                if w not in known:
                    known[w] = self._word(w)
            return b"".join([known[w] for w in words])


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file."""
    return WordTokenizer(path)
