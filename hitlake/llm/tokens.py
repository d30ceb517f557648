"""Token ids of texts, each distinct piece of text encoded once.

The vocabulary lower-cases text, drops white space and encodes each run of
letters, each digit and each run of other signs on its own. So the ids of a text
are those of its pieces in order, and pieces seen before come from a cache.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np
import regex
from tokenizers import Tokenizer

#: How the vocabulary splits text into pieces.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Texts holding these are encoded whole: lower-casing or splitting them piece by piece could differ.
_UNUSUAL = regex.compile(r"[\x1c-\x1fΣ]|<\|")
#: A text that the vocabulary must split as assumed above.
_PROBE = "It's 12 O'Clock,\tdon't STOP... Éclair\n(x_y)"
#: Words and pieces in a cache before a new one begins. The last full one is still looked up, so frequent words stay.
CACHED = 100_000


def _byte_signs() -> dict[int, str]:
    """The sign that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@functools.cache
def _is_unknown(letter: str) -> bool:
    """Whether Python does not know a letter, which the vocabulary may know to be one."""
    return unicodedata.category(letter) == "Cn"


class WordEncoder:
    """Encodes texts with the vocabulary file at `path`; ids are little-endian unsigned 32-bit."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.signs = _byte_signs()
        # A piece standing alone is a word with the same ids, so both share one cache.
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        if self.encode(_PROBE) != self._whole(_PROBE):
            raise ValueError(f"{path} splits text in another way")

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = self.known.get(piece) or self.before.get(piece)
        if not ids:
            signs = piece if piece.isascii() and piece.isalpha() else piece.encode().decode("latin-1").translate(self.signs)
            ids = np.array([t.id for t in self.model.tokenize(signs)], "<u4").tobytes()
        self.known[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        body = word.rstrip(".,")
        if body.isalpha():
            return self._piece(body) + (self._piece(word[len(body) :]) if len(body) < len(word) else b"")
        return b"".join(map(self._piece, _PIECES.findall(word)))

    def encode(self, text: str) -> bytes:
        """The same ids as the tokenizer gives for the whole text without special tokens."""
        if _UNUSUAL.search(text) or not text.isascii() and (not unicodedata.is_normalized("NFC", text) or any(map(_is_unknown, set(text)))):
            return self._whole(text)
        if len(self.known) > CACHED:
            self.known, self.before = {}, self.known
        split, known = text.lower().split(), self.known
        for word in set(split).difference(known):
            known[word] = self.before.get(word) or self._word(word)
        return b"".join([known[word] for word in split])


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each vocabulary and process, so that tasks share its cache."""
    return WordEncoder(path)
