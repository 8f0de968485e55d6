"""Vectorized tokenization into 64-bit word hashes, without allocating a Python string per word.

A word is a case-insensitive run of letters, digits and combining marks. In scripts that are written
without spaces, each character is a word.
"""

import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SEPARATOR, JOINING, SOLITARY = 0, 1, 2
MARK_BLOCKS = range(0x0300, 0x2000)
# Kana and the two main ranges of Han ideographs.
UNSPACED_BLOCKS = (
    slice(0x3040, 0x3100),
    slice(0x3400, 0xA000),
    slice(0x20000, 0x32400),
)

# The multipliers are odd, so they are invertible modulo 2**64.
CHARACTER_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0x2545F4914F6CDD1D

# Working memory depends on the chunk size rather than the text length.
CHUNK_CHARS = 2**17


class Words(NamedTuple):
    """Word offsets and hashes for a text. ``forms`` has one row of whole-word hashes, then one per stem length."""

    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        return self.forms[0]


def all_characters() -> np.ndarray:
    """Return an array of all Unicode characters, indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each run of ``n`` consecutive words, in order. Only the high bits are well mixed."""
    hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.int64)
    for offset in range(n):
        hashes = (hashes + word_hashes[offset : offset + len(hashes)]) * WORD_BASE
    return hashes


class WordHasher:
    """Tokenizes text and hashes its words. The lookup tables take milliseconds to build, so create one per task."""

    def __init__(self, stem_lengths: Sequence[int] = ()):
        characters = all_characters()
        self._kinds = np.char.isalnum(characters).astype(np.uint8)
        self._kinds[
            [code for code in MARK_BLOCKS if unicodedata.category(chr(code))[0] == "M"]
        ] = JOINING
        for block in UNSPACED_BLOCKS:
            self._kinds[block] *= SOLITARY
        uppercase_codes = np.flatnonzero(np.char.isupper(characters))
        self._lower = characters.view(np.uint32).copy()
        self._lower[uppercase_codes] = [
            ord(chr(code).lower()[0]) for code in uppercase_codes
        ]
        self._powers = _powers(CHARACTER_BASE)
        self._inverse_powers = _powers(pow(CHARACTER_BASE, -1, 2**64))
        self._form_lengths = np.array([CHUNK_CHARS, *stem_lengths])[:, None]

    def __call__(self, text: str) -> Words:
        chunks, start = [], 0
        while len(text) - start > CHUNK_CHARS:
            boundaries = np.flatnonzero(
                self._kinds[code_points(text[start : start + CHUNK_CHARS])] != JOINING
            )
            end = start + (int(boundaries[-1]) + 1 if len(boundaries) else CHUNK_CHARS)
            chunks.append(self._words(text[start:end], start))
            start = end
        last_chunk = self._words(text[start:], start)
        return (
            Words(*map(np.hstack, zip(*chunks, last_chunk, strict=True)))
            if chunks
            else last_chunk
        )

    def _words(self, chunk: str, offset: int) -> Words:
        """Tokenize a chunk. Each word's polynomial hash is a difference of prefix sums, shifted to position zero."""
        codes = code_points(f" {chunk} ")
        char_classes = self._kinds.take(codes)
        is_boundary = (char_classes[:-1] & char_classes[1:]) != JOINING
        starts = np.flatnonzero(is_boundary & (char_classes[1:] != SEPARATOR))
        ends = np.flatnonzero(is_boundary & (char_classes[:-1] != SEPARATOR))
        prefix_sums = np.cumsum(self._lower.take(codes) * self._powers[: len(codes)])
        form_ends = np.minimum(ends, starts + self._form_lengths)
        forms = (prefix_sums[form_ends] - prefix_sums[starts]) * self._inverse_powers[
            starts
        ]
        forms = np.where(form_ends < ends, ~forms, forms)
        return Words(starts + offset, ends + offset, forms ^ (forms << 29))


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(CHUNK_CHARS + 2, base, np.uint64)).view(np.int64)
