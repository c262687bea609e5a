"""Finding and hashing the words of many texts at once.

A batch of texts becomes one array of code points. Word boundaries, word hashes
and the text each word belongs to are then computed with a few array passes,
which costs some ten nanoseconds per character whatever the text holds.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_CHARS = 1 << 19
SEPARATOR, LETTER, SINGLE, OTHER = 0, 1, 2, 3
#: Codes from here on are no characters; callers use them for marks of their own.
FIRST_MARK = sys.maxunicode + 1

#: Spans are hashed modulo a prime: modulo a power of two, texts with equal hashes are easy to build.
_PRIME_BITS = np.uint64(31)
_PRIME = np.uint64((1 << 31) - 1)
_CACHED = 1 << 13
_BASES = (1_103_515_245, 1_583_458_089)


class Words(NamedTuple):
    """The words of a chunk in reading order: hash, text number, start and end code."""

    hashes: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def chunks(sizes: list[int], limit: int = CHUNK_CHARS) -> Iterator[slice]:
    """Runs of neighbouring texts of about ``limit`` characters; a longer text runs alone."""
    first = total = 0
    for i, n in enumerate(sizes):
        if i > first and total + n > limit:
            yield slice(first, i)
            first, total = i, 0
        total += n
    if first < len(sizes):
        yield slice(first, len(sizes))


def text_runs(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
    """The ids (first column) and texts (second) of a batch, about ``CHUNK_CHARS`` characters at a time; null is empty."""
    for run in chunks(pc.binary_length(batch.column(1)).fill_null(0).to_pylist()):
        rows = batch.slice(run.start, run.stop - run.start)
        yield rows.column(0).to_pylist(), [t or "" for t in rows.column(1).to_pylist()]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of ``texts`` in one array, and the bounds of each text in it."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), bounds


@cache
def blank_separated() -> np.ndarray:
    """Character classes for words that space, tab and line breaks separate."""
    kinds = np.full(FIRST_MARK, OTHER, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = SEPARATOR
    return kinds


#: No letter, number or separator is assigned from here on.
_ASSIGNED = 0x33500


@cache
def letters_and_digits() -> np.ndarray:
    """Character classes for words of letters and digits; all else separates."""
    kinds = np.full(FIRST_MARK, SEPARATOR, np.uint8)
    kinds[:_ASSIGNED] = [LETTER if chr(c).isalnum() else SEPARATOR for c in range(_ASSIGNED)]
    return kinds


@cache
def letter_number_symbol() -> np.ndarray:
    """Character classes by Unicode category: runs of letters, single numbers, runs of symbols."""
    def kind(c: int) -> int:
        category = unicodedata.category(chr(c))
        if category[0] == "L":
            return LETTER
        if category[0] == "N":
            return SINGLE
        return SEPARATOR if category[0] == "Z" or 9 <= c <= 13 or c == 0x85 else OTHER

    kinds = np.full(FIRST_MARK, OTHER, np.uint8)
    kinds[:_ASSIGNED] = [kind(c) for c in range(_ASSIGNED)]
    return kinds


def _folded(x: np.ndarray) -> np.ndarray:
    """Values below 2**62 as smaller ones with the same remainder."""
    return (x & _PRIME) + (x >> _PRIME_BITS)


def _remainders(x: np.ndarray) -> np.ndarray:
    """Values below 2**62 modulo the prime."""
    x = _folded(_folded(x))
    return x + ((x + np.uint64(1)) >> _PRIME_BITS) & _PRIME


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """Powers 0..size-1 of ``base`` modulo the prime; ``size`` is a power of two."""
    if size == 1:
        return np.ones(1, np.uint32)
    half = _powers.__wrapped__(base, size // 2)
    return np.concatenate([half, _remainders(half * np.uint64(pow(base, size // 2, int(_PRIME)))).astype(np.uint32)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class PrefixPolynomials:
    """Hashes of any spans of a sequence, from the prefix sums of two polynomials modulo a prime.

    The polynomials may read different values (below 2**31) of the same places.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.size = 1 << max(len(first), CHUNK_CHARS).bit_length()
        self.sums = []
        for base, values in zip(_BASES, (first, second)):
            powers, sums = _powers(base, self.size), np.zeros(len(values) + 1, np.uint64)
            for k in range(0, len(values), _CACHED):  # short runs stay in the processor's cache
                terms = _folded(values[k : k + _CACHED] * powers[k : k + _CACHED][: len(values) - k])
                terms[0] += sums[k]
                np.cumsum(terms, out=sums[k + 1 : k + 1 + len(terms)])
            self.sums.append(sums)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span; equal spans hash alike wherever they stand."""
        hashes = np.empty(len(starts), np.uint64)
        inverses = [_powers(pow(base, -1, int(_PRIME)), self.size) for base in _BASES]
        for k in range(0, len(starts), _CACHED):
            s, e = starts[k : k + _CACHED], ends[k : k + _CACHED]
            low, high = (
                _remainders(_folded(_folded(sums[e] - sums[s])) * inverse[s]) for sums, inverse in zip(self.sums, inverses)
            )
            hashes[k : k + _CACHED] = mixed(low | high << _PRIME_BITS)
        return hashes


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of codes; equal spans hash alike wherever they stand."""
    values = codes.astype(np.uint64) + np.uint64(1)
    return PrefixPolynomials(values, values).spans(starts, ends)


def find_words(codes: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> Words:
    """The words of texts given by ``code_points``: runs of one class, or single characters."""
    n = len(codes)
    kinds = classes[codes] if n == 0 or codes.max() < len(classes) else np.where(
        codes < len(classes), classes[np.minimum(codes, len(classes) - 1)], SINGLE
    )
    new = np.ones(n + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=new[1:n])
    new[:n] |= kinds == SINGLE
    new[bounds] = True
    edges = np.flatnonzero(new)
    starts, ends = edges[:-1], edges[1:]
    inside = kinds[starts] != SEPARATOR
    starts, ends = starts[inside], ends[inside]
    owner = np.searchsorted(bounds, starts, "right") - 1
    return Words(hash_spans(codes, starts, ends), owner, starts, ends)


def hash_words(words: list[str]) -> np.ndarray:
    """The hash that ``find_words`` gives each of ``words``."""
    codes, bounds = code_points(words)
    return hash_spans(codes, bounds[:-1], bounds[1:])


def text_words(texts: list[str]) -> Words:
    """Lower-cased words of letters and digits."""
    return find_words(*code_points([t.lower() for t in texts]), letters_and_digits())
