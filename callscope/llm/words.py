"""Splitting and hashing the words of many texts at once with NumPy.

A batch of texts is joined into one UTF-8 buffer with a line feed between
texts, which belongs to no word.  Words are the maximal runs of word bytes
in that buffer, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Bytes hashed in one piece: the temporary arrays take about 30 times as much
# and should stay in the processor's cache.
PIECE_BYTES = 1 << 16
# Characters of text handled in one batch.
BATCH_CHARS = 4_000_000

_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 1 << 63, 256, dtype=np.uint64)


class WordClass:
    """A set of bytes that separate words; ``fold`` lower-cases A-Z."""

    def __init__(self, separators: Iterable[int], fold: bool):
        table = np.arange(256, dtype=np.uint8)
        if fold:
            table[65:91] += 32
        self.is_word = (~np.isin(table, np.array(list(separators),
                                                 np.uint8))).view(np.int8)
        self.values = _BYTE_VALUES[table]


_BLANKS = [32, *range(9, 14)]
#: Words between ASCII white space, unchanged.
PLAIN = WordClass(_BLANKS, fold=False)
#: Words between ASCII white space, A-Z lower-cased.
FOLDED = WordClass(_BLANKS, fold=True)
#: Digits, letters and everything beyond ASCII, A-Z lower-cased.
ALNUM = WordClass([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)],
                  fold=True)


class Words(NamedTuple):
    """The words of a batch of texts: ``first[i]:first[i + 1]`` are the
    indices of text i's words; start and end are offsets in ``buffer``."""

    buffer: bytes
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finishing steps of a common hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: list[np.ndarray] = [np.zeros(0, np.uint64)] * 2


def powers(n: int) -> list[np.ndarray]:
    """At least the first n powers, from the first on, of the hashes' odd
    multiplier, and their inverses modulo 2^64."""
    if n > len(_POWERS[0]):
        size = max(n, 2 * PIECE_BYTES)
        _POWERS[:] = (np.cumprod(np.full(size, k, dtype=np.uint64))
                      for k in (_STEP, pow(_STEP, -1, 1 << 64)))
    return _POWERS


def _pieces(raw: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer into pieces that end between words."""
    at = 0
    while at < len(raw):
        to = min(at + PIECE_BYTES, len(raw))
        while to < len(raw) and is_word[raw[to - 1]]:
            gap = np.flatnonzero(is_word[raw[to:to + PIECE_BYTES]] == 0)
            to = to + int(gap[0]) + 1 if len(gap) else min(
                to + PIECE_BYTES, len(raw))
        yield at, to
        at = to


def split_words(texts: Sequence[str | None], kind: WordClass) -> Words:
    """Find and hash every word of ``texts`` (None: no words)."""
    blobs = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    buffer = b"\n".join(blobs)
    raw = np.frombuffer(buffer, np.uint8)
    starts, ends, codes = [], [], []
    for at, to in _pieces(raw, kind.is_word):
        piece = raw[at:to]
        inside = np.zeros(len(piece) + 2, np.int8)
        np.take(kind.is_word, piece, out=inside[1:-1])
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edge[::2], edge[1::2]
        if not len(start):
            continue
        up, down = powers(len(piece))
        # Sums over the whole piece; the difference at a word's two ends,
        # moved back to the first power, depends on the word alone.
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(kind.values[piece] * up[:len(piece)], out=total[1:])
        code = (total[end] - total[start]) * down[start]
        starts.append(start + at)
        ends.append(end + at)
        codes.append(mix(code + (end - start).astype(np.uint64)))

    def join(parts, dtype):
        return np.concatenate(parts) if parts else np.zeros(0, dtype)

    start = join(starts, np.int64)
    text_at = np.cumsum([0] + [len(b) + 1 for b in blobs])
    return Words(buffer, start, join(ends, np.int64), join(codes, np.uint64),
                 np.searchsorted(start, text_at))


def slices(texts: Sequence[str | None],
           chars: int = BATCH_CHARS) -> Iterator[slice]:
    """Cut a list of texts into runs of about ``chars`` characters; a longer
    text makes a run of its own."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) if text else 0
        if size >= chars:
            yield slice(at, i + 1)
            at, size = i + 1, 0
    if at < len(texts):
        yield slice(at, len(texts))
