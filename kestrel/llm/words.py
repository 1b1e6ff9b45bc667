"""Word and shingle hashes of many texts at once, computed on whole byte buffers.

A word is a run of bytes other than ASCII white space.  Hashes are 64-bit and
depend only on the bytes, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kestrel.llm.runtime import process_state

# Odd 64-bit multipliers of the polynomial and mixing hashes, and the inverse of the first.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
WHITE = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[1])
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64, kept for the process."""
    known = process_state("words")
    if len(known.get(base, ())) < n:
        out = np.full(max(n, 1 << 19), base, dtype=np.uint64)
        out[0] = 1
        known[base] = np.multiply.accumulate(out)
    return known[base][:n]


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, end), one range after another."""
    n = ends - starts
    return np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)


@dataclass
class Words:
    """Words of a list of texts: ``of[i]`` is the text of word i, ``first[t]`` text t's first word."""

    buffer: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(texts: list[bytes], ignored: bytes = b"") -> Words:
    """Find and hash the words of ``texts``; a hash is the same with and without ``ignored`` bytes."""
    buffer = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    white = np.zeros(256, dtype=bool)
    white[list(WHITE)] = True
    gap = white[buffer]
    edge = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    start, end = edge[0::2], edge[1::2]
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[list(WHITE + ignored)] = 0
    sums, terms = np.zeros(len(buffer) + 1, dtype=np.uint64), values[buffer]
    power, inverse = (powers(base, len(buffer) + 1) for base in (BASE, BASE_INVERSE))
    if ignored:   # only the other bytes take a place
        place = np.cumsum(terms != 0) - (terms != 0)
        np.cumsum(terms * power[place], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * inverse[place[start]])
    else:
        np.cumsum(terms * power[:-1], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * inverse[start])
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(buffer, start, end, hashes, np.searchsorted(start, bounds))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, with the first shingle's index for each text.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    h, counts = words.hashes, words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    last = np.repeat(words.first[1:], n)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        inside = at + k < last
        value = np.where(inside, h[np.minimum(at + k, max(len(h) - 1, 0))], np.uint64(0)) if len(h) else out
        out = mix(out * np.uint64(BASE) + value + np.uint64(k + 1))
    return out, first
