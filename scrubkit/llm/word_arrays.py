"""Hashed words of many documents at once, computed by numpy on Arrow's string buffers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# Everything in ASCII that is neither letter nor digit; bytes of other letters are part of words.
PUNCTUATION = ~np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finalizer of splitmix64)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257) * 0x9E3779B9)
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of consecutive documents; ``first[d]:first[d + 1]`` are those of document ``d``."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    first: np.ndarray

    def hashes(self, most_bytes: int = 1 << 20) -> np.ndarray:
        """A 64-bit hash of every word, the same for the same bytes anywhere; works on about ``most_bytes`` at a time."""
        out, ends = np.empty(len(self.start), np.uint64), np.cumsum(self.length)
        powers = np.cumprod(np.full(int(self.length.max(initial=0)), _BASE))
        i = 0
        while i < len(out):
            done = ends[i] - self.length[i]
            j = max(i + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
            length = self.length[i:j]
            begins = ends[i:j] - length - done
            at = np.arange(ends[j - 1] - done) - np.repeat(begins, length)
            letters = _BYTE[self.data[at + np.repeat(self.start[i:j], length)]] * powers[at]
            out[i:j] = mix(np.add.reduceat(letters, begins) + length.astype(np.uint64))
            i = j
        return out


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with about ``most_bytes`` each, for a bounded working set; a longer text stands alone."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(size):
        j = max(i + 1, int(np.searchsorted(size, (size[i - 1] if i else 0) + most_bytes, "right")))
        yield i, j
        i = j


def split_words(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE) -> Words:
    """Words of every text, A-Z lower-cased; null texts have none. ``breaks[b]`` says whether byte ``b`` separates words."""
    binary = pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type)
    texts = pc.fill_null(texts, b"" if binary else "").cast(pa.large_binary() if binary else pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.concatenate([[False], ~breaks[raw], [False]])
    edge = np.zeros(len(raw) + 1, bool)  # a document's start also ends the word before it
    edge[bounds] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(_LOWER[raw], start, end - start, np.searchsorted(start, bounds))
