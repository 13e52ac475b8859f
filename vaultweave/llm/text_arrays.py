"""Words, lines and word n-grams of many texts at once, as numpy arrays.

Texts arrive as Arrow string columns. A chunk of them is looked at as one
byte buffer, so the cost per character is a few vectorised operations and the
memory is bounded by the chunk, not by the batch. Words are runs of characters
other than the ASCII white space; hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
GRAM_WORDS = 5

_ODD = 0x9E3779B97F4A7C15 - 2  # leaves 3 when divided by 8: its powers differ in all but the last bits
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20_240_607).integers(1, 2**63, 256, np.uint64)
_GRAM_FACTORS = np.random.default_rng(7_301).integers(1, 2**62, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _folded(fold: str) -> np.ndarray:
    """Code of each byte; ``fold`` says which bytes count as the same."""
    codes = _CODES.copy()
    if fold in ("case", "case+digits"):
        codes[65:91] = codes[97:123]
    if fold == "case+digits":
        codes[48:58] = codes[48]
    return codes


_TABLES = {fold: _folded(fold) for fold in ("", "case", "case+digits")}
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_arrays(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        grown = []
        for base in (_ODD, pow(_ODD, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        if size > 8 * CHUNK_BYTES:
            return grown[0], grown[1]  # for one very long text; not kept
        _powers = grown[0], grown[1]
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Some texts as one byte buffer; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and where each text's words begin; ``apart`` says which bytes lie between words."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~apart[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        # A word that runs over the border of two texts is two words.
        cut = self.bounds[1:-1]
        cut = np.unique(cut[(cut > 0) & (cut < len(self.data))])
        cut = cut[inside[cut] & inside[cut + 1]]
        if len(cut):
            starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
        return starts, ends, np.searchsorted(starts, self.bounds)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, fold: str = "") -> np.ndarray:
        """Hash of the bytes of each span; equal spans have equal hashes."""
        power, inverse = _power_arrays(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_TABLES[fold][self.data] * power[:len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """The texts of a string column in order, about a megabyte at a time; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, n, first + 20_000)
        yield Texts(slice(first, last), data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def window_hashes(words: np.ndarray, length: int = GRAM_WORDS) -> np.ndarray:
    """Hash of every run of ``length`` words; the windows of neighbouring texts are the caller's to leave out."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += words[k:k + n] * _GRAM_FACTORS[k]
    return mix(total)


def gram_sets(texts: Texts) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its 5-word windows, A-Z taken as a-z.

    A text of fewer words has one: its whole word sequence. One without words has none.
    """
    starts, ends, first = texts.words()
    words = texts.span_hashes(starts, ends, "case")
    windows = window_hashes(words)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= GRAM_WORDS:
            own = np.sort(windows[a:b - GRAM_WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            sets.append(mix(window_hashes(words[a:b], b - a) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
