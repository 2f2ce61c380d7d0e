"""Words of whole texts as arrays: positions and 64-bit hashes, found without a loop over words.

Arrow hands a task its texts as one run of UTF-8 bytes. Separators are ASCII in every rule used
here, so words are found on the bytes and multi-byte letters stay whole. A word's hash is a
polynomial over its bytes, summed for all words of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one, so that near values end far apart."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_odd(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd multipliers, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


class Splitter:
    """A rule for words: which ASCII bytes separate them. A-Z count as a-z unless ``fold`` is off."""

    def __init__(self, separators: bytes, fold: bool = True):
        apart = np.zeros(256, bool)
        apart[list(separators)] = True
        lower = np.arange(256)
        lower[65:91] += 32 * fold
        self.inside = ~apart
        self.lower = lower.astype(np.uint8)
        self.value = np.where(self.inside, random_odd(256, 7)[lower], np.uint64(0))


#: Words are runs of anything but a space or the control characters 9 to 13.
BY_SPACE = Splitter(bytes([32, *range(9, 14)]))
#: The same words, with capitals and small letters apart.
BY_SPACE_EXACT = Splitter(bytes([32, *range(9, 14)]), fold=False)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
BY_PUNCTUATION = Splitter(bytes(c for c in range(128) if not chr(c).isalnum()))


class Slice(NamedTuple):
    """Texts ``first`` up to ``first + len(bounds) - 1`` of a column, and their words in order."""

    first: int
    data: np.ndarray    # bytes of the texts
    bounds: np.ndarray  # where each text begins; one more entry for the end
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    hash: np.ndarray    # 64-bit hash of each word in lower case
    cut: np.ndarray     # text k has the words cut[k] up to cut[k + 1]


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        _powers[:] = [
            np.cumprod(np.append(np.uint64(1), np.full(size - 1, b, np.uint64)), dtype=np.uint64)
            for b in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _powers


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, rule: Splitter, first: int = 0) -> Slice:
    """The words of adjoining texts."""
    inside = rule.inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if len(start):
        power, inverse = _power_tables(len(data))
        sums = np.add.reduceat(rule.value[data] * power[: len(data)], start)
        hashes = mix(sums * inverse[start])
    else:
        hashes = np.zeros(0, np.uint64)
    return Slice(first, data, bounds, start, end, hashes, np.searchsorted(start, bounds))


def slices(column: pa.Array, rule: Splitter) -> Iterator[Slice]:
    """Whole texts in slices of about two megabytes; a longer text is a slice of its own."""
    data, bounds = text_bytes(column)
    k, n = 0, len(bounds) - 1
    while k < n:
        to = max(k + 1, int(np.searchsorted(bounds, bounds[k] + SLICE_BYTES, side="right")) - 1)
        yield find_words(data[bounds[k] : bounds[to]], bounds[k : to + 1] - bounds[k], rule, k)
        k = to


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words, in order; runs may cross texts, so callers mask those."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k, factor in enumerate(random_odd(n, 1000 + n)):
        total += hashes[k : len(hashes) - n + 1 + k] * factor
    return mix(total)


def find_runs(data: np.ndarray, bounds: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts adjoining texts wherever ``joined[a, b]`` denies two neighbouring bytes; starts and hashes.

    Letters keep their case here. Every byte belongs to a run.
    """
    begin = np.ones(len(data), bool)
    begin[1:] = ~joined[data[:-1], data[1:]]
    begin[bounds[:-1][np.diff(bounds) > 0]] = True
    start = np.flatnonzero(begin)
    if not len(start):
        return start, np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(data))
    return start, mix(np.add.reduceat(_BYTE[data] * power[: len(data)], start) * inverse[start])


_BYTE = random_odd(256, 8)
