"""Bytes, words and word windows of many texts at once, as numpy arrays over Arrow buffers.

Tasks receive Arrow batches. These helpers read the UTF-8 bytes of a text column without making
a Python string per text or per word, and hash every word with a polynomial over random byte
values, so a batch costs a few array operations. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, so temporary arrays stay small.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _lower_case_values() -> np.ndarray:
    values = _BYTE_VALUES.copy()
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


LOWER_VALUES = _lower_case_values()
_powers: dict[int, np.ndarray] = {}


def powers(base: int, length: int) -> np.ndarray:
    """base**0 ... base**(length - 1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < length:
        size = max(length, SLICE_BYTES + 1)
        steps = np.full(size, base & (2**64 - 1), np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:length]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(data, offsets): text i is data[offsets[i]:offsets[i + 1]]."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding at most limit bytes each, or one longer text."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that order and low bits are as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_hashes(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Running polynomial sums; range_hashes turns two of them into the hash of a byte range."""
    return running_sums(values[data])


def running_sums(values: np.ndarray) -> np.ndarray:
    """prefix_hashes for a sequence of 64-bit hashes in place of bytes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of data[starts[i]:ends[i]], equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 2**64), len(sums))[starts])


@dataclass
class Words:
    """The words of a slice of texts: maximal runs of bytes other than space and tab to return."""

    text: np.ndarray  #: index of the text in the slice, ascending
    start: np.ndarray  #: byte positions in the slice
    end: np.ndarray
    hash: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of size words inside one text."""
        count = len(self.hash) - size + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for i in range(size):
            total = total * np.uint64(0xD6E8FEB86659FD93) + self.hash[i : i + count]
        first = np.flatnonzero(self.text[:count] == self.text[size - 1 :])
        return first, mix(total[first])


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]]; offsets start at 0. lower folds A-Z."""
    filled = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], filled[:-1])) if len(data) else filled
    after = np.concatenate((filled[1:], [False])) if len(data) else filled
    start = np.flatnonzero(filled & (~before | edge[:-1]))
    end = np.flatnonzero(filled & (~after | edge[1:])) + 1
    hashes = range_hashes(prefix_hashes(data, LOWER_VALUES if lower else _BYTE_VALUES), start, end)
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, hashes)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all the ranges starts[i] ... starts[i] + lengths[i] - 1, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def leftmost_smallest(hashes: np.ndarray, span: int) -> np.ndarray:
    """Where the smallest of each span neighbouring hashes stands, of equal ones the leftmost.

    Half of each number compared is the hash, half the place. Every window covers the end of one
    block of span numbers and the beginning of the next, so two running minima suffice.
    """
    count = len(hashes) - span + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    ranked = np.full(-(-len(hashes) // span) * span, 2**64 - 1, np.uint64)
    ranked[: len(hashes)] = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    blocks = ranked.reshape(-1, span)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    rest = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(rest[:count], onward[span - 1 : span - 1 + count]) & np.uint64(2**32 - 1)).astype(np.int64)
