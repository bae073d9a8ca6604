"""Whole-column text scanning on Arrow buffers with numpy.

A task sees its texts as one run of UTF-8 bytes plus offsets, so words are
found and hashed by array operations, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is handled whole.
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into row ranges of about ``SLICE_BYTES`` of text.

    Yields (rows, bytes, offsets): text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``.
    Null texts are empty.
    """
    if batch.num_rows == 0:
        return
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (
            batch.slice(first, last - first),
            data[offsets[first] : offsets[last]],
            offsets[first : last + 1] - offsets[first],
        )
        first = last


def set_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with column ``name`` added, or replaced where it exists."""
    at = batch.schema.get_field_index(name)
    if at < 0:
        return batch.append_column(name, values)
    return batch.set_column(at, name, values)


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds, never across two texts."""
    n = len(inside)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


class WordHasher:
    """64-bit hashes of byte spans from one running sum over the bytes."""

    def __init__(self) -> None:
        self._grow(2 * SLICE_BYTES)

    def _grow(self, n: int) -> None:
        with np.errstate(over="ignore"):
            self._powers = np.cumprod(np.full(n, _MULTIPLIER, np.uint64))
            self._inverses = np.cumprod(np.full(n, _INVERSE, np.uint64))

    def __call__(self, folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(folded) > len(self._powers):
            self._grow(len(folded))
        sums = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[folded] * self._powers[: len(folded)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gather_runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s:s + c]`` for every start and count."""
    before = np.cumsum(counts) - counts
    return values[np.repeat(starts - before, counts) + np.arange(int(counts.sum()))]
