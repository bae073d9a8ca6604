"""Elias-Fano coding of ascending integers, with select samples.

A value's low bits are stored as they are; its high bits as the gaps between
ones in a bit row.  Every 64th one's place is kept, so a single value is read
without decoding the row.  It takes about two bits plus the low bits a value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE_EVERY = 64


@dataclass(frozen=True)
class EliasFano:
    """``size`` ascending integers from 0 on, as three byte strings."""

    size: int
    low_width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Code ascending, non-negative values."""
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        bits = ((values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        row = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        row[ones] = 1
        return cls(
            n,
            width,
            np.packbits(bits.ravel(), bitorder="little").tobytes(),
            np.packbits(row, bitorder="little").tobytes(),
            ones[::SAMPLE_EVERY].astype("<u4").tobytes(),
        )

    def decode(self) -> np.ndarray:
        """All values."""
        row = np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")
        high = np.flatnonzero(row)[: self.size] - np.arange(self.size)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.size * self.low_width, bitorder="little")
        low = bits.reshape(self.size, self.low_width).astype(np.int64) @ (1 << np.arange(self.low_width, dtype=np.int64))
        return (high << self.low_width) + low

    def select(self, i: int) -> int:
        """Value ``i``, from the sample before it."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        place = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE_EVERY])
        missing = i % SAMPLE_EVERY
        byte = place // 8
        word = self.high[byte] >> (place % 8) << (place % 8)
        while missing >= word.bit_count():
            missing -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(missing):
            word &= word - 1
        high = byte * 8 + (word & -word).bit_length() - 1 - i
        start = i * self.low_width
        span = int.from_bytes(self.low[start // 8 : (start + self.low_width + 7) // 8], "little") >> (start % 8)
        return (high << self.low_width) | (span & ((1 << self.low_width) - 1))
