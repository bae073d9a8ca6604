"""Byte-pair merging of many words at once.

Words of similar length form a matrix with a column per word.  Each step
merges every word's best-ranked pair, so a few array operations do the work
of as many merges as there are words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from fleetlens.llm.scan import gather_runs

#: Word lengths handled together, in bytes; longer words are merged singly.
WIDTHS = (4, 6, 8, 10, 12, 16, 24, 40)
_NEVER = np.int32(2**31 - 1)


class PairTable:
    """Ranks of token pairs in a hash table with two places for each pair."""

    def __init__(self, left: np.ndarray, right: np.ndarray, seed: int = 1) -> None:
        self.bits = max(4, int(4 * len(left)).bit_length())
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        while not self._fill(keys, seed):
            seed += 1

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shift = np.uint64(64 - self.bits)
        return (keys * self.factors[0]) >> shift, (keys * self.factors[1]) >> shift

    def _fill(self, keys: np.ndarray, seed: int) -> bool:
        self.factors = np.random.default_rng(seed).integers(1, 1 << 63, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        places = [p.tolist() for p in self._places(keys)]
        held = [-1] * (1 << self.bits)
        for i in range(len(keys)):
            place = places[0][i]
            for _ in range(200):
                held[place], i = i, held[place]
                if i < 0:
                    break
                place = places[0][i] if place == places[1][i] else places[1][i]
            else:
                return False
        ranks = np.array(held)
        self.keys = np.where(ranks < 0, np.uint64(2**64 - 1), keys[ranks])
        self.ranks = np.where(ranks < 0, _NEVER, ranks).astype(np.int32)
        return True

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; a value above all ranks where it never merges."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        one, two = self._places(keys)
        found = np.where(self.keys[one] == keys, self.ranks[one], _NEVER)
        return np.where(self.keys[two] == keys, self.ranks[two], found)


class WordMerger:
    """Merges words, given as byte spans, to the ids of their final tokens."""

    def __init__(
        self, byte_ids: np.ndarray, pairs: np.ndarray, merged: np.ndarray, single: Callable[[bytes], Sequence[int]]
    ) -> None:
        self.byte_ids, self.merged, self.single = byte_ids, merged, single
        self.table = PairTable(pairs[:, 0], pairs[:, 1])
        self.pad = np.int32(2**31 - 1)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(all ids in order, number of ids of each word)."""
        sizes = ends - starts
        counts = np.zeros(len(starts), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        low = 0
        for width in WIDTHS:
            chosen = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            if len(chosen):
                ids, counts[chosen] = self._merge(data, starts[chosen], sizes[chosen], width)
                parts.append((chosen, ids))
        chosen = np.flatnonzero(sizes > low)
        if len(chosen):
            long = [self.single(data[a:b].tobytes()) for a, b in zip(starts[chosen], ends[chosen], strict=True)]
            counts[chosen] = [len(ids) for ids in long]
            parts.append((chosen, np.array([i for ids in long for i in ids], np.int32)))
        order = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.int64)
        flat = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.int32)
        at = np.zeros(len(starts), np.int64)
        at[order] = np.cumsum(counts[order]) - counts[order]
        return gather_runs(flat, at, counts), counts

    def _merge(self, data, starts, sizes, width) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(width)[:, None]
        inside = rows < sizes
        ids = np.where(inside, self.byte_ids[data[np.minimum(starts + rows, len(data) - 1)]], self.pad)
        ranks = np.full((width, len(starts)), _NEVER, np.int32)
        ranks[:-1] = self.table(ids[:-1], ids[1:])
        done = np.full((width, len(starts)), self.pad, np.int32)
        word = np.arange(len(starts))
        while len(word):
            best = ranks.argmin(axis=0)
            column = np.arange(len(word))
            rank = ranks[best, column]
            going = rank != _NEVER
            if not going.all():
                done[: len(ids), word[~going]] = ids[:, ~going]
                ids, ranks, best, rank, word = ids[:, going], ranks[:, going], best[going], rank[going], word[going]
                column = column[: len(word)]
                if not len(word):
                    break
            # Everything behind the merged pair moves up by one.
            behind = np.arange(len(ids) - 1)[:, None] > best
            ids = np.where(behind, ids[1:], ids[:-1])
            ranks = np.concatenate([np.where(behind[:-1], ranks[1:-1], ranks[:-2]), ranks[-1:]])
            ids[best, column] = self.merged[rank]
            last = len(ids) - 1
            after = np.where(best < last, ids[np.minimum(best + 1, last), column], self.pad)
            ranks[best, column] = self.table(ids[best, column], after)
            before = np.flatnonzero(best > 0)
            at = best[before] - 1
            ranks[at, before] = self.table(ids[at, before], ids[at + 1, before])
        done = done.T
        kept = done != self.pad
        return done[kept], kept.sum(axis=1)
