"""A minimal acyclic transducer from words to token ids.

Words share prefixes and suffixes: states with equal continuations are one
state.  Every transition carries the number of words that sort before it, so
the sum along a word's path is the word's rank, which indexes its ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def build(words: Sequence[bytes]) -> np.ndarray:
    """Compile sorted, distinct, non-empty words into one transition table.

    The result has a row per state and a pair (next state, words before) per
    byte; next state is -1 where no word goes on.  In the last column the
    pair's first value is 1 where a word may end.  State 0 is the start.
    """
    registry: dict[tuple, int] = {}
    states: list[tuple] = []

    def settle(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in registry:
            registry[key] = len(states)
            states.append(key)
        return registry[key]

    path: list[list] = [[False, []]]
    last = b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        for depth in range(len(last), shared, -1):
            child = settle(path.pop())
            path[-1][1].append((last[depth - 1], child))
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    for depth in range(len(last), 0, -1):
        child = settle(path.pop())
        path[-1][1].append((last[depth - 1], child))
    states.append((path[0][0], tuple(path[0][1])))

    # States settle after their continuations, so counts fill in one pass;
    # reversing the order puts the start state first.
    n = len(states)
    table = np.zeros((n, 257, 2), np.int32)
    table[:, :256, 0] = -1
    reachable = np.zeros(n, np.int64)
    for i, (final, arcs) in enumerate(states):
        count = int(final)
        row = table[n - 1 - i]
        row[256, 0] = final
        for byte, child in arcs:
            row[byte] = n - 1 - child, count
            count += reachable[child]
        reachable[i] = count
    return table


def narrow(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop the bytes that no word uses: (column of each byte, smaller table)."""
    used = (table[:, :, 0] >= 0).any(axis=0)
    used[256] = True
    columns = np.zeros(256, np.int32)
    kept = np.flatnonzero(used[:256])
    columns[kept] = np.arange(len(kept)) + 1
    dead = np.full((len(table), 1, 2), -1, np.int32)
    return columns, np.ascontiguousarray(np.concatenate([dead, table[:, kept], table[:, 256:]], axis=1))


class Lexicon:
    """Looks up many byte spans at once in a narrowed transition table."""

    def __init__(self, columns: np.ndarray, table: np.ndarray, longest: int) -> None:
        self.columns, self.longest = columns, longest
        self.width = table.shape[1]
        # Both values of a cell in one: the next state in the lower half.
        self.cells = table.reshape(-1).view(np.int64)

    def ranks(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The rank of each span among the words, -1 where it is not one of them."""
        found = np.full(len(starts), -1, np.int32)
        which = np.flatnonzero((ends - starts) <= self.longest)
        at, stop = starts[which], ends[which]
        state = np.zeros(len(which), np.int64)
        rank = np.zeros(len(which), np.int64)
        column = self.columns[data]
        while len(which):
            cell = self.cells.take(state * self.width + column.take(at))
            state = cell.astype(np.int32)
            rank += cell >> 32
            at += 1
            over = np.flatnonzero((at == stop) & (state >= 0))
            final = self.cells.take((state[over] + 1) * self.width - 1).astype(np.int32) == 1
            found[which[over[final]]] = rank[over[final]]
            keep = np.flatnonzero((at < stop) & (state >= 0))
            which, at, stop, rank = which.take(keep), at.take(keep), stop.take(keep), rank.take(keep)
            state = state.take(keep).astype(np.int64)
        return found

    def prefixes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """All words that spans begin with: for each length, which spans and the words' ranks."""
        which = np.flatnonzero(starts < ends)
        at, stop = starts[which], ends[which]
        state = np.zeros(len(which), np.int64)
        rank = np.zeros(len(which), np.int64)
        length = 0
        while len(which):
            cell = self.cells.take(state * self.width + self.columns.take(data.take(at)))
            state = cell.astype(np.int32).astype(np.int64)
            rank += cell >> 32
            at += 1
            length += 1
            alive = np.flatnonzero(state >= 0)
            which, at, stop, rank, state = (a.take(alive) for a in (which, at, stop, rank, state))
            final = self.cells.take((state + 1) * self.width - 1).astype(np.int32) == 1
            if final.any():
                yield length, which[final], rank[final]
            keep = np.flatnonzero(at < stop)
            which, at, stop, rank, state = (a.take(keep) for a in (which, at, stop, rank, state))
