"""Counting terms of many texts in arrays, without a Python object per term."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fleetlens.llm.scan import WordHasher, gather_runs

#: Distinct terms held before their counts are passed on.
HELD_TERMS = 1 << 18


class TermCounter:
    """Occurrences and documents of terms by group.

    Counts of several slices are merged while they are fewer than
    ``HELD_TERMS``, so a task's memory stays bounded and common terms leave it
    seldom.
    """

    def __init__(self) -> None:
        self._hashes = WordHasher()
        self._held: list[tuple[np.ndarray, ...]] = []

    def add(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, group_of: np.ndarray) -> None:
        """Count the terms ``letters[start:end]`` of texts that end at ``offsets``, each of one group."""
        terms, first, term = np.unique(self._hashes(letters, starts, ends), return_index=True, return_inverse=True)
        doc = np.searchsorted(offsets, starts, "right") - 1
        n_docs = max(len(group_of), 1)
        held, n = np.unique(term * n_docs + doc, return_counts=True)
        n_groups = int(group_of.max(initial=0)) + 1
        cells, cell = np.unique(held // n_docs * n_groups + group_of[held % n_docs], return_inverse=True)
        term = cells // n_groups
        sizes = (ends - starts)[first][term]
        totals = np.bincount(cell, n, len(cells)).astype(np.int64)
        text = gather_runs(letters, starts[first][term], sizes)
        self._held.append((cells % n_groups, terms[term], totals, np.bincount(cell, minlength=len(cells)), sizes, text))

    def is_full(self) -> bool:
        """Whether it is time to ``take`` the counts."""
        if sum(len(part[0]) for part in self._held) > 2 * HELD_TERMS:
            self._merge()
            return len(self._held[0][0]) > HELD_TERMS
        return False

    def take(self) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """(group, term, occurrences, documents), which are held no longer."""
        if not self._held:
            none = np.zeros(0, np.int64)
            return none, pa.array([], pa.string()), none, none
        self._merge()
        group, _, n, n_docs, sizes, letters = self._held.pop()
        ends = np.append(0, np.cumsum(sizes)).astype(np.int64)
        terms = pa.LargeStringArray.from_buffers(len(group), pa.py_buffer(ends), pa.py_buffer(letters))
        return group, terms.cast(pa.string()), n, n_docs

    def _merge(self) -> None:
        group, term, n, n_docs, sizes, letters = (np.concatenate(p) for p in zip(*self._held, strict=True))
        order = np.lexsort((term, group))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(group[order]) != 0) | (term[order][1:] != term[order][:-1])
        at = np.flatnonzero(new)
        first = order[at]
        if len(at):
            n, n_docs = np.add.reduceat(n[order], at), np.add.reduceat(n_docs[order], at)
        letters = gather_runs(letters, (np.cumsum(sizes) - sizes)[first], sizes[first])
        self._held = [(group[first], term[first], n, n_docs, sizes[first], letters)]
