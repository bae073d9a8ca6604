"""Work on groups of rows that arrive sorted in a task's Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.Table]:
    """Regroup batches, sorted by ``columns``, so that no group is cut in two."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        keys = [table.column(c).to_numpy() for c in columns]
        new = np.flatnonzero(np.any([k != k[-1] for k in keys], axis=0))
        cut = int(new[-1]) + 1 if len(new) else 0
        whole = held and any(held[-1].column(c)[-1].as_py() != k[-1] for c, k in zip(columns, keys, strict=True))
        if cut or whole:
            yield pa.concat_tables([*held, table.slice(0, cut)]).combine_chunks()
            held = []
        held.append(table.slice(cut))
    if held:
        yield pa.concat_tables(held).combine_chunks()


def bounds(*columns: np.ndarray) -> np.ndarray:
    """Where groups of rows, sorted by ``columns``, start, and the end of the last."""
    change = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(columns[0])]])


def reach(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label ``n`` items by the lowest item they are linked to; ``alike(i, others)`` tells i's links.

    Items found are taken out at once, so a dense group costs one pass.
    """
    labels = np.arange(n)
    left = np.arange(n)
    while len(left):
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            found = alike(frontier.pop(), left)
            labels[left[found]] = root
            frontier += left[found].tolist()
            left = left[~found]
    return labels
