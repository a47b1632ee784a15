"""Finding links inside sorted runs of equal keys, without listing all pairs of a crowd."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Runs up to this length are compared pair by pair, longer ones by a search
# that returns a spanning tree of each linked set.
SHORT_RUN = 16


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs forming a spanning tree of every linked set among ``size`` members.

    ``near(i, rest)`` tells which of the members ``rest`` are linked with member ``i``.
    A member found once is not compared again, so dense crowds end after few steps.
    """
    rest = np.arange(size)
    left, right = [], []
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = near(i, rest)
            if hit.any():
                found, rest = rest[hit], rest[~hit]
                left.append(np.full(len(found), i))
                right.append(found)
                queue.extend(found.tolist())
    empty = [np.empty(0, np.int64)]
    return np.concatenate(left or empty), np.concatenate(right or empty)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(keys, values) pieces of batches sorted by key; no key's run is cut."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not len(batch):
            continue
        keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (kept and kept[-1][0][-1] != keys[0]):
            yield np.concatenate([*(k for k, _ in kept), keys[:cut]]), np.concatenate([*(v for _, v in kept), values[:cut]])
            kept = []
        kept.append((keys[cut:], values[cut:]))
    if kept:
        yield np.concatenate([k for k, _ in kept]), np.concatenate([v for _, v in kept])


def linked_runs(
    batches: Iterator[pa.RecordBatch],
    near_offset: Callable[[np.ndarray, np.ndarray], np.ndarray],
    near_run: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked value pairs within each run of equal keys; batches hold (key, value) sorted by key."""
    for keys, values in _runs(batches):
        borders = np.flatnonzero(np.diff(keys)) + 1
        starts = np.concatenate([[0], borders])
        sizes = np.diff(np.concatenate([starts, [len(keys)]]))
        of_row = np.repeat(sizes, sizes)
        short = (of_row > 1) & (of_row <= SHORT_RUN)
        k, v = keys[short], values[short]
        for step in range(1, SHORT_RUN):
            same = k[step:] == k[:-step] if len(k) > step else np.empty(0, bool)
            if not same.any():
                break
            a, b = v[:-step][same], v[step:][same]
            hit = near_offset(a, b)
            if hit.any():
                yield a[hit], b[hit]
        for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
            run = values[start : start + size]
            a, b = near_run(run)
            if len(a):
                yield run[a], run[b]
