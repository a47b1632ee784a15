"""Weighted acyclic automata over word sequences, held as arrays.

An automaton has four levels of nodes in sorted order.  A path from the root spells up to
four words; its weight is how often these words begin at some place of the texts, and so
the weights below a node sum up to the count of the words that lead to it.  Words are
numbered from 1 in the order of their bytes, and 0 ends a path early, so paths sort like
their words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

DEPTH = 4
_LISTS = [f"{kind}{level}" for level in range(DEPTH) for kind in ("symbols", "children")]


class CountAutomaton:
    """Distinct ``paths`` (rows of ``DEPTH`` word numbers, sorted), their ``weights``, and the sorted ``words``.

    Words hold no line feed.
    """

    def __init__(self, words: list[bytes], paths: np.ndarray, weights: np.ndarray) -> None:
        self.words, self.paths, self.weights = words, paths, weights

    @classmethod
    def of_paths(cls, words: list[bytes], paths: np.ndarray, weights: np.ndarray) -> CountAutomaton:
        """Sort ``paths`` and sum the weights of equal ones."""
        if not len(paths):
            return cls(words, paths, weights)
        base = len(words) + 1
        front, back = (paths[:, i].astype(np.int64) * base + paths[:, i + 1] for i in (0, 2))
        order = np.lexsort((back, front))
        front, back = front[order], back[order]
        starts = np.flatnonzero(np.concatenate([[True], (front[1:] != front[:-1]) | (back[1:] != back[:-1])]))
        return cls(words, paths[order[starts]], np.add.reduceat(weights[order], starts))

    @classmethod
    def of_texts(cls, numbers: dict[bytes, int], sequence: np.ndarray) -> CountAutomaton:
        """Count the paths that begin at each word of a sequence of word numbers, in which 0 separates pieces."""
        words = sorted(numbers)
        rank = np.zeros(max(numbers.values(), default=0) + 1, np.int32)
        rank[[numbers[w] for w in words]] = np.arange(1, len(words) + 1)
        padded = np.concatenate([rank[sequence], np.zeros(DEPTH - 1, np.int32)])
        paths = np.lib.stride_tricks.sliding_window_view(padded, DEPTH)
        paths = paths[paths[:, 0] > 0]
        for level in range(1, DEPTH):
            paths[:, level] *= paths[:, level - 1] > 0
        return cls.of_paths(words, paths, np.ones(len(paths), np.int64))

    @classmethod
    def union(cls, parts: Iterable[CountAutomaton]) -> CountAutomaton:
        """One automaton whose weights are the sums over all ``parts``."""
        parts = list(parts)
        words = sorted({w for part in parts for w in part.words})
        number = {w: i for i, w in enumerate(words, 1)}
        paths = [np.array([0, *map(number.__getitem__, part.words)], np.int32)[part.paths] for part in parts]
        return cls.of_paths(words, np.concatenate(paths), np.concatenate([part.weights for part in parts]))

    def _level_starts(self) -> Iterator[np.ndarray]:
        """For each level, the paths at which a new node begins."""
        new = np.arange(len(self.paths)) == 0
        for level in range(DEPTH):
            new[1:] |= self.paths[1:, level] != self.paths[:-1, level]
            yield np.flatnonzero(new)

    def part(self, start: int, end: int) -> CountAutomaton:
        """The paths from number ``start`` to ``end`` with only the words they need."""
        paths = self.paths[start:end]
        used = np.zeros(len(self.words) + 1, bool)
        used[paths] = True
        used[0] = False
        words = [self.words[i - 1] for i in np.flatnonzero(used).tolist()]
        return CountAutomaton(words, np.cumsum(used, dtype=np.int32)[paths] * (paths > 0), self.weights[start:end])

    def path_words(self, path: int) -> tuple[bytes, ...]:
        return tuple(self.words[i - 1] for i in self.paths[path].tolist() if i)

    def paths_before(self, target: tuple[bytes, ...]) -> int:
        """How many paths sort before the words of ``target``."""
        low, high = 0, len(self.paths)
        for level, word in enumerate(target):
            number = bisect_left(self.words, word) + 1
            column = self.paths[low:high, level]
            start, end = np.searchsorted(column, number), np.searchsorted(column, number, side="right")
            low, high = low + int(start), low + int(end)
            if number > len(self.words) or self.words[number - 1] != word:
                return low
        return low

    def frequent(self, least: int) -> Iterator[tuple[bytes, int, int]]:
        """(words joined by spaces, number of words, count) of nodes that reach ``least``.

        The first and the last node of each level always come out, since the paths
        below them may go on in a neighbouring range.
        """
        for level, starts in enumerate(self._level_starts()):
            counts = np.add.reduceat(self.weights, starts)
            wanted = counts >= least
            wanted[[0, -1]] = True
            wanted &= self.paths[starts, level] > 0
            for path, count in zip(self.paths[starts[wanted], : level + 1].tolist(), counts[wanted].tolist(), strict=True):
                yield b" ".join([self.words[i - 1] for i in path]), level + 1, count

    def to_bytes(self) -> bytes:
        """The nodes of each level with their numbers of children, compressed."""
        starts = list(self._level_starts())
        columns = {"words": pa.array([b"\n".join(self.words)]), "weights": pa.array([self.weights])}
        for level, own in enumerate(starts):
            below = starts[level + 1] if level + 1 < DEPTH else own
            columns[f"symbols{level}"] = pa.array([self.paths[own, level]])
            columns[f"children{level}"] = pa.array([np.diff(np.append(np.searchsorted(below, own), len(below))).astype(np.int32)])
        batch = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        with pa.ipc.open_stream(data) as reader:
            batch = reader.read_next_batch()
        lists = {name: batch.column(name).flatten().to_numpy() for name in ["weights", *_LISTS]}
        paths = np.empty((len(lists["weights"]), DEPTH), np.int32)
        for level in range(DEPTH):
            nodes = lists[f"symbols{level}"]
            for below in range(level, DEPTH - 1):
                nodes = np.repeat(nodes, lists[f"children{below}"])
            paths[:, level] = nodes
        return cls(batch.column("words")[0].as_py().split(b"\n"), paths, lists["weights"])
