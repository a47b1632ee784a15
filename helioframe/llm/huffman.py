"""Canonical, length-limited Huffman codes for token ids, encoded and decoded in bulk."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# No code is longer, so one table lookup of this many bits decodes any id.
LONGEST_CODE = 20
# Ids between two bit-offset checkpoints; the runs in between decode independently.
RUN_IDS = 512


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code length of each id with a count over 0 and none over ``longest`` (package-merge)."""
    used = np.flatnonzero(counts)
    by_count = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    n = len(by_count)
    if n < 2:
        lengths[used] = 1
        return lengths
    if n > 1 << longest:
        raise ValueError(f"{n} ids do not fit codes of {longest} bits")
    leaves = counts[by_count].astype(np.int64)
    packages, is_leaf = np.empty(0, np.int64), []
    for _ in range(longest):
        level = np.concatenate([leaves, packages])
        order = np.argsort(level, kind="stable")
        is_leaf.append(order < n)
        packages = level[order][: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * n - 2
    for leaf in reversed(is_leaf):
        own = int(leaf[:taken].sum())
        lengths[by_count[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


@dataclass(frozen=True)
class CodeBook:
    """The code that the lengths alone determine: shorter codes first, then by id."""

    lengths: np.ndarray

    @cached_property
    def codes(self) -> np.ndarray:
        used = np.flatnonzero(self.lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        steps = 1 << (LONGEST_CODE - self.lengths[order].astype(np.int64))
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[order] = (np.cumsum(steps) - steps) >> (LONGEST_CODE - self.lengths[order].astype(np.int64))
        return codes

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length for every value of the next ``LONGEST_CODE`` bits."""
        used = np.flatnonzero(self.lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        spans = 1 << (LONGEST_CODE - self.lengths[order].astype(np.int64))
        ids = np.zeros(1 << LONGEST_CODE, np.uint32)
        ids[: spans.sum()] = np.repeat(order, spans)
        return ids, self.lengths[ids].astype(np.int64)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """Payload and checkpoints (bit offset of every ``RUN_IDS``-th id) of consecutive id lists.

        ``ids`` holds all lists one after the other, ``sizes`` their lengths (over 0).
        """
        lengths = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(lengths)
        firsts = np.cumsum(sizes) - sizes
        bits = np.add.reduceat(lengths, firsts)
        words = (bits + 31) // 32
        word_starts = np.cumsum(words) - words
        within = ends - lengths - np.repeat((ends - lengths)[firsts], sizes)
        at = within + np.repeat(word_starts * 32, sizes)
        placed = self.codes[ids] << (64 - (at & 31) - lengths).astype(np.uint64)
        total = int(words.sum()) + 1
        word = at >> 5
        # Codes never overlap, so adding them up equals setting their bits.
        packed = np.bincount(word, placed >> np.uint64(32), total)
        packed += np.bincount(word + 1, placed & np.uint64(0xFFFFFFFF), total)[:total]
        data = packed.astype(">u4").tobytes()
        is_checkpoint = (np.arange(len(ids)) - np.repeat(firsts, sizes)) % RUN_IDS == 0
        checkpoints = np.split(within[is_checkpoint], np.cumsum((sizes + RUN_IDS - 1) // RUN_IDS)[:-1])
        payloads = [data[4 * a : 4 * (a + n)] for a, n in zip(word_starts.tolist(), words.tolist(), strict=True)]
        return payloads, checkpoints

    def decode(self, data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of runs that begin at the bits ``starts`` of ``data``, all runs side by side."""
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        windows = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        table_ids, table_lengths = self.table
        order = np.argsort(-sizes, kind="stable")
        longest_first = sizes[order]
        at, to = starts[order].astype(np.int64), (np.cumsum(sizes) - sizes)[order]
        out = np.empty(int(sizes.sum()), np.uint32)
        for step in range(int(longest_first[0]) if len(sizes) else 0):
            running = int(np.searchsorted(-longest_first, -step))
            here = at[:running]
            bits = (windows[here >> 3] << (here & 7).astype(np.uint32)) >> np.uint32(32 - LONGEST_CODE)
            out[to[:running] + step] = table_ids[bits]
            here += table_lengths[bits]
        return out
