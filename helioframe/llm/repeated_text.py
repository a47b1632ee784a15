"""Removal of lines and passages that occur before in the corpus, by hashing pieces of text.

A text is cut at line ends, after marks that end a sentence and before words whose hash
is lower than those around them.  So the cuts inside a passage depend on the passage
alone, in any script and wherever it was pasted.  From each cut to the first one far
enough away, forwards and backwards, runs a piece of at least the least number of
words.  Equal pieces are grouped over all documents and the earliest one, by document
id and position, stays.  A shorter phrase may recur in any text, so it is removed only
where it is a whole line that was a whole line before.

Digests come from prefix sums of powers (of characters for words, of words for pieces),
so a text is read once however many pieces overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.llm.common import broadcast_if_small, packed, saved, with_fields

# Fewest words of a removed passage, and of a removed line.
MIN_WORDS = 25
LINE_WORDS = 5
# A word is cut before if its hash is lower than those of so many words on either side.
CUT_REACH = 4

_SENTENCE_ENDS = ".!?…।؟۔。！？"
# Scripts written without spaces, of which each character counts as a word: Thai and Lao,
# Burmese, Khmer, kana, and Chinese characters.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF)]
# Characters from here on are Chinese or have no lower case.
_TABLE_SIZE = 0x20000
_SPACE, _OWN_WORD, _IN_WORD = 0, 1, 2
# An odd number whose powers weigh the characters and words, modulo 2^64.
_BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower case, kind and whether it ends a sentence of every character below ``_TABLE_SIZE``."""
    chars = [chr(c) for c in range(_TABLE_SIZE)]
    lower = np.array([ord(c.lower()[0]) for c in chars], np.uint64)
    kind = np.array([_SPACE if c.isspace() else _IN_WORD for c in chars], np.uint8)
    for first, last in _UNSPACED:
        kind[first : last + 1] = _OWN_WORD
    kind[0x3000] = _SPACE
    return lower, kind, np.isin(np.arange(_TABLE_SIZE), [ord(c) for c in _SENTENCE_ENDS])


@lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the base and of its inverse."""
    steps = ((np.full(1 << bits, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    up, down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), s[1:]]), dtype=np.uint64) for s in steps)
    return up, down


def _digests(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number per run of ``values``, equal for equal runs wherever they stand."""
    up, down = _powers(max(12, len(values).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)])
    mixed = (sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)
    for shift in (33, 29):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(0xFF51AFD7ED558CCD)
    return mixed ^ (mixed >> np.uint64(32))


def _cuts(hashes: np.ndarray, after_sentence: np.ndarray) -> np.ndarray:
    """Ascending numbers of the words before which a text is cut, with 0 and the number of words."""
    edge = np.full(CUT_REACH, np.iinfo(np.uint64).max)
    around = np.concatenate([edge, hashes, edge])
    low = after_sentence.copy()
    lowest = np.ones(len(hashes), bool)
    for step in range(1, CUT_REACH + 1):
        lowest &= hashes < around[CUT_REACH - step : len(around) - CUT_REACH - step]
        lowest &= hashes < around[CUT_REACH + step :][: len(hashes)]
    low |= lowest
    low[0] = True
    return np.append(np.flatnonzero(low), len(hashes))


def text_units(text: str, min_words: int, line_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (start, end) and digests of the pieces and lines by which a text is compared.

    A piece runs up to the start of the next word.  Case and spacing do not count.
    """
    lower, kinds, sentence_ends = _characters()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    inner = np.minimum(codes, _TABLE_SIZE - 1)
    plain, kind = lower[inner], kinds[inner]
    if len(codes) and codes.max() >= _TABLE_SIZE:
        beyond = codes >= _TABLE_SIZE
        plain[beyond], kind[beyond] = codes[beyond], _OWN_WORD
    own, inside = kind == _OWN_WORD, np.concatenate([[False], kind == _IN_WORD, [False]])
    begins = np.flatnonzero(own | inside[1:-1] & ~inside[:-2])
    if not len(begins):
        return np.empty((0, 2), np.int64), np.empty(0, np.uint64)
    ends = np.flatnonzero(own | inside[1:-1] & ~inside[2:]) + 1
    words = _digests(plain, begins, ends)

    new_line = np.cumsum((codes == 10) | (codes == 13))[begins]
    first_of_line = np.concatenate([[True], new_line[1:] != new_line[:-1]])
    after_sentence = np.concatenate([[True], sentence_ends[inner[ends[:-1] - 1]]])
    cuts = _cuts(words, first_of_line | after_sentence)
    after, back = np.searchsorted(cuts, cuts + min_words), np.searchsorted(cuts, cuts - min_words, side="right") - 1
    forth, far = after < len(cuts), back >= 0
    size = len(words) + 1
    pieces = np.unique(np.concatenate([cuts[forth] * size + cuts[after[forth]], cuts[back[far]] * size + cuts[far]]))
    lines = np.append(np.flatnonzero(first_of_line), len(words))
    long_lines = np.diff(lines) >= line_words
    starts = np.concatenate([pieces // size, lines[:-1][long_lines]])
    stops = np.concatenate([pieces % size, lines[1:][long_lines]])
    digests = _digests(words, starts, stops)
    digests[len(pieces) :] += np.uint64(1)
    offsets = np.concatenate([[0], begins[1:], [len(codes)]])
    return np.stack([offsets[starts], offsets[stops]], axis=1), digests


def _unit_rows(rows: DataFrame, min_words: int, line_words: int) -> DataFrame:
    """``digest``, ``doc_id``, ``text_key`` and ``unit`` (its number) of every unit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, counts = [], []
            for text in batch.column("text"):
                own = text_units(text.as_py(), min_words, line_words)[1]
                digests.append(own.view(np.int64))
                counts.append(len(own))
            row = pa.array(np.repeat(np.arange(len(batch)), counts))
            units = np.concatenate([np.arange(n, dtype=np.int32) for n in counts] or [np.empty(0, np.int32)])
            flat = np.concatenate(digests or [np.empty(0, np.int64)])
            yield pa.record_batch(
                [pa.array(flat), batch.column("doc_id").take(row), batch.column("text_key").take(row), pa.array(units)],
                ["digest", "doc_id", "text_key", "unit"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"digest bigint, doc_id {id_type}, text_key bigint, unit int")


def removed_spans(text: str, repeated: list[int], min_words: int, line_words: int) -> list[tuple[int, int]]:
    """Offsets (start, end) of what the repeated pieces cover, in order and apart."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(text_units(text, min_words, line_words)[0][repeated].tolist()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    line_words: int = LINE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """All rows and columns; ``text`` without passages and whole lines seen before, and ``removed_spans``.

    Passages count from ``min_words`` words on, whole lines from ``line_words`` on.  In
    scripts without spaces each character counts as a word.

    ``removed_spans`` lists (start, end) offsets, in characters of the original
    text, of what was removed.  The earliest occurrence in the order of document id
    and position stays.  Rows equal in id and text count as one document and are
    treated alike.  Rows with a NULL id or text are neither compared nor changed.
    A text that holds nothing new becomes empty; its row stays.
    """
    rows = packed(docs, id_col, text_col)
    named = rows.where("doc_id is not null and text is not null")
    units = saved(_unit_rows(named.select("doc_id", "text", "text_key"), min_words, line_words), "text-units")
    place = F.struct("doc_id", "text_key", "unit")
    # Digests are counted first, so that only repeated pieces carry their place along.  Each
    # table is stored, so both sides of a join are shuffled for it and a frequent digest can be split.
    recurring = saved(units.groupBy("digest").count().where("count > 1").select("digest"), "repeated-digests")
    found = saved(units.join(broadcast_if_small(recurring), "digest"), "repeated-units")
    firsts = saved(found.groupBy("digest").agg(F.min(place).alias("first")), "first-units")
    repeated = (
        found.join(broadcast_if_small(firsts), "digest")
        .where(place != F.col("first"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("unit").alias("repeated"))
    )
    names = [c for c in docs.columns if c != "removed_spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts, all_spans = [], []
            for text, units_ in zip(batch.column("text"), batch.column("repeated"), strict=True):
                text, spans = text.as_py(), []
                if units_.is_valid:
                    spans = removed_spans(text, units_.as_py(), min_words, line_words)
                    kept_from = [0, *(end for _, end in spans)]
                    text = "".join(text[a:b] for a, b in zip(kept_from, [*(s for s, _ in spans), len(text)], strict=True))
                texts.append(text)
                all_spans.append([{"start": a, "end": b} for a, b in spans])
            columns = [batch.column("row"), pa.array(texts, pa.string()), pa.array(all_spans, kind)]
            yield pa.record_batch(columns, ["row", "text", "spans"])

    cut = (
        rows.withColumn("row", F.col("row").withField(text_col, F.lit(None).cast("string")))
        .join(repeated, ["doc_id", "text_key"], "left")
        .select("row", "text", "repeated")
    )
    result = cut.mapInArrow(run, with_fields(cut.select("row").schema, text="string", spans="array<struct<start:int,end:int>>"))
    columns = [F.col("text").alias(n) if n == text_col else F.col(f"row.`{n}`") for n in names]
    return result.select(*columns, F.col("spans").alias("removed_spans"))
