"""Phrases whose words keep together, mined from exact counts of word sequences.

Every task counts the word sequences of the texts it reads in weighted automata and
stores them.  All sequences of all tasks are then dealt into ranges of about equal size
in sorted order, and a task per range unites the automata there and sums their weights.
A frequent first word, or first two, may so be spread over many ranges; what leads to a
range's border is summed once more.  Joined with the counts of their parts, the frequent
sequences are scored and ranked.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.llm.common import broadcast_if_small, saved
from helioframe.llm.count_automata import CountAutomaton

MIN_COUNT = 30
# Words that a task counts at a time, and paths of one stored part of an automaton.
WORDS_AT_ONCE = 1_000_000
PART_PATHS = 250_000
# Paths of all tasks that one range holds, some 200 bytes each while they are united.
RANGE_PATHS = 1_000_000
_MARK_EVERY = 5_000
UNKNOWN_LANGUAGE = "und"

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# A-Z in lower case, tabs as spaces, and line feeds for all signs that end a piece.
_TO_PIECES = bytes(10 if b in _PIECE_ENDS else 32 if b == 9 else b for b in range(256)).lower()
_NO_WORD = 1


class _Numbers(dict):
    """Numbers words as they come; 0 ends a piece, 1 stands between two spaces."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Counter:
    """Counts the sequences of one language's texts until they fill an automaton."""

    def __init__(self) -> None:
        self.numbers, self.sequences, self.size = _Numbers({b"\n": 0, b"": _NO_WORD}), [], 0

    def add(self, text: bytes) -> None:
        tokens = text.translate(_TO_PIECES).replace(b"\n", b" \n ").split(b" ")
        found = np.fromiter(map(self.numbers.__getitem__, tokens), np.int32, len(tokens))
        self.sequences += [found[found != _NO_WORD], np.zeros(1, np.int32)]
        self.size += len(tokens)

    def automaton(self) -> CountAutomaton:
        words = {w: n for w, n in self.numbers.items() if n > _NO_WORD}
        return CountAutomaton.of_texts(words, np.concatenate(self.sequences))


def _counted_parts(docs: DataFrame, part_paths: int) -> DataFrame:
    """``lang``, ``n_words``, ``automaton`` and ``marks`` (every so many paths, as words) of stored parts."""

    def parts(lang: str, whole: CountAutomaton) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(whole.paths), part_paths):
            part = whole.part(start, start + part_paths)
            marks = [[w.decode() for w in part.path_words(i)] for i in range(0, len(part.paths), _MARK_EVERY)]
            columns = [[lang], [int(part.weights.sum())], [part.to_bytes()]]
            yield pa.record_batch(
                [*map(pa.array, columns), pa.array([marks], pa.list_(pa.list_(pa.string())))],
                ["lang", "n_words", "automaton", "marks"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, _Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                counters.setdefault(lang, _Counter()).add(text.as_py())
                if sum(c.size for c in counters.values()) >= WORDS_AT_ONCE:
                    fullest = max(counters, key=lambda k: counters[k].size)
                    yield from parts(fullest, counters.pop(fullest).automaton())
        while counters:
            lang, counter = counters.popitem()
            yield from parts(lang, counter.automaton())

    return docs.mapInArrow(run, "lang string, n_words bigint, automaton binary, marks array<array<string>>")


def _range_starts(parts: DataFrame, ranges: int) -> list[tuple[str, tuple[bytes, ...]]]:
    """Language and words at which each range but the first begins; a row per range reaches the driver."""
    marks = parts.select("lang", F.explode("marks").alias("path")).repartitionByRange(ranges, "lang", "path")
    starts = marks.groupBy(F.spark_partition_id().alias("range")).agg(F.min(F.struct("lang", "path")).alias("start"))
    found = sorted((r["start"]["lang"], tuple(w.encode() for w in r["start"]["path"])) for r in starts.collect())
    return found[1:]


def phrase_counts(docs: DataFrame, min_count: int, part_paths: int = PART_PATHS, range_paths: int = RANGE_PATHS) -> tuple[DataFrame, DataFrame]:
    """Sequences of up to four words with their counts, and the number of words, both by ``lang``.

    ``docs`` holds ``lang`` and ``text`` without NULLs.  The first result has
    ``phrase``, ``size`` and ``a`` for all sequences counted ``min_count`` times or more.
    """
    parts = saved(_counted_parts(docs, part_paths), "phrase-automata")
    marked = parts.agg(F.sum(F.size("marks"))).first()[0] or 0
    starts = _range_starts(parts, 1 + marked * _MARK_EVERY // range_paths) if marked else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(batch.column("lang").to_pylist(), batch.column("automaton"), strict=True):
                part = CountAutomaton.from_bytes(data.as_py())
                first, last = (bisect_right(starts, (lang, part.path_words(i))) for i in (0, -1))
                inner = [part.paths_before(words) for _, words in starts[first:last]]
                for number, start, end in zip(range(first, last + 1), [0, *inner], [*inner, len(part.paths)], strict=True):
                    if start < end:
                        columns = [[number], [lang], [part.part(start, end).to_bytes()]]
                        yield pa.record_batch(list(map(pa.array, columns)), ["range", "lang", "automaton"])

    def unite(group: pa.Table) -> pa.Table:
        rows = [
            (lang.as_py(), *node)
            for lang in group["lang"].unique()
            for node in CountAutomaton.union(
                CountAutomaton.from_bytes(a.as_py()) for a in group.filter(pc.equal(group["lang"], lang))["automaton"]
            ).frequent(min_count)
        ]
        langs, phrases, sizes, counts = zip(*rows, strict=True)
        columns = [pa.array(langs), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int32()), pa.array(counts)]
        return pa.table(columns, ["lang", "phrase", "size", "a"])

    dealt = parts.select("lang", "automaton").mapInArrow(deal, "range bigint, lang string, automaton binary")
    united = dealt.groupBy("range").applyInArrow(unite, "lang string, phrase string, size int, a bigint")
    counts = united.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)
    return saved(counts, "phrase-counts"), parts.groupBy("lang").agg(F.sum("n_words").alias("n"))


def _parts_of(shortest: str, longest: str) -> str:
    """SQL: all runs of ``words`` with at least and at most so many words."""
    return (
        f"flatten(transform(sequence({shortest}, {longest}), n -> "
        "transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    )


def mine_phrases(
    docs: DataFrame,
    most: int = 2000,
    min_count: int = MIN_COUNT,
    lang_col: str = "lang",
    text_col: str = "text",
    part_paths: int = PART_PATHS,
    range_paths: int = RANGE_PATHS,
) -> DataFrame:
    """The ``most`` phrases of two to four words of each language that keep together best.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (the counts of
    its two parts at its weakest cut), ``n`` (all words of the language) and ``score``,
    two million times ``a`` over ``l + r``, rounded down.  A phrase that mostly occurs
    inside a longer one is left out.  Punctuation and line ends end a phrase.  A NULL
    language counts as ``und``; NULL and empty texts hold no words, repeated rows count
    as often as they occur, and an empty table gives an empty result.
    """
    texts = docs.select(
        F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(f"`{text_col}`").alias("text")
    ).where("text is not null")
    counts, totals = phrase_counts(texts, min_count, part_paths, range_paths)
    lookup = broadcast_if_small(counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("part_a")))
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", "size", "a", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    for side, words in (("l", "slice(words, 1, k)"), ("r", "slice(words, k + 1, size)")):
        found = lookup.withColumnRenamed("part_a", side)
        cuts = cuts.withColumn("part", F.expr(f"array_join({words}, ' ')")).join(found, ["lang", "part"]).drop("part")
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inside = (
        phrases.where("size > 2")
        .select("lang", F.explode(F.expr(_parts_of("2", "size - 1"))).alias("phrase"), F.col("a").alias("longer_a"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer_a").alias("longer_a"))
    )
    own = weakest.join(inside, ["lang", "phrase"], "left").where("longer_a is null or 100 * longer_a < 80 * a")
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
