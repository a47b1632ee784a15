"""License texts inside documents, found by voting on diagonals.

All runs of three words of a document are joined with the places at which the
templates hold them.  A copy of a template gives many hits for which the place in
the document minus the place in the template, the diagonal, is the same; an added or
a missing word moves the following hits to the next diagonal.  So hits are counted by
diagonal, neighbouring diagonals are taken together, and where there are enough votes
the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.llm.common import BROADCAST_ROWS, broadcast_if_small, saved
from helioframe.llm.license_texts import NOTICES, PHRASES, Template
from helioframe.llm.plain_words import plain_words, word_numbers

GRAM_WORDS = 3
SPAN_FIELDS = "template:string,label:string,first_word:int,n_words:int,similarity:double"
_SPANS = pa.list_(
    pa.struct(
        [("template", pa.string()), ("label", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32()),
         ("similarity", pa.float64())]
    )
)


class _Templates:
    """Templates as numbers: each distinct word has one, from 1 on; 0 stands for any other word."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self.templates = list(templates)
        texts = [plain_words(t.text.encode()) for t in self.templates]
        self.numbers = {w: i for i, w in enumerate(sorted({w for words in texts for w in words}), 1)}
        self.words = [np.array([self.numbers[w] for w in words], np.int64) for words in texts]
        short = [t.name for t, w in zip(self.templates, self.words, strict=True) if len(w) < GRAM_WORDS]
        if short:
            raise ValueError(f"templates need {GRAM_WORDS} words: {short}")
        # Words that a place may lack, and how far that can shift its diagonal.
        self.edits = [int(len(w) * (1 - t.similarity) + 1e-9) for t, w in zip(self.templates, self.words, strict=True)]

    def grams(self, words: np.ndarray) -> np.ndarray:
        """One number per run of ``GRAM_WORDS`` words; different runs of known words differ."""
        base = len(self.numbers) + 1
        size = max(0, len(words) - GRAM_WORDS + 1)
        return sum((words[i : i + size] * base ** (GRAM_WORDS - 1 - i) for i in range(GRAM_WORDS)), np.zeros(size, np.int64))

    def positions(self) -> list[tuple[int, int, int, int]]:
        """(gram, template number, place in the template, least votes) of all templates."""
        return [
            (int(g), t, i, self.least_votes(t)) for t, words in enumerate(self.words) for i, g in enumerate(self.grams(words))
        ]

    def least_votes(self, template: int) -> int:
        """An edit spoils as many grams as a gram has words, so a good place keeps at least so many."""
        return max(1, len(self.words[template]) - GRAM_WORDS + 1 - GRAM_WORDS * self.edits[template])


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, by bit-parallel addition."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _verified(known: _Templates, words: np.ndarray, candidates: list[dict]) -> list[dict]:
    """Spans of one document, given its words and the diagonals of each template with their votes."""
    spans = []
    for candidate in candidates:
        number = candidate["template"]
        template, target, edits = known.templates[number], known.words[number], known.edits[number]
        diagonals, counts = np.array(sorted((v["diagonal"], v["votes"]) for v in candidate["votes"]), np.int64).T
        total = np.concatenate([[0], np.cumsum(counts)])
        ends = np.searchsorted(diagonals, diagonals + edits, side="right")
        enough = total[ends] - total[:-1] >= known.least_votes(number)
        passed = -1
        for i in np.flatnonzero(enough).tolist():
            if diagonals[i] <= passed:
                continue
            start = max(0, int(diagonals[i]))
            span = words[start : int(diagonals[ends[i] - 1]) + len(target)]
            similarity = common_words(target, span) / len(target)
            if similarity >= template.similarity - 1e-9:
                spans.append(
                    {"template": template.name, "label": template.label, "first_word": start, "n_words": len(span),
                     "similarity": similarity}
                )
                passed = int(diagonals[ends[i] - 1]) + edits
    return sorted(spans, key=lambda s: (s["first_word"], s["template"]))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*PHRASES, *NOTICES),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``spans`` of every row.

    ``spans`` lists where a template stands: its name and label, the first word
    (counted from 0), the number of words and the share of the template's words found
    there in order.  It is NULL where nothing was found.  A NULL text has no words.
    Rows are handled one by one, so equal rows give equal rows and a NULL id is kept;
    an empty table gives an empty result.
    """
    known = _Templates(templates)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, numbers = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = plain_words(text.as_py() or b"")
                found = word_numbers(words, known.numbers)
                at = np.flatnonzero(found > 0)
                sizes.append(len(words))
                places.append(at.astype(np.int32))
                numbers.append(found[at])
            columns = [pa.array(sizes, pa.int32()), pa.array(places, pa.list_(pa.int32())), pa.array(numbers, pa.list_(pa.int32()))]
            yield pa.record_batch([batch.column("row"), batch.column("doc_id"), *columns], ["row", "doc_id", "n_words", "places", "numbers"])

    def all_words(row: dict) -> np.ndarray:
        words = np.zeros(row["n_words"], np.int64)
        words[row["places"]] = row["numbers"]
        return words

    def rolling_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A run with a word that no template holds can meet no template, so it is left out.
        for batch in batches:
            counts = pc.list_value_length(batch.column("places")).to_numpy()
            row = np.repeat(batch.column("row").to_numpy(), counts)
            place = batch.column("places").flatten().to_numpy()
            grams = known.grams(batch.column("numbers").flatten().to_numpy().astype(np.int64))
            last = GRAM_WORDS - 1
            whole = (row[last:] == row[: len(grams)]) & (place[last:] - place[: len(grams)] == last)
            columns = [row[: len(grams)][whole], place[: len(grams)][whole], grams[whole]]
            yield pa.record_batch([pa.array(c) for c in columns], ["row", "place", "gram"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_verified(known, all_words(row), row["candidates"]) for row in batch.to_pylist()]
            yield pa.record_batch([batch.column("row"), pa.array(found, _SPANS)], ["row", "spans"])

    numbered = saved(
        rows.mapInArrow(number_words, f"row bigint, doc_id {id_type}, n_words int, places array<int>, numbers array<int>"),
        "license-words", "zstd",
    )
    positions = known.positions()
    at = docs.sparkSession.createDataFrame(positions, "gram bigint, template int, at int, least_votes int")
    hits = numbered.select("row", "places", "numbers").mapInArrow(rolling_grams, "row bigint, place int, gram bigint")
    votes = (
        hits.join(F.broadcast(at) if len(positions) <= BROADCAST_ROWS else at, "gram")
        .groupBy("row", "template", "least_votes", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("votes"))
        .groupBy("row", "template", "least_votes")
        .agg(F.collect_list(F.struct("diagonal", "votes")).alias("diagonals"), F.sum("votes").alias("all_votes"))
        .where("all_votes >= least_votes")
        .groupBy("row")
        .agg(F.collect_list(F.struct("template", F.col("diagonals").alias("votes"))).alias("candidates"))
    )
    voted = broadcast_if_small(saved(votes, "license-votes"), BROADCAST_ROWS // 10)
    spans = numbered.select("row", "n_words", "places", "numbers").join(voted, "row").mapInArrow(
        verify, f"row bigint, spans array<struct<{SPAN_FIELDS}>>"
    ).where(F.size("spans") > 0)
    found = broadcast_if_small(saved(spans, "license-spans"), BROADCAST_ROWS // 10)
    return numbered.select("row", "doc_id", "n_words").join(found, "row", "left").drop("row")
