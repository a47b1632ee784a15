"""The best documents for each of a set of queries, by the Best Position Algorithm.

A document's score is the sum of its impacts for the query's terms.  Every task keeps,
for the documents it reads, a list per term in order of falling impact.  A query reads
its lists from the top; each document met is scored at once from its own terms, and so
its places in all other lists count as seen too.  No unseen document stands above the
first unseen place of a list, so the impacts at these places bound what is left.  The
search ends when that bound lies strictly below the worst of the best documents, since
an equal score could still win by its id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from helioframe.llm.common import broadcast_if_small, saved
from helioframe.llm.plain_words import plain_words, word_numbers

# Bytes of query texts that are searched for in one pass over the documents.
QUERY_BYTES = 16 << 20
# Terms of documents that a task holds in lists at a time, some 40 bytes each.
POSTINGS_AT_ONCE = 2_000_000
FIRST_STEP = 32
# A document without an id comes after all others of its score.
_NO_ID = np.iinfo(np.int64).max


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, uses: np.ndarray, terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term adds to a document's score, by its uses there and the document's number of terms.

    More uses add less and less, and count for less in documents longer than the average.
    """
    length = 50 + (50 * terms * documents) // all_terms
    return weights * ((1_000_000_000 * uses) // (1000 * uses + 20 * length))


class _Lists:
    """Impact lists of some documents; a posting is one term of one document."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int) -> None:
        self.ids, self.terms, self.values = ids, terms, values
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.by_impact = np.lexsort((-values, terms))
        self.document = np.repeat(np.arange(len(ids)), sizes)[self.by_impact]
        self.falling = values[self.by_impact]
        self.place = np.empty(len(terms), np.int64)
        self.place[self.by_impact] = np.arange(len(terms))
        self.list_ends = np.cumsum(np.bincount(terms, minlength=n_terms))
        self.list_starts = np.concatenate([[0], self.list_ends[:-1]])

    def score(self, documents: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of ``documents`` for the terms marked in ``wanted``, and their places in those terms' lists."""
        sizes = self.ends[documents] - self.starts[documents]
        ends = np.cumsum(sizes)
        postings = np.arange(ends[-1]) + np.repeat(self.starts[documents] - ends + sizes, sizes)
        own = wanted[self.terms[postings]]
        total = np.concatenate([[0], np.cumsum(np.where(own, self.values[postings], 0))])
        return total[ends] - total[ends - sizes], self.place[postings[own]]

    def best(self, terms: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) among those given and these documents."""
        wanted = np.zeros(len(self.list_ends), bool)
        wanted[terms] = True
        first_unseen, ends = self.list_starts[terms].copy(), self.list_ends[terms]
        seen_place, seen_document = np.zeros(len(self.terms), bool), np.zeros(len(self.ids), bool)
        step = FIRST_STEP
        while True:
            open_lists = np.flatnonzero(first_unseen < ends)
            left = self.falling[first_unseen[open_lists]].sum()
            if not len(open_lists) or (len(scores) == k and left < scores[-1]):
                return scores, ids
            heads = [self.document[first_unseen[i] : min(first_unseen[i] + step, ends[i])] for i in open_lists]
            met = np.unique(np.concatenate(heads))
            met = met[~seen_document[met]]
            seen_document[met] = True
            found, places = self.score(met, wanted)
            seen_place[places] = True
            scores, ids = np.concatenate([scores, found]), np.concatenate([ids, self.ids[met]])
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
            for i in open_lists:
                while first_unseen[i] < ends[i]:
                    ahead = seen_place[first_unseen[i] : min(first_unseen[i] + 4 * step, ends[i])]
                    run = len(ahead) if ahead.all() else int(ahead.argmin())
                    first_unseen[i] += run
                    if run < len(ahead):
                        break
            step *= 2


def _term_uses(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms`` (repeats included), and the numbered ``terms`` of each document with their ``uses``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, uses = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = plain_words(text.as_py() or b"")
                found = word_numbers(words, numbers)
                own, counts = np.unique(found[found >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(own)
                uses.append(counts.astype(np.int32))
            lists = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(uses, pa.list_(pa.int32()))]
            yield pa.record_batch([batch.column("doc_id"), *lists], ["doc_id", "n_terms", "terms", "uses"])

    return docs.mapInArrow(run, "doc_id bigint, n_terms bigint, terms array<int>, uses array<int>")


def _holding_documents(uses: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term; a row per query term reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["term", "n"])

    rows = uses.select("terms").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    holding = np.zeros(n_terms, np.int64)
    holding[rows["term"]] = rows["n"]
    return holding


def _search(docs: DataFrame, queries: list[Row], k: int) -> DataFrame:
    """``query`` (its number), ``doc_id`` and ``score``: candidates that hold the ``k`` best of every query."""
    words = {q["query"]: sorted(set(plain_words(q["text"].encode("utf-8", "surrogatepass")))) for q in queries}
    numbers = {w: i for i, w in enumerate(sorted({w for own in words.values() for w in own}))}
    wanted = {query: np.array([numbers[w] for w in own], np.int64) for query, own in words.items() if own}
    uses = saved(_term_uses(docs, numbers), "search-terms", "zstd")
    totals = uses.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("terms")).first()
    documents, all_terms = totals["documents"], totals["terms"] or 1
    weights = np.array([term_weight(documents, int(n)) for n in _holding_documents(uses, len(numbers))], np.int64)

    def lists(batches: list[pa.RecordBatch]) -> _Lists:
        rows = pa.Table.from_batches(batches).combine_chunks()
        sizes = pc.list_value_length(rows["terms"]).to_numpy()
        terms, times = (pc.list_flatten(rows[c]).to_numpy().astype(np.int64) for c in ("terms", "uses"))
        values = impacts(weights[terms], times, np.repeat(rows["n_terms"].to_numpy(), sizes), documents, all_terms)
        ids = rows["doc_id"].fill_null(_NO_ID).to_numpy()
        return _Lists(ids, sizes, terms, values, len(numbers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: (np.empty(0, np.int64), np.empty(0, np.int64)) for query in wanted}

        def search(held: list[pa.RecordBatch]) -> None:
            found = lists(held)
            for query, terms in wanted.items():
                best[query] = found.best(terms, *best[query], k)

        held, postings = [], 0
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column("terms")), 0))
            held.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= POSTINGS_AT_ONCE:
                search(held)
                held, postings = [], 0
        if postings:
            search(held)
        for query, (scores, ids) in best.items():
            yield pa.record_batch([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return uses.mapInArrow(run, "query bigint, doc_id bigint, score bigint").where("score > 0")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents of every item.

    ``items`` holds ``item_id`` and ``text``.  Equal scores rank by ascending id, a
    NULL id last.  Documents that share no term with an item are never listed, so a
    NULL or empty text neither finds nor is found.  Every row of ``docs`` counts as a
    document, repeated ones too; items equal in id and text count once.  Items are
    searched for in blocks, each in one pass over all documents.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    named = items.select("item_id", "text").where("text is not null").distinct()
    numbered = saved(named.withColumn("query", F.monotonically_increasing_id()), "search-items")
    blocks = 1 + (numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes
    found = None
    for block in range(blocks):
        queries = numbered.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").collect()
        part = saved(_search(docs, queries, k), "search-results")
        found = part if found is None else found.unionByName(part)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.join(broadcast_if_small(numbered.select("query", "item_id")), "query").select(
        "item_id", "rank", F.expr(f"nullif(doc_id, {_NO_ID})").alias("doc_id"), "score"
    )
