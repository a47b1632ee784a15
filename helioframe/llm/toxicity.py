"""Severity of toxic language, by cumulative-link ordinal regression over words and stems.

Grades are ordered (0 harmless, 1 toxic, 2 heavily toxic).  One set of term
weights serves all thresholds between them; a text's severity is its expected
grade.  Terms are whole words and the first letters of words, which also cover
inflected forms.  Terms and weights are learned from a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.llm.common import saved

# Labelled texts used for fitting, about, and terms that may carry weight.
SAMPLE_TEXTS = 20_000
MOST_TERMS = 1_000
# Least standard errors by which a term must be more frequent in toxic texts.
TERM_EVIDENCE = 5.0
LEAST_TEXTS = 3
STEM_LETTERS = 4
# Further uses of a term in one text add nothing.
MOST_USES = 3
# A longer text is judged by its worst passage of about so many words, so that telling
# words scattered over a book do not add up.
PASSAGE_WORDS = 2_000
_WORD = re.compile(r"[^\W\d_]+")


def text_words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def word_terms(words: list[str], stems: set[str] | None = None) -> Counter[str]:
    """How often lower-case words use each word (``idiot``) and stem (``idio*``).

    With ``stems``, only words that begin with one of them are counted.
    """
    terms: Counter[str] = Counter()
    for word, uses in Counter(words).items():
        stem = word[:STEM_LETTERS]
        if stems is None or stem in stems:
            terms[word] += uses
            terms[stem + "*"] += uses
    return terms


@dataclass(frozen=True)
class SeverityModel:
    """Term weights shared by all grades, and the ascending thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    @cached_property
    def stems(self) -> set[str]:
        return {term.rstrip("*")[:STEM_LETTERS] for term in self.weights}

    def reached(self, text: str | None) -> np.ndarray:
        """Probability of reaching each grade above 0."""
        words = text_words(text)
        # Passages overlap by half, so none of that length is missed by much.
        half = PASSAGE_WORDS // 2 if len(words) > PASSAGE_WORDS else PASSAGE_WORDS
        parts = [word_terms(words[at : at + half], self.stems) for at in range(0, len(words), half)]
        passages = [a + b for a, b in pairwise(parts)] or parts or [Counter()]
        score = max(
            sum(self.weights.get(term, 0.0) * min(uses, MOST_USES) for term, uses in terms.items()) for terms in passages
        )
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def fit_cumulative_link(
    rows: np.ndarray,
    terms: np.ndarray,
    uses: np.ndarray,
    grades: np.ndarray,
    n_terms: int,
    ridge: float = 1e-4,
    steps: int = 800,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood, by gradient steps.

    ``rows``, ``terms`` and ``uses`` list which text holds which term how often;
    ``grades`` are 0, 1, ...
    """
    levels, n = int(grades.max()) + 1, len(grades)
    share = np.clip([(grades >= k).mean() for k in range(1, levels)], 1e-6, 1 - 1e-6)
    first = np.log((1 - share) / share)
    # Thresholds are the first one plus positive gaps, so they stay in order.
    params = np.concatenate([np.zeros(n_terms), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    moment, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, gaps = params[:n_terms], np.exp(params[n_terms + 1 :])
        thresholds = params[n_terms] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[terms] * uses, n)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = 1 / (1 + np.exp(np.clip(bounds[grades] - score, -50, 50)))
        upper = 1 / (1 + np.exp(np.clip(bounds[grades + 1] - score, -50, 50)))
        lower[grades == 0], upper[grades == levels - 1] = 1.0, 0.0
        chance = np.maximum(lower - upper, 1e-12)
        down, up = lower * (1 - lower) / chance, upper * (1 - upper) / chance
        by_threshold = np.array([(down * (grades == k)).sum() - (up * (grades == k - 1)).sum() for k in range(1, levels)])
        gradient = np.concatenate(
            [
                np.bincount(terms, (up - down)[rows] * uses, n_terms) / n + ridge * weights,
                [by_threshold.sum() / n],
                [gap * by_threshold[k + 1 :].sum() / n for k, gap in enumerate(gaps)],
            ]
        )
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params = params - 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return params[:n_terms], params[n_terms] + np.concatenate([[0.0], np.cumsum(np.exp(params[n_terms + 1 :]))])


def _sampled_terms(docs: DataFrame, labels: DataFrame, sample_texts: int) -> DataFrame:
    """``toxic`` and ``terms`` with their uses of about ``sample_texts`` labelled texts, equal ones once."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    share = min(1.0, sample_texts / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [[{"term": t, "uses": n} for t, n in sorted(word_terms(text_words(x.as_py())).items())] for x in batch.column("text")]
            kind = pa.list_(pa.struct([("term", pa.string()), ("uses", pa.int32())]))
            yield pa.record_batch([batch.column("toxic"), pa.array(terms, kind)], ["toxic", "terms"])

    # The sample is bounded, so its ids can be broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    held = texts.mapInArrow(run, "toxic int, terms array<struct<term:string,uses:int>>")
    return saved(held.dropDuplicates(["terms"]), "toxicity-sample")


def fit_severity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> SeverityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    A toxic text is of grade 2 if it uses telling terms more often than the median toxic
    text, else of grade 1.  Without toxic examples every text is harmless.
    """
    sample = _sampled_terms(docs, labels, sample_texts)
    totals = sample.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t")).first()
    toxic, clean = totals["t"] or 0, totals["n"] - (totals["t"] or 0)
    if not toxic or not clean:
        return SeverityModel({}, np.array([50.0 if not toxic else -50.0]))
    uses = sample.select("toxic", F.explode("terms.term").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t")
    )
    mean = F.col("n") / (toxic + clean)
    evidence = (F.col("t") / toxic - (F.col("n") - F.col("t")) / clean) / F.sqrt(mean * (1 - mean) * (1 / toxic + 1 / clean))
    terms = [
        r["term"]
        for r in uses.where(F.col("n") >= LEAST_TEXTS)
        .withColumn("evidence", evidence)
        .where(F.col("evidence") >= TERM_EVIDENCE)
        .orderBy(F.desc("evidence"), "term")
        .limit(MOST_TERMS)
        .collect()
    ]
    if not terms:
        return SeverityModel({}, np.array([np.log(clean / toxic)]))
    number = {term: i for i, term in enumerate(terms)}
    telling = F.filter("terms", lambda t: t["term"].isin(terms))
    texts = sample.select("toxic", telling["term"].alias("terms"), telling["uses"].alias("uses")).toPandas()
    rows = np.repeat(np.arange(len(texts)), texts["terms"].map(len))
    held = np.array([number[t] for own in texts["terms"] for t in own], np.int64)
    uses = np.minimum(np.concatenate(texts["uses"].to_list()), MOST_USES)
    total = np.bincount(rows, uses, len(texts))
    is_toxic = texts["toxic"].to_numpy() > 0
    grades = is_toxic.astype(int) + (is_toxic & (total > np.median(total[is_toxic])))
    weights, thresholds = fit_cumulative_link(rows, held, uses, grades, len(terms))
    return SeverityModel(dict(zip(terms, weights.tolist(), strict=True)), thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """All rows and columns, with ``severity`` (expected grade) and ``toxic`` (boolean).

    A text is toxic if it is more likely than not above grade 0.  NULL and empty
    texts have the severity of a text without telling terms.  Columns of these
    names are replaced.
    """

    @F.arrow_udf("struct<severity:double,toxic:boolean>")
    def score(texts: pa.Array) -> pa.Array:
        reached = [model.reached(t.as_py()) for t in texts]
        severity = pa.array([float(r.sum()) for r in reached], pa.float64())
        return pa.StructArray.from_arrays([severity, pa.array([bool(r[0] >= 0.5) for r in reached])], ["severity", "toxic"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in {"severity", "toxic"}]
    scored = docs.select(F.struct(*kept).alias("row"), score(F.col(f"`{text_col}`")).alias("score"))
    return scored.select("row.*", "score.severity", "score.toxic")
