"""Language identification in two steps: the language family, then the language within it.

Texts are described by the frequencies of their letter triples, hashed.  Linear
support vector machines separate each pair of families, and each pair of
languages of one family.  All are fitted on a bounded sample per language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
FEATURES = 2_048
# Texts per language used for fitting, about.
SAMPLE_TEXTS = 600
_BYTES_AT_ONCE = 1 << 20
_LETTER = re.compile(r"[^\W\d_]")
# ISO 639-1 codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "bs", "sl", "mk"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "indo-aryan": ("hi", "bn", "mr", "ne", "gu", "pa", "ur"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
# ASCII bytes other than letters count as spaces.
_LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def text_features(text: str) -> np.ndarray:
    """Square roots of the shares of a whole text's hashed byte triples; a vector of length 1."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS_ONLY) + b" ", np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, len(data) - 2, _BYTES_AT_ONCE):
        part = data[at : at + _BYTES_AT_ONCE + 2].astype(np.uint32)
        triples = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        triples = triples[triples != 0x202020]
        counts += np.bincount((triples * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum()))


def fit_separator(rows: np.ndarray, signs: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, by Newton steps on the support vectors."""
    products = rows @ rows.T
    active = np.ones(len(rows), bool)
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        on = np.flatnonzero(active)
        solved = np.linalg.solve(products[np.ix_(on, on)] + ridge * np.eye(len(on)), signs[on])
        weights = solved @ rows[on]
        inside = signs * (rows @ weights) < 1
        if (inside == active).all() or not inside.any():
            break
        active = inside
    return weights


@dataclass(frozen=True)
class PairwiseChoice:
    """One-versus-one choice among ``names``."""

    names: list[str]
    weights: np.ndarray

    @staticmethod
    def fit(rows: np.ndarray, owners: np.ndarray) -> PairwiseChoice:
        names = sorted(set(owners))
        weights = [
            fit_separator(rows[(owners == a) | (owners == b)], np.where(owners[(owners == a) | (owners == b)] == a, 1.0, -1.0))
            for a, b in combinations(names, 2)
        ]
        return PairwiseChoice(names, np.array(weights).reshape(-1, rows.shape[1]))

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the name with most wins, margins breaking ties, and how sure its narrowest win is."""
        margins = rows @ self.weights.T
        won = np.zeros((len(rows), len(self.names)))
        narrowest = np.full_like(won, np.inf)
        for k, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
            for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                won[:, name] += (margin > 0) + 1e-3 * np.tanh(margin)
                narrowest[:, name] = np.minimum(narrowest[:, name], margin)
        best = won.argmax(axis=1)
        return best, 1 / (1 + np.exp(-np.clip(4 * narrowest[np.arange(len(rows)), best], -50, 50)))


@dataclass(frozen=True)
class LanguageModel:
    families: PairwiseChoice
    languages: dict[str, PairwiseChoice]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language code and score (0 to 1) of each feature row."""
        family, score = self.families.choose(rows)
        codes = np.empty(len(rows), object)
        for i, name in enumerate(self.families.names):
            own = family == i
            if own.any():
                language, sure = self.languages[name].choose(rows[own])
                codes[own] = np.array(self.languages[name].names, object)[language]
                score[own] *= sure
        return codes, score


def _with_bias(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def fit_languages(texts: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``; about ``sample_texts`` texts of each language are used.

    Rows without a language or without letters teach nothing; None if no others exist.
    """
    usable = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(sample_texts / n)).otherwise(share)
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).dropDuplicates(["text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py()).astype(np.float32).tobytes() for t in batch.column("text")]
            yield pa.record_batch([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "features"])

    learned = sample.mapInArrow(run, "lang string, features binary").toPandas()
    if not len(learned):
        return None
    rows = _with_bias(np.frombuffer(b"".join(learned["features"]), np.float32).reshape(-1, FEATURES).astype(float))
    owners = learned["lang"].to_numpy()
    families = np.array([FAMILY_OF.get(lang, lang) for lang in owners])
    return LanguageModel(
        PairwiseChoice.fit(rows, families),
        {f: PairwiseChoice.fit(rows[families == f], owners[families == f]) for f in set(families)},
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """All rows and columns, with ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Texts that are NULL or have no letters are ``und`` with score 0, as is every
    text without a model.  Columns of these names are replaced.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        codes, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        for at in range(0, len(texts), 1_000):
            part = [t.as_py() for t in texts.slice(at, 1_000)]
            known = [i for i, t in enumerate(part) if t and _LETTER.search(t)] if model else []
            if known:
                rows = _with_bias(np.array([text_features(part[i]) for i in known]))
                codes[np.array(known) + at], scores[np.array(known) + at] = model.predict(rows)
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in {"lang_pred", "score"}]
    found = docs.select(F.struct(*kept).alias("row"), predict(F.col(f"`{text_col}`")).alias("found"))
    return found.select("row.*", "found.lang_pred", "found.score")
