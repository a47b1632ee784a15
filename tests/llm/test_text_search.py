"""License scans, ranked search and phrase mining against plain versions; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from helioframe.llm.license_scan import common_words, scan_licenses
from helioframe.llm.license_texts import NOTICES, PHRASES, Template
from helioframe.llm.phrases import mine_phrases
from helioframe.llm.ranked_search import rank_documents

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(ASCII_LOWER))


# --- licenses -----------------------------------------------------------------


def phrase_places(text: str | None) -> list[tuple[str, int]]:
    words = words_of(text)
    places = []
    for phrase in PHRASES:
        own = phrase.text.split()
        places += [(phrase.name, i) for i in range(len(words) - len(own) + 1) if words[i : i + len(own)] == own]
    return sorted(places)


def test_phrases_stand_where_a_plain_search_finds_them(spark, odd_docs):
    rng = random.Random(5)
    pieces = ["under the MIT license", "Apache License, Version 2", "CC BY-NC", "cc by", "nc", "the", "license", "Ünder", ". "]
    docs = [(i, " ".join(rng.choices(pieces, k=rng.randint(0, 30)))) for i in range(300)]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string").unionByName(odd_docs.select("doc_id", "text"))
    found = scan_licenses(rows, PHRASES).collect()
    assert Counter(
        (r.doc_id, r.n_words, tuple(sorted((s.template, s.first_word) for s in r.spans or []))) for r in found
    ) == Counter((r.doc_id, len(words_of(r.text)), tuple(phrase_places(r.text))) for r in rows.collect())


def test_notices_are_found_with_added_missing_and_changed_words(spark):
    notice = next(t for t in NOTICES if t.name == "bsd notice")
    words = notice.text.split()
    changed = [*words[:5], "any", *words[5:12], *words[13:]]
    half = words[: len(words) // 2]
    docs = [(1, "x " * 500 + notice.text), (2, " ".join(["intro", *changed, "end"])), (3, " ".join(half)), (4, " ".join(reversed(words)))]
    found = {r.doc_id: r.spans for r in scan_licenses(spark.createDataFrame(docs, "doc_id int, text string")).collect()}
    assert [(s.label, s.first_word, s.similarity) for s in found[1]] == [("bsd", 500, 1.0)]
    assert [s.label for s in found[2]] == ["bsd"] and 0.8 <= found[2][0].similarity < 1
    assert found[3] is None and found[4] is None


def test_common_words_keep_their_order():
    assert common_words(np.array([1, 2, 3, 4]), np.array([1, 9, 3, 2, 4])) == 3


def test_short_templates_are_refused_and_no_rows_give_none(spark, no_docs):
    with pytest.raises(ValueError):
        scan_licenses(no_docs, [Template("short", "x", "two words")])
    assert scan_licenses(no_docs).count() == 0


# --- ranked search ------------------------------------------------------------


def best_documents(docs, items, k):
    counts = [(i, Counter(words_of(t))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    ranked = []
    for item, text in items:
        scores = []
        for doc, own in counts:
            length = 50 + (50 * own.total() * n_docs) // n_words
            score = 0
            for word in set(words_of(text)) & set(own):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[word] + 1)))
                score += weight * ((10**9 * own[word]) // (1000 * own[word] + 20 * length))
            if score:
                scores.append((-score, doc))
        ranked += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranked)


@pytest.mark.parametrize("query_bytes", [1 << 20, 200])
def test_ranks_equal_a_full_scoring(spark, query_bytes):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x1"]
    shares = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, shares, k=rng.choice([0, 1, 5, 40, 400])))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [(2000, None), (2001, "")]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(12)] + [(50, None), (51, ""), (52, "unknown")]
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
        spark.createDataFrame(items, "item_id bigint, text string"), k=20, query_bytes=query_bytes,
    )
    assert sorted(tuple(r) for r in found.collect()) == best_documents(docs, items, 20)


def test_search_over_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "the fox"), (1, "the fox"), (None, "WORD")], "item_id int, text string")
    found = {(r.item_id, r["rank"]): r.doc_id for r in rank_documents(odd_docs, items).collect()}
    assert found == {(1, 1): 1, (1, 2): 5, (None, 1): 6}
    assert rank_documents(no_docs, items).count() == 0
    assert rank_documents(odd_docs, items.where("false")).count() == 0


# --- phrases --------------------------------------------------------------------


def best_phrases(rows, least, most):
    counts, totals, best = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, own in counts.items():
        candidates = {p: n for p, n in own.items() if n >= least and len(p) > 1}
        longer = Counter()
        for phrase, n in candidates.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i : i + size]] = max(longer[phrase[i : i + size]], n)
        scored = []
        for p, n in candidates.items():
            if longer[p] and 100 * longer[p] >= 80 * n:
                continue
            score, k = min((2_000_000 * n // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, n, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            best.append((lang, rank, phrase.decode(), -n, left, right, totals[lang], -score))
    return sorted(best)


@pytest.mark.parametrize("part_paths, range_paths", [(250_000, 1_000_000), (700, 5_000)])
def test_phrases_equal_a_plain_count(spark, part_paths, range_paths):
    """Small parts and ranges spread frequent first words over many tasks."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "new", "york", "Été", "ÉTÉ", "a\x01b", "日本", *(f"w{i}" for i in range(40))]
    shares = [1 / (i + 1) for i in range(len(vocabulary))]
    separators = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n"]
    rows = [
        (rng.choice(["en", "de", None, "und"]), "".join(w + rng.choice(separators) for w in rng.choices(vocabulary, shares, k=300)))
        for _ in range(120)
    ]
    rows += [("en", "New York City hall. " * 40), ("en", None), ("en", ""), ("fr", " \t"), (None, "one")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    found = mine_phrases(docs, 50, 10, part_paths=part_paths, range_paths=range_paths)
    assert sorted(tuple(r) for r in found.collect()) == best_phrases(rows, 10, 50)


def test_no_texts_hold_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert mine_phrases(spark.createDataFrame([("en", None), ("en", "")], "lang string, text string")).count() == 0
