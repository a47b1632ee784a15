"""Decontamination, toxicity, language and URL operators."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from helioframe.llm.decontamination import drop_contaminated, find_test_items
from helioframe.llm.language import fit_languages, identify_languages
from helioframe.llm.queries import URL_RULES, document_languages, toxic_severity
from helioframe.llm.toxicity import SeverityModel, fit_cumulative_link, fit_severity, score_severity
from helioframe.llm.url_templates import APART, FIXED_COUNT, FIXED_SHARE, LEVELS, PRIOR_URLS, judge_urls


def _shingles(words, size=5):
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_test_items_equal_exact_containment(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    items = {i: " ".join(rng.choices(words, k=rng.randint(3, 60))) for i in range(40)}
    docs = {}
    for i in range(300):
        text = rng.choices(words, k=rng.randint(0, 400))
        if i % 3 == 0:
            item = items[rng.randrange(40)].split()
            for _ in range(rng.randint(0, 3)):
                item[rng.randrange(len(item))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = item
        docs[i] = " ".join(text)
    expected = {
        (d, i)
        for d, text in docs.items()
        for i, item in items.items()
        for size in [min(5, len(item.split()))]
        if len((own := _shingles(item.split(), size)) & _shingles(text.split(), size)) >= 0.8 * len(own) - 1e-9
    }
    found = find_test_items(
        spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"),
        spark.createDataFrame(list(items.items()), "item_id bigint, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert len(expected) > 40


def test_test_items_in_odd_rows(spark, odd_docs, no_docs):
    rows = [(1, "quick brown fox jumps over the lazy dog"), (1, "quick brown fox jumps over the lazy dog"), (2, None), (3, ""), (None, "x"), (4, "dog")]
    items = spark.createDataFrame(rows, "item_id bigint, text string")
    found = find_test_items(odd_docs, items)
    assert sorted((r.doc_id, r.item_id, r.n_shared) for r in found.collect()) == [(1, 1, 4), (1, 4, 1)]
    assert drop_contaminated(odd_docs, found).count() == odd_docs.count() - 1
    assert find_test_items(no_docs, items).count() == 0
    assert find_test_items(odd_docs, items.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    docs = [(1, "He said: to be or not to be"), (2, "to be not or to be"), (3, "今日は日本語の試験です。"), (4, "日本の語")]
    items = [(1, "To be, or not"), (2, "日本語の試験"), (3, "日本語")]
    found = find_test_items(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2), (3, 3)}


def test_scattered_words_do_not_make_a_long_text_toxic():
    """Made-up words; the model needs six uses of telling ones."""
    model = SeverityModel({f"bad{w}": 1.0 for w in "abcdefghijkl"}, np.array([5.5]))
    bad, clean = [f"bad{w}" for w in "abcdefghijkl"], ["good"] * 900
    scattered = " ".join(" ".join([*clean, word]) for word in bad * 20)
    assert model.reached(" ".join(bad))[0] > 0.5
    assert model.reached(scattered)[0] < 0.5
    for before in (0, 997, 1_995, 5_000):
        assert model.reached(" ".join(["good"] * before + bad + clean * 5))[0] > 0.5


def test_thresholds_share_weights_and_stay_in_order():
    rng = np.random.default_rng(8)
    held = rng.random((4_000, 3)) < 0.5
    latent = held @ np.array([2.0, 1.0, 0.0]) + rng.logistic(size=4_000)
    grades = (latent > 1).astype(int) + (latent > 3)
    rows, terms = np.nonzero(held)
    weights, thresholds = fit_cumulative_link(rows, terms, np.ones(len(rows)), grades, 3, ridge=0)
    assert np.allclose(weights, [2, 1, 0], atol=0.3)
    assert np.allclose(thresholds, [1, 3], atol=0.3)


def test_toxic_texts_of_unseen_documents_are_found(spark, data_root):
    # One toxic text in ten is labelled so without a telling word.
    base = str(data_root / "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    docs = spark.read.parquet(f"{base}/documents.parquet")
    seen = spark.createDataFrame([(i, t) for i, t in labels.items() if i % 2], "doc_id bigint, toxic int")
    scored = {r.doc_id: r for r in score_severity(docs, fit_severity(docs, seen)).collect()}
    unseen = [(labels[i], scored[i].toxic) for i in labels if i % 2 == 0]
    caught = [got for is_toxic, got in unseen if is_toxic]
    assert sum(caught) >= 0.85 * len(caught)
    assert sum(got for is_toxic, got in unseen if not is_toxic) <= 0.01 * len(unseen)
    assert toxic_severity(spark, base).columns[:3] == ["doc_id", "severity", "toxic"]


def test_severity_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, None), (5, 0), (None, 1)], "doc_id bigint, toxic int")
    scored = score_severity(odd_docs, fit_severity(odd_docs, labels))
    assert scored.count() == odd_docs.count()
    assert score_severity(no_docs, fit_severity(no_docs, labels)).count() == 0
    none = fit_severity(odd_docs, labels.limit(0))
    assert not any(r.toxic for r in score_severity(odd_docs, none).collect())


def test_languages_of_held_out_documents(spark, data_root):
    base = str(data_root / "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = document_languages(spark, base).where("held_out").collect()
    right = sum(r.lang_pred == truth[r.doc_id] for r in rows)
    assert len(rows) > 100 and right >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(spark, odd_docs, no_docs):
    texts = spark.createDataFrame([("the cat", "en"), ("die Katze", "de"), ("le chat", "fr"), (None, "es"), ("12", "es"), ("x", None)], "text string, lang string")
    model = fit_languages(texts)
    found = {str(r.doc_id): r.lang_pred for r in identify_languages(odd_docs, model).collect()}
    assert found["2"] == found["3"] == found["4"] == "und" and found["1"] in {"en", "de", "fr"}
    assert identify_languages(no_docs, model).count() == 0
    assert fit_languages(texts.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(odd_docs, None).collect()} == {"und"}


def test_longest_rule_wins(spark):
    urls = [
        "http://A.Example.org/es/1", "https://example.org/en/17?x=/es/", "https://example.org/en/2", "http://x.com/fr/1#a",
        "x.com/de/1", None, "http://notorg/", "http://org", "http://b.com/de/://c.org/", "",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, URL_RULES).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("example.org", "/en/17", "example.org/en/1", "block"),
        2: ("example.org", "/en/2", "org/", "allow"),
        3: ("x.com", "/fr/1", "com/fr/", "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("notorg", "/", None, "allow"),
        7: ("org", "", None, "allow"),
        8: ("b.com", "/de/://c.org/", "com/de/", "block"),
        9: ("", "", None, "allow"),
    }
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_templates_extend_the_rules_verdicts(spark):
    """Item pages under /shop are blocked by rule for most numbers; the template blocks the others."""
    rules = {f"a.net/shop/{d}": "block" for d in range(1, 9)} | {"a.net/news/1": "allow"}
    urls = [f"http://a.net/shop/{i}" for i in range(100, 1000, 9)] + [f"http://a.net/news/{i}" for i in range(100, 300, 5)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = judge_urls(pages, rules).collect()
    assert {r.template for r in rows} == {"/shop/*", "/news/*"}
    assert {(r.template, r.verdict) for r in rows if r.rule is None} == {("/shop/*", "block"), ("/news/*", "allow")}


def test_pages_without_labels_of_their_own_are_allowed(spark):
    for n_allowed in (0, 20):
        urls = [f"http://a.com/de/{i}" for i in range(200)] + [f"http://a.com/en/{i}" for i in range(1_000)]
        urls += [f"http://a.com/fr/{i}" for i in range(n_allowed)]
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
        rows = judge_urls(pages, URL_RULES).collect()
        assert len(rows) == len(urls)
        assert {(r.path[:4], r.verdict) for r in rows if r.path[:4] != "/fr/"} == {("/de/", "block"), ("/en/", "allow")}


def _plain_templates(labels: dict[tuple, list]) -> dict[tuple, tuple]:
    """Template and purity per path of one host, for paths with the labels of their URLs (True: blocked)."""
    paths = {p: p[:LEVELS] + (("**",) if len(p) > LEVELS else ()) for p in labels}
    templates = dict.fromkeys(labels, ())
    for depth in range(max(map(len, paths.values()))):
        counts = defaultdict(Counter)
        for p, cut in paths.items():
            if len(cut) > depth:
                counts[templates[p]][cut[depth]] += len(labels[p])
        for p, cut in paths.items():
            if len(cut) > depth:
                n, total = counts[templates[p]][cut[depth]], counts[templates[p]].total()
                templates[p] += (cut[depth] if n >= FIXED_COUNT and n >= FIXED_SHARE * total else "*",)
    own = defaultdict(list)
    for p, found in labels.items():
        own[templates[p]] += [x for x in found if x is not None]
    branch = {t: t for t, found in own.items() if found}
    for depth in reversed(range(max(map(len, branch)))):
        families = defaultdict(lambda: defaultdict(list))
        for t, b in branch.items():
            families[b[:depth] + ("merged",) + b[depth + 1 :] if len(b) > depth else b][b] += own[t]
        moved = {}
        for family, members in families.items():
            for b, mine in members.items():
                others = [x for other, found in members.items() if other != b for x in found]
                moved[b] = b
                if others:
                    mean = sum(mine + others) / len(mine + others)
                    error = (mean * (1 - mean) * (1 / len(mine) + 1 / len(others))) ** 0.5
                    if abs(sum(mine) / len(mine) - sum(others) / len(others)) <= APART * error:
                        moved[b] = family
        branch = {t: moved[b] for t, b in branch.items()}
    every = [x for found in own.values() for x in found]
    prior = (sum(every) + 1) / (len(every) + 2)
    pooled = defaultdict(list)
    for t, b in branch.items():
        pooled[b] += own[t]
    purity = {t: (sum(pooled[b]) + PRIOR_URLS * prior) / (len(pooled[b]) + PRIOR_URLS) for t, b in branch.items()}
    return {p: ("/" + "/".join(t), purity.get(t)) for p, t in templates.items()}


def test_templates_equal_a_plain_tree(spark):
    """Made-up paths, some deeper than the tree, on two hosts that share segments."""
    rng = random.Random(11)
    rules = {"a.net/x/": "block", "a.net/y/p": "allow", "a.net/z/p/q": "block", "b.net/x/q": "allow", "b.net/y": "block"}
    urls = []
    for _ in range(1_500):
        parts = [rng.choice("xyz"), rng.choice("pqr"), *(str(rng.randrange(400)) for _ in range(rng.randrange(2))), *rng.choices("pq", k=rng.choice([0, 1, 2, 9]))]
        urls.append((rng.choice(["a.net", "b.net"]), tuple(parts[: rng.randint(0, 12)])))
    pages = spark.createDataFrame([(i, f"http://{h}/{'/'.join(p)}") for i, (h, p) in enumerate(urls)], "page_id int, url string")
    rows = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(rows) == len(urls)
    for host in ("a.net", "b.net"):
        labels = defaultdict(list)
        for i, (h, p) in enumerate(urls):
            if h == host:
                labels[p].append(None if rows[i].rule is None else rules[rows[i].rule] == "block")
        expected = _plain_templates(labels)
        for i, (h, p) in enumerate(urls):
            if h == host:
                template, purity = expected[p]
                assert rows[i].template == template
                assert (rows[i].purity is None) == (purity is None)
                assert purity is None or abs(rows[i].purity - purity) < 1e-9
