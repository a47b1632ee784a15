"""Near-duplicate operators against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from helioframe.llm.embedding_duplicates import near_duplicate_vectors
from helioframe.llm.repeated_text import remove_repeated_passages
from helioframe.llm.simhash import close_fingerprints, keep_first_of_each_group, near_duplicate_groups


def _components(ids: list, linked) -> dict:
    part = {i: i for i in ids}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if linked(a, b):
                x, y = sorted((root(a), root(b)))
                part[y] = x
    return {i: root(i) for i in ids}


def _plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _edited_texts() -> dict[int, str | None]:
    """Made-up texts: random ones, and crowds of copies with a few words changed."""
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "one", 3: "one two three"}
    for base in range(6):
        words = rng.choices(vocabulary, k=150)
        for _ in range(40):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(150)] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy)
    return texts


def test_simhash_groups_equal_brute_force(spark):
    texts = _edited_texts()
    prints = {i: _plain_fingerprint(t) for i, t in texts.items()}
    expected = _components(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_long_index_lists_are_compared_in_blocks(spark):
    rng = np.random.default_rng(3)
    base = int(rng.integers(0, 1 << 63))
    values = sorted({base ^ sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in range(400)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    links = [(r.src % 2**64, r.dst % 2**64) for r in close_fingerprints(frame, 4, block_rows=50).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    linked = {frozenset(p) for p in links}
    assert _components(values, lambda a, b: frozenset((a, b)) in linked) == _components(values, lambda a, b: (a ^ b).bit_count() <= 4)


def test_simhash_of_odd_rows(odd_docs, no_docs):
    groups = near_duplicate_groups(odd_docs)
    rows = groups.collect()
    assert len(rows) == odd_docs.count()
    # NULL, empty and blank texts share the fingerprint 0.
    assert {r.component_id for r in rows if r.fingerprint == 0} == {2}
    kept = keep_first_of_each_group(odd_docs, groups)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "5", "5", "6", "None"]
    assert near_duplicate_groups(no_docs).count() == 0


def _vectors() -> list[tuple]:
    """Made-up vectors: crowds around random centres, copies, scaled copies and unusable ones."""
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(60, 32)):
        for _ in range(int(rng.integers(1, 30))):
            rows.append((centre + rng.normal(size=32) * 0.12 * rng.random()).astype(np.float32).tolist())
    rows += [rows[0]] * 5 + [[2 * x for x in rows[0]]]
    labelled = [(i, v, i % 2) for i, v in enumerate(rows)]
    n = len(labelled)
    bad = [None, [0.0] * 32, [None, *rows[0][1:]], [float("nan"), *rows[0][1:]], [float("inf"), *rows[0][1:]], []]
    return labelled + [(n + i, v, 0) for i, v in enumerate(bad)] + [(n + 10, rows[0], None), (None, rows[0], 0)]


def test_vector_links_reach_the_required_recall(spark):
    rows = _vectors()
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    for block_rows in (2_048, 40):
        got = {r.vec_id: r for r in near_duplicate_vectors(frame, block_rows=block_rows).collect()}
        assert len(got) == len(rows)
        usable = [(i, np.array(v, float), l) for i, v, l in rows[:-8]]
        unit = np.array([v / np.linalg.norm(v) for _, v, _ in usable])
        labels = np.array([l for *_, l in usable])
        linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
        np.fill_diagonal(linked, False)
        found = np.array([got[i].n_links for i, *_ in usable])
        assert (found <= linked.sum(axis=1)).all()
        assert found.sum() >= 0.95 * linked.sum()
        expected = _components([i for i, *_ in usable], lambda a, b: linked[a, b])
        same = sum(got[i].component_id == c for i, c in expected.items())
        assert same >= 0.98 * len(expected)
        assert all(r.n_links == 0 and r.kept for i, r in got.items() if i is None or i >= len(usable))


def test_links_inside_a_crowd_of_a_third_of_the_rows(spark):
    """Made-up vectors: random ones, and distinct near copies of one vector."""
    rng = np.random.default_rng(9)
    centre = rng.normal(size=64)
    crowd = centre + rng.normal(size=(2_000, 64)) * 0.1
    vectors = np.concatenate([crowd, rng.normal(size=(4_000, 64))]).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = int((unit @ unit.T >= 0.98).sum()) - len(unit)
    assert links > 1_000_000
    assert 0.99 * links <= sum(r.n_links for r in got.values()) <= links
    assert {got[i].component_id for i in range(2_000)} == {0}
    alone = near_duplicate_vectors(frame.where("vec_id < 50")).collect()
    assert {r.component_id for r in alone} == {0} and all(r.n_links > 0 for r in alone)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0


def _sentences(rng: random.Random, count: int) -> str:
    return " ".join(" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)).capitalize() + "." for _ in range(count))


def test_repeated_passages_are_cut_wherever_they_stand(spark):
    rng = random.Random(6)
    passage = _sentences(rng, 7)
    own = [_sentences(rng, 4) for _ in range(8)]
    licence = "Use it as you like."
    texts = {
        1: f"{own[0]}\n{passage}\n{own[1]} {licence}",
        2: f"{own[2]} and so {passage} then {own[3]}",
        3: f"{passage}",
        4: f"{own[4]}\n{licence}\n{own[5]}",
        5: f"{own[6]}\n{passage.upper()}",
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in remove_repeated_passages(frame).collect()}
    assert rows[1].text == texts[1] and rows[4].text == texts[4]
    assert rows[2].text == f"{own[2]} and so then {own[3]}" or passage[20:-20] not in rows[2].text
    assert rows[2].text.startswith(own[2]) and rows[2].text.endswith(own[3])
    assert rows[3].text == ""
    for i, r in rows.items():
        kept, at = "", 0
        for start, end in r.removed_spans:
            kept, at = kept + texts[i][at:start], end
        assert kept + texts[i][at:] == r.text


def test_repeated_passages_need_no_capitals_or_marks(spark):
    """Made-up words in Latin, Arabic and Devanagari letters, pasted into other words of the same letters."""
    rng = random.Random(10)
    for letters in ("abcdefghij", "ابتثجحخدذر", "कखगघचछजझटठ"):
        own = [" ".join("".join(rng.choices(letters, k=6)) for _ in range(60)) for _ in range(5)]
        texts = {1: f"{own[0]} {own[4]} {own[1]}", 2: f"{own[2]} {own[4]} {own[3]}"}
        frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
        rows = {r.doc_id: r.text for r in remove_repeated_passages(frame).collect()}
        assert rows[1] == texts[1]
        assert rows[2].startswith(own[2]) and rows[2].endswith(own[3])
        assert len(rows[2].split()) <= 120 + 30


def test_whole_repeated_lines_are_cut_from_a_least_length_on(spark):
    texts = {1: "One first text.\nAll rights reserved.\nIts end.", 2: "Another text.\nAll rights reserved.\nMore of it. All rights reserved."}
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = {r.doc_id: r.text for r in remove_repeated_passages(frame, line_words=3).collect()}
    assert rows == {1: texts[1], 2: "Another text.\nMore of it. All rights reserved."}
    assert {r.doc_id: r.text for r in remove_repeated_passages(frame, line_words=4).collect()} == texts


def test_repeated_lines_equal_a_plain_search(spark):
    """Documents of made-up lines, each too short for a passage of its own."""
    rng = random.Random(11)
    words = ["Éa", "b", "c.", "d", "日本"]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(40)]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(0, 4))) for i in range(150)}
    seen, expected = set(), {}
    for i, text in texts.items():
        kept = []
        for line in text.splitlines():
            key = line.lower().replace("日本", "日 本").split()
            if len(key) < 5 or tuple(key) not in seen:
                kept.append(line.split())
            if len(key) >= 5:
                seen.add(tuple(key))
        expected[i] = [line for line in kept if line]
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: r.text for r in remove_repeated_passages(frame, min_words=100).collect()}
    assert {i: [line.split() for line in t.splitlines() if line.split()] for i, t in found.items()} == expected


def test_repeated_passages_in_scripts_without_spaces(spark):
    rng = random.Random(12)
    own = ["".join(rng.choices("一二三四五六七八九十百千万円年月日時分秒", k=80)) for _ in range(5)]
    texts = {1: own[0] + own[4] + own[1], 2: own[2] + own[4] + own[3]}
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = {r.doc_id: r.text for r in remove_repeated_passages(frame).collect()}
    assert rows[1] == texts[1] and rows[2].startswith(own[2]) and rows[2].endswith(own[3])
    assert len(rows[2]) <= 160 + 40


def test_repeated_passages_in_odd_rows(odd_docs, no_docs):
    cut = remove_repeated_passages(odd_docs)
    assert cut.columns == [c for c in odd_docs.columns if c != "removed_spans"] + ["removed_spans"]
    before = sorted((str(r.doc_id), r.text or "") for r in odd_docs.collect())
    assert sorted((str(r.doc_id), r.text or "") for r in cut.collect()) == before
    assert remove_repeated_passages(no_docs).count() == 0
