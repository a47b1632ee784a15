"""The corpus pipeline from end to end over small tables; all texts and labels are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from helioframe.llm.byte_bpe import decode_ids
from helioframe.llm.queries import tokenizer_file

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Columns with the names of what the stages compute.
CLASHING = ", token_ids string, toxic string, component_id int, removed_spans string, decodes_back int"


def _words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(count))


def _write(spark, folder, documents, columns, labels=(), benchmark=()):
    spark.createDataFrame(documents, columns).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.mark.parametrize("clashing", [False, True])
def test_every_stage_takes_effect(spark, scratch_dir, tokenizer_dir, clashing):
    rng = random.Random(4)
    clean = {i: _words(rng, 120) for i in range(1, 61)}
    toxic = {i: f"{_words(rng, 40)} vilething grossword {_words(rng, 40)} vilething grossword" for i in range(100, 160)}
    item, passage = _words(rng, 30), _words(rng, 70)
    texts = clean | toxic | {
        200: clean[7],
        201: f"{_words(rng, 60)} {item} {_words(rng, 60)}",
        202: f"{_words(rng, 60)}\n{passage}\n{_words(rng, 60)}",
        203: f"{_words(rng, 60)}\n{passage}\n{_words(rng, 60)}",
        300: None, 301: "", 302: None,
    }
    rows = [(i, t, None, "s", None, *(["x", "y", 1, "z", 2] if clashing else [])) for i, t in texts.items()]
    labels = [(i, 1, int(i >= 100)) for i in texts if i < 160 and i % 3] + [(None, None, None), (1, 1, None)]
    _write(spark, scratch_dir, rows + rows[:2], DOCUMENTS + CLASHING * clashing, labels, [(1, item), (2, None), (3, "")])

    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "toxicity", "near duplicates", "repeated passages", "decontamination", "tokenization",
    ]
    result = corpus_pipeline.run(spark, scratch_dir)
    assert set(result.columns) == {c.split()[0] for c in (DOCUMENTS + CLASHING * clashing).split(", ")} | {"token_ids", "decodes_back"}
    found = {r.doc_id: r for r in decode_ids(result, tokenizer_file("byte_bpe_50k.tiktoken")).collect()}
    assert set(found) == {*clean, 202, 203, 300}, "toxic texts, copies and the test item are gone, clean texts are not"
    assert all(r.decodes_back and r.decoded.decode() == (r.text or "") for r in found.values())
    assert {i: found[i].text for i in clean} == clean
    assert found[202].text == texts[202] and passage[20:-20] not in found[203].text and len(found[203].text) > 700


def test_no_documents_give_none(spark, scratch_dir, tokenizer_dir):
    _write(spark, scratch_dir, [], DOCUMENTS)
    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.count() == 0 and result.columns[:2] == ["doc_id", "text"]
