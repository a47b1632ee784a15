"""The corpus pipeline: documents in, clean and tokenized documents out.

Each stage reads what the one before it wrote, so a restarted run loses one stage
at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from helioframe.llm.byte_bpe import encode_texts
from helioframe.llm.common import corpus_table, saved
from helioframe.llm.decontamination import drop_contaminated, find_test_items
from helioframe.llm.queries import tokenizer_file
from helioframe.llm.repeated_text import remove_repeated_passages
from helioframe.llm.simhash import keep_first_of_each_group, near_duplicate_groups
from helioframe.llm.toxicity import fit_severity, score_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by a model of the labelled documents."""
    model = fit_severity(docs, corpus_table(spark, sf_dir, "labels"))
    return score_severity(docs, model).where("not toxic").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return keep_first_of_each_group(docs, near_duplicate_groups(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return remove_repeated_passages(docs).select(*docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, find_test_items(docs, corpus_table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the token ids of their texts and whether these decode to the same text."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), decoded_too=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_test_items),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
