"""Named jobs over a folder of corpus tables: ``fn(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.byte_bpe import round_trip_digests
from helioframe.llm.common import corpus_table
from helioframe.llm.decontamination import find_test_items
from helioframe.llm.embedding_duplicates import near_duplicate_vectors
from helioframe.llm.language import fit_languages, identify_languages
from helioframe.llm.license_scan import scan_licenses
from helioframe.llm.license_texts import NOTICES, PHRASES
from helioframe.llm.phrases import mine_phrases
from helioframe.llm.ranked_search import rank_documents
from helioframe.llm.repeated_text import remove_repeated_passages
from helioframe.llm.simhash import near_duplicate_groups
from helioframe.llm.token_counts import count_tokens
from helioframe.llm.token_files import read_token_files, write_token_files
from helioframe.llm.toxicity import fit_severity, score_severity
from helioframe.llm.url_templates import judge_urls
from helioframe.session import new_run_dir

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
CONTEXT_TOKENS = 512


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page's url."""
    return judge_urls(corpus_table(spark, base_dir, "pages"), URL_RULES)


def texts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds, and what was removed."""
    return remove_repeated_passages(corpus_table(spark, base_dir, "documents")).select("doc_id", "text", "removed_spans")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to a token store and describe what a reader finds there."""
    path = new_run_dir(spark, "token-files")
    write_token_files(corpus_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups among the embeddings of each label."""
    return near_duplicate_vectors(corpus_table(spark, base_dir, "embeddings"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return round_trip_digests(corpus_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(corpus_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold test items, with the items found in them."""
    return find_test_items(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


def toxic_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_severity(docs, corpus_table(spark, base_dir, "labels"))
    return score_severity(docs, model).drop("text")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    texts = docs.select("doc_id", "text", held_out.alias("held_out"))
    return identify_languages(texts, model).drop("text")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named or quoted in every document, and where the naming phrases stand."""
    scanned = scan_licenses(corpus_table(spark, base_dir, "documents"), [*PHRASES, *NOTICES])
    names = [t.name for t in PHRASES]
    base = F.filter("spans", lambda s: s["template"].isin(names))
    starts = F.transform(base, lambda s: s["first_word"].cast("long"))
    labels = lambda spans: F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ","), F.lit(""))
    return scanned.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(F.size(base), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["similarity"])), F.lit(0.0)).alias("score"),
        "spans",
    )


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return rank_documents(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


def frequent_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of every language whose words keep together best."""
    return mine_phrases(corpus_table(spark, base_dir, "documents"))
