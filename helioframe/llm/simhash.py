"""Near-duplicates by SimHash: fingerprints within a few differing bits are linked.

Fingerprints are cut into so few segments that two close ones must agree in one
segment up to a single bit.  Each fingerprint is indexed once per segment and
bit, with that bit deleted; equal index keys give the candidates, and the full
distance is then checked.  Copies share one fingerprint and are indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.llm.common import broadcast_if_small, saved
from helioframe.llm.grouping import linked_runs, spanning_links
from helioframe.operators.graph import connected_components

HASH_SEED = 42
# Fingerprints of one index key that are compared in one go; longer lists are
# cut into blocks of this size and every pair of blocks is compared.
BLOCK_ROWS = 50_000
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 majority votes over the XXH64 values of a text's word shingles; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    shingles = max(1, len(words) - shingle_words + 1)
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, shingles, _HASHES_AT_ONCE):
        to = min(shingles, at + _HASHES_AT_ONCE)
        spans = zip(starts[at:to].tolist(), ends[at + last : to + last].tolist(), strict=True)
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", to - at)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > shingles, bitorder="little").view("<i8")[0])


def text_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row; a NULL text counts as one without words."""
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            values = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.record_batch([batch.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return rows.mapInArrow(run, f"doc_id {id_type}, fingerprint bigint")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments: with d differing bits, one of d // 2 + 1 has at most one."""
    count = max(2, max_bits // 2 + 1)
    borders = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(borders, borders[1:])]


def deletion_variants(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """64 rows per fingerprint: its segment with one bit deleted (``bucket``) and the fingerprint."""
    segments = _segments(max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch.column("fingerprint")
            values = signed.to_numpy().view(np.uint64)
            for first, width in segments:
                part = (values >> np.uint64(first)) & np.uint64((1 << width) - 1)
                for bit in range(width):
                    bucket = np.uint64((first + bit) << 32) | (part & ~np.uint64(1 << bit))
                    yield pa.record_batch([pa.array(bucket.view(np.int64)), signed], ["bucket", "fingerprint"])

    return fingerprints.mapInArrow(run, "bucket bigint, fingerprint bigint")


def _oversized_buckets(fingerprints: DataFrame, max_bits: int, block_rows: int) -> DataFrame:
    """``bucket`` and number of ``blocks`` of the index keys with more than ``block_rows`` entries.

    Counted on whole segments: a key with a deleted bit joins two segment values,
    so it can only be oversized if one of them holds over half a block.
    """
    parts = [
        F.struct(
            F.lit(first).alias("first"),
            F.lit(width).alias("width"),
            F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1)).alias("value"),
        )
        for first, width in _segments(max_bits)
    ]
    return (
        fingerprints.select(F.explode(F.array(*parts)).alias("s"))
        .groupBy("s")
        .count()
        .where(F.col("count") > block_rows // 2)
        .select("count", "s.*", F.explode(F.sequence(F.lit(0), F.col("s.width") - 1)).alias("bit"))
        .select(
            F.expr("shiftleft(cast(first + bit as bigint), 32) | (value & ~shiftleft(1L, bit))").alias("bucket"),
            "count",
        )
        .groupBy("bucket")
        .agg(F.ceil((F.sum("count") + block_rows // 2) / block_rows).cast("int").alias("blocks"))
    )


def close_fingerprints(fingerprints: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (``src``, ``dst``) that connect exactly the distinct fingerprints within ``max_bits``.

    Every link is a pair within the distance, and any such pair is connected by
    the links; a crowd of close fingerprints yields a tree of links, not all pairs.
    """
    variants = deletion_variants(fingerprints, max_bits)
    oversized = saved(_oversized_buckets(fingerprints, max_bits, block_rows), "simhash-oversized")
    if not oversized.isEmpty():
        own = F.expr("cast(pmod(xxhash64(fingerprint), blocks) as int)")
        variants = (
            variants.join(broadcast_if_small(oversized), "bucket", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(
                F.when(F.col("blocks") == 1, F.col("bucket"))
                .otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
                .alias("bucket"),
                "fingerprint",
            )
        )

    def near(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return spanning_links(len(values), lambda i, rest: np.bitwise_count(values[rest] ^ values[i]) <= max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = linked_runs(
            batches,
            near_offset=lambda a, b: np.bitwise_count(a ^ b) <= max_bits,
            near_run=near,
        )
        for a, b in found:
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

    return variants.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "src bigint, dst bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, one row per input row.

    ``component_id`` is the least id among all documents reachable over links.
    NULL and empty texts have the fingerprint 0 and link like any other.  A NULL
    id is never the component's id unless all ids of the component are NULL.
    Equal rows give equal rows; an empty table gives an empty result.
    """
    prints = saved(text_fingerprints(docs, shingle_words, id_col, text_col), "simhash-fingerprints")
    firsts = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = close_fingerprints(firsts.select("fingerprint"), max_bits)
    members = connected_components(links).select(F.col("node_id").alias("fingerprint"), F.col("component_id").alias("part"))
    joined = members.join(firsts, "fingerprint")
    least = joined.groupBy("part").agg(F.min("first_id").alias("component_id"))
    moved = joined.join(least, "part").select("fingerprint", "component_id")
    groups = firsts.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    # Stored, so that a fingerprint shared by very many documents can be split in the last join.
    groups = saved(groups, "simhash-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is their group's component id, or NULL (never compared by id)."""
    later = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("__later_id")).distinct()
    return docs.join(later, F.col(f"`{id_col}`") == F.col("__later_id"), "left_anti")
