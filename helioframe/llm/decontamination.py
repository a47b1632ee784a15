"""Test items inside training documents, found by MinHash containment search.

Items are sorted into size classes by their number of word shingles.  An item's
signature is the set of its least shingle hashes.  With containment ``c`` an
item of ``n`` shingles lacks at most ``(1 - c) n`` of them in a document, so one
more hash than that guarantees a hit: the largest item of a class sets the
signature size of the class.  Documents are never sketched, so their length does
not blur the search.  Documents hit are then checked by exact shingle containment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.llm.common import broadcast_if_small, packed, saved

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


# A character that counts as a word of its own: Thai and Lao, Burmese, Khmer, kana, Chinese.
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF])"


def _words(text: Column) -> Column:
    """Lower-case words: runs of letters, marks and digits."""
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, _UNSPACED, " $1 ")).otherwise(text)
    return F.filter(F.split(F.lower(spaced), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _of_sizes(shingles: Callable[[str, int], Column], words: str, sizes: list[int]) -> Column:
    """The shingles of all ``sizes`` in one array."""
    found = [shingles(words, size) for size in sizes]
    return found[0] if len(found) == 1 else F.concat(*found)


def _of_item(shingles: Callable[[str, int], Column], words: str, size: int) -> Column:
    """An item's shingles of ``size`` words, or all its words as the only one if they are fewer."""
    whole = shingles(words, size)
    for fewer in range(1, size):
        whole = F.when(F.size(words) == fewer, shingles(words, fewer)).otherwise(whole)
    return whole


def _shingle_hashes(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words of the array column ``words``."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(size))
    return F.expr(
        f"transform(if(size({words}) < {size}, array(), sequence(0, size({words}) - {size})), i -> xxhash64({parts}))"
    )


def _shingle_texts(words: str, size: int) -> Column:
    return F.expr(
        f"array_distinct(transform(if(size({words}) < {size}, array(), sequence(0, size({words}) - {size})), "
        f"i -> array_join(slice({words}, i + 1, {size}), ' ')))"
    )


def item_signatures(items: DataFrame, shingle_words: int, containment: float) -> DataFrame:
    """``hash`` and ``item_id``: the least shingle hashes of every item, as many as its size class needs.

    Size classes double in width: 1, 2-3, 4-7, ... shingles.
    """
    sized = items.select("item_id", F.array_distinct(_of_item(_shingle_hashes, "words", shingle_words)).alias("hashes")).where(
        "size(hashes) > 0"
    )
    largest = "(shiftleft(2, cast(floor(log2(size(hashes))) as int)) - 1)"
    needed = f"cast(floor({1 - containment:.6f} * {largest} + 1e-6) as int) + 1"
    return sized.select("item_id", F.explode(F.expr(f"slice(array_sort(hashes), 1, {needed})")).alias("hash"))


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shared``, ``n_shingles`` and ``containment`` of every item found.

    An item (``item_id``, ``text``) is found in a document that holds at least the
    share ``containment`` of its distinct word shingles.  An item with fewer words than
    a shingle is found where all its words follow each other.  Items without words, NULL
    texts and NULL ids find nothing.  Items that share an id
    and a text count once; rows equal in id and text give one result.
    """
    items = (
        items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
        .select(F.struct("item_id", F.xxhash64("text").alias("text_key")).alias("item_id"), _words(F.col("text")).alias("words"))
    )
    # Documents are searched in shingles of the usual size and of the sizes of short items.
    short = items.select(F.size("words").alias("n")).where(F.col("n").between(1, shingle_words - 1)).distinct()
    sizes = [shingle_words, *sorted(r["n"] for r in short.collect())]
    rows = packed(docs, id_col, text_col).where("doc_id is not null and text is not null").drop("row")
    signatures = broadcast_if_small(saved(item_signatures(items, shingle_words, containment), "item-signatures"))
    hashed = rows.select("doc_id", "text_key", _words(F.col("text")).alias("words")).select(
        "doc_id", "text_key", F.explode(_of_sizes(_shingle_hashes, "words", sizes)).alias("hash")
    )
    hits = saved(hashed.join(signatures, "hash").select("doc_id", "text_key", "item_id").distinct(), "item-candidates")
    hit_rows = broadcast_if_small(saved(hits.select("doc_id", "text_key").distinct(), "item-candidate-documents"))
    shared = (
        rows.join(hit_rows, ["doc_id", "text_key"], "left_semi")
        .distinct()
        .select("doc_id", "text_key", _words(F.col("text")).alias("words"))
        .select("doc_id", "text_key", F.explode(_of_sizes(_shingle_texts, "words", sizes)).alias("shingle"))
    )
    item_shingles = items.select("item_id", _of_item(_shingle_texts, "words", shingle_words).alias("shingles"))
    postings = item_shingles.select("item_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    postings = broadcast_if_small(saved(postings, "item-shingles"))
    return (
        shared.join(postings, "shingle")
        .groupBy("doc_id", "text_key", "item_id", "n_shingles")
        .agg(F.count(F.lit(1)).alias("n_shared"))
        .where(F.col("n_shared") >= F.lit(containment) * F.col("n_shingles") - 1e-9)
        .join(hits, ["doc_id", "text_key", "item_id"], "left_semi")
        .groupBy("doc_id", F.col("item_id.item_id").alias("item_id"))
        .agg(F.max(F.struct(F.col("n_shared") / F.col("n_shingles"), "n_shared", "n_shingles")).alias("best"))
        .select("doc_id", "item_id", "best.n_shared", "best.n_shingles", F.col("best.col1").alias("containment"))
    )


def drop_contaminated(docs: DataFrame, found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` in which no test item was found."""
    bad = found.select(F.col("doc_id").alias("__found_in")).distinct()
    return docs.join(bad, F.col(f"`{id_col}`") == F.col("__found_in"), "left_anti")
