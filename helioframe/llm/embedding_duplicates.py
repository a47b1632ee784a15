"""Near-duplicate vectors, found through a pivot-permutation index.

A vector is described by its nearest reference points (pivots) in order.  Close
vectors see the same pivots first.  Inverted lists hold the vectors of each pivot;
vectors that meet in a list and share enough pivots are candidates, and the cosine
of each candidate pair is computed in double precision.  A pair is counted in the
list of its first shared pivot only.  Identical vectors are indexed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.llm.common import broadcast_if_small, saved, with_fields
from helioframe.llm.grouping import spanning_links
from helioframe.operators.graph import connected_components

SIMILARITY = 0.98
# Pivots that describe a vector, and how many two candidates must share.
NEAREST_PIVOTS = 8
SHARED_PIVOTS = 2
# The number of pivots follows the square root of the number of vectors within these bounds.
LEAST_PIVOTS, MOST_PIVOTS = 32, 4_096
# Vectors drawn for each pivot, since those close to a chosen pivot are passed over.
DRAWN_PER_PIVOT = 2
# Vectors of a list that are compared in one task; longer lists are cut into blocks.
BLOCK_ROWS = 2_048


def _unit_rows(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of length 1 in double precision, cut or padded to ``width`` if given."""
    rows = [v.values.to_numpy(zero_copy_only=False).astype(float) for v in vectors]
    if width is not None:
        rows = [np.pad(r[:width], (0, max(0, width - len(r)))) for r in rows]
    matrix = np.array(rows)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def choose_pivots(distinct: DataFrame, count: int, similarity: float) -> np.ndarray:
    """``count`` vectors at most, as the index's reference points of length 1.

    They are drawn by hash, and one within twice the angle of a link from a chosen one is
    passed over.  So a vector and all those linked with it hold one pivot at most, and a
    crowd of near copies sees the same pivots however many of the rows it holds.
    """
    drawn = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(DRAWN_PER_PIVOT * count).toArrow()
    vectors = drawn.column("vector").combine_chunks()
    rows = _unit_rows(vectors, max(len(v) for v in vectors))
    chosen, held = np.empty((count, rows.shape[1])), 0
    for row in rows:
        if held < count and (chosen[:held] @ row <= 2 * similarity**2 - 1).all():
            chosen[held] = row
            held += 1
    return chosen[:held]


def describe(distinct: DataFrame, pivots: np.ndarray, nearest: int = NEAREST_PIVOTS) -> DataFrame:
    """``distinct`` with ``pivots``: the numbers of the nearest reference points, nearest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            near = _unit_rows(batch.column("vector"), pivots.shape[1]) @ pivots.T
            order = np.argsort(-near, axis=1, kind="stable")[:, :nearest].astype(np.int32)
            yield pa.record_batch([*batch.columns, pa.array(list(order))], [*batch.schema.names, "pivots"])

    return distinct.mapInArrow(run, with_fields(distinct.schema, pivots="array<int>"))


def _links_of_list(table: pa.Table, similarity: float, shared_pivots: int) -> pa.Table:
    """Links counted in one block pair of an inverted list.

    Rows with a ``dst`` link two vectors and together span every linked set; rows
    without one say how many other vectors ``src`` is linked with.
    """
    pivot = table.column("pivot")[0].as_py()
    described = np.array(table.column("pivots").to_pylist())
    held = np.zeros((len(described), int(described.max()) + 1), np.float32)
    held[np.arange(len(described))[:, None], described] = 1
    earlier, later = held[:, :pivot], held[:, pivot:]
    linked = (earlier @ earlier.T == 0) & (later @ later.T >= shared_pivots)
    rows = _unit_rows(table.column("vector").combine_chunks())
    linked &= rows @ rows.T >= similarity
    own = table.column("own").to_numpy()
    if table.column("low")[0] != table.column("high")[0]:
        linked &= own[:, None] != own[None, :]
    np.fill_diagonal(linked, False)
    ids = table.column("first_id").to_numpy()
    counts = linked @ table.column("copies").to_numpy()
    some = counts > 0
    a, b = spanning_links(len(ids), lambda i, rest: linked[i, rest]) if some.any() else (np.empty(0, int),) * 2
    return pa.table(
        {
            "src": np.concatenate([ids[some], ids[a]]),
            "dst": pa.array([None] * int(some.sum()) + ids[b].tolist(), pa.int64()),
            "links": np.concatenate([counts[some], np.zeros(len(a), np.int64)]),
        }
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    similarity: float = SIMILARITY,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    shared_pivots: int = SHARED_PIVOTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept``, one row per input row.

    Vectors are compared if their labels are equal and not NULL and their lengths
    are equal.  ``n_links`` counts the other vectors with a cosine of at least
    ``similarity`` that the index finds; ``component_id`` is the least id reachable
    over links.  Vectors that are NULL, empty, zero or hold NULL or non-finite values,
    and rows with a NULL id, link with nothing.  Repeated rows count as copies.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").alias("vector"), F.col(f"`{label_col}`").alias("label")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    distinct = saved(
        rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    total = distinct.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    pivots = choose_pivots(distinct, min(MOST_PIVOTS, max(LEAST_PIVOTS, math.isqrt(total))), similarity)
    # Vectors that all lie close together may have a single pivot.
    shared_pivots = min(shared_pivots, len(pivots))
    described = saved(describe(distinct, pivots), "described-vectors")
    postings = described.withColumn("length", F.size("vector")).withColumn("pivot", F.explode("pivots"))
    lists = ["label", "length", "pivot"]
    long_lists = saved(
        postings.groupBy(*lists).count().where(F.col("count") > block_rows)
        .select(*lists, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")),
        "long-pivot-lists",
    )
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (
        postings.join(broadcast_if_small(long_lists), lists, "left")
        .withColumn("own", F.pmod(F.xxhash64("first_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("blocks", "other")
    )
    links = saved(
        placed.groupBy(*lists, "low", "high").applyInArrow(
            lambda table: _links_of_list(table, similarity, shared_pivots), "src bigint, dst bigint, links bigint"
        ),
        "vector-links",
    )
    counts = links.groupBy(F.col("src").alias("first_id")).agg(F.sum("links").alias("links"))
    parts = connected_components(links.where("dst is not null")).select(F.col("node_id").alias("first_id"), "component_id")
    found = (
        distinct.join(counts, "first_id", "left")
        .join(parts, "first_id", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    return (
        rows.join(found.withColumn("usable", F.lit(True)), ["label", "vector"], "left")
        .select(
            "vec_id",
            F.when(F.col("vec_id").isNotNull(), F.col("n_links")).alias("n_links"),
            F.when(F.col("vec_id").isNotNull(), F.col("component_id")).alias("component_id"),
        )
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
