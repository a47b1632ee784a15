"""Token ids of a corpus in compressed files, in ascending order of document id.

A token store is a folder with two Parquet tables.  ``code`` holds the code
length of each token id; the canonical Huffman code follows from it.  ``blocks``
holds a row per document: file number, ids before it in that file, number of
ids, the coded ids, and the bit offset of every 512th id, from which a reader
can decode on its own.  Files follow each other in document order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.llm.byte_bpe import TEXTS_AT_ONCE, text_slices
from helioframe.llm.common import saved
from helioframe.llm.huffman import RUN_IDS, CodeBook, code_lengths
from helioframe.llm.tokenizers_io import file_encoder, file_tokenizer

_BLOCKS = "file int, doc_id bigint, ids_before bigint, n_tokens bigint, checkpoints array<bigint>, payload binary"
_BLOCK_COLUMNS = ["file", "doc_id", "ids_before", "n_tokens", "checkpoints", "payload"]


def _encoded(docs: DataFrame, tokenizer_path: str, end_id: int, kind: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian integers of type ``kind``) with the end id behind each text.

    Each task adds a row that holds only ``uses``, how often it wrote each id.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "ids", "uses"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer_path)
        uses = np.zeros(0, np.int64)
        for batch in batches:
            for at, texts in enumerate(text_slices(batch.column("text"))):
                ids = [np.frombuffer(e + end, "<u4").astype(kind).tobytes() for e in encoder.encode(texts)]
                own = np.bincount(np.frombuffer(b"".join(ids), kind), minlength=len(uses))
                own[: len(uses)] += uses
                uses = own
                part = batch.column("doc_id").slice(at * TEXTS_AT_ONCE, len(texts))
                yield pa.record_batch([part, pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())], names)
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([uses.tobytes()], pa.binary())], names)

    return docs.mapInArrow(run, "doc_id bigint, ids binary, uses binary")


def _joined(ids: pa.Array, kind: str) -> np.ndarray:
    """The ids of all rows, one row after the other."""
    return np.frombuffer(b"".join(ids.to_pylist()), kind)


def _id_counts(stored: DataFrame) -> np.ndarray:
    """How often each token id occurs; a row per id reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uses in batch.column("uses"):
                counts = np.frombuffer(uses.as_py(), np.int64)
                used = np.flatnonzero(counts)
                yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "n"])

    uses = stored.select("uses").where("uses is not null").mapInArrow(run, "id bigint, n bigint")
    rows = uses.groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_token_files(
    docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0, files: int | None = None
) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and write a token store to ``path``.

    NULL and empty texts hold the end id alone.  Repeated rows are written as often
    as they occur, rows with a NULL id first.  ``files`` defaults to the number of
    shuffle partitions.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = "<u2" if file_tokenizer(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"
    stored = saved(_encoded(docs.select("doc_id", "text"), tokenizer_path, end_id, kind), "token-ids", "zstd")
    encoded = stored.where("ids is not null").select("doc_id", "ids")
    book = CodeBook(code_lengths(_id_counts(stored)))
    used = np.flatnonzero(book.lengths)
    code = [(int(i), int(book.lengths[i])) for i in used]
    spark.createDataFrame(code, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")

    shares = [i / files for i in range(1, files)]
    borders = sorted(encoded.approxQuantile("doc_id", shares, 0.1 / files)) if shares else []

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sizes = pc.binary_length(part.column("ids")).to_numpy() // np.dtype(kind).itemsize
                payloads, checkpoints = book.encode(_joined(part.column("ids"), kind), sizes)
                ids = part.column("doc_id")
                file = np.where(ids.is_null(), 0, np.searchsorted(borders, ids.fill_null(0)))
                columns = [file.astype(np.int32), ids, np.zeros(len(part), np.int64), sizes.astype(np.int64), checkpoints, payloads]
                yield pa.record_batch([pa.array(c) for c in columns], _BLOCK_COLUMNS)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
            starts = ends - batch.column("n_tokens").to_numpy()
            before = int(ends[-1]) if len(ends) else before
            yield batch.set_column(2, "ids_before", pa.array(starts, pa.int64()))

    # A partition is a file.  What is shuffled is already compressed.
    (
        encoded.mapInArrow(compress, _BLOCKS)
        .repartitionById(files, "file")
        .sortWithinPartitions("doc_id")
        .mapInArrow(number, _BLOCKS)
        .write.parquet(f"{path}/blocks")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian) of a token store.

    ``start`` is the number of ids of all documents before this one.
    """
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.uint8)
    lengths[code["id"]] = code["bits"]
    book = CodeBook(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sizes = part.column("n_tokens").to_numpy()
                payloads = part.column("payload").to_pylist()
                data_starts = np.cumsum([0, *map(len, payloads)])[:-1] * 8
                runs = (sizes + RUN_IDS - 1) // RUN_IDS
                starts = part.column("checkpoints").flatten().to_numpy() + np.repeat(data_starts, runs)
                run_sizes = np.full(len(starts), RUN_IDS)
                run_sizes[np.cumsum(runs) - 1] = sizes - (runs - 1) * RUN_IDS
                ids = np.split(book.decode(b"".join(payloads), starts, run_sizes), np.cumsum(sizes)[:-1])
                columns = [part.column(c) for c in ("file", "doc_id", "ids_before", "n_tokens")]
                yield pa.record_batch([*columns, pa.array([i.tobytes() for i in ids], pa.binary())], [*_BLOCK_COLUMNS[:4], "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    # A row per file, so one task may order them.
    files = blocks.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    decoded = blocks.mapInArrow(run, "file int, doc_id bigint, ids_before bigint, n_tokens bigint, ids binary")
    return decoded.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("file_start") + F.col("ids_before")).alias("start"), "n_tokens", "ids"
    )
