"""Byte-level BPE: texts to token ids and ids back to bytes, over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from helioframe.llm.common import with_fields
from helioframe.llm.tokenizers_io import rank_encoder, read_ranks

# Texts encoded in one go; bounds the memory that holds their pieces.
TEXTS_AT_ONCE = 500


@lru_cache(maxsize=2)
def _byte_table(ranks_path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token byte strings joined, and where each id's bytes start and how many they are."""
    tokens = read_ranks(ranks_path)
    lengths = np.array([len(t) for t in tokens])
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def token_ends(ids: np.ndarray, ranks_path: str) -> np.ndarray:
    """Byte offset in the text at which each token ends."""
    return np.cumsum(_byte_table(ranks_path)[2][ids])


def decode_bytes(ids: np.ndarray, ranks_path: str) -> bytes:
    """The bytes that ``ids`` stand for.

    Works on bytes throughout, so a character whose bytes are split over
    several tokens comes back whole.
    """
    table, starts, lengths = _byte_table(ranks_path)
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    if not len(ids):
        return b""
    return table[np.arange(ends[-1]) + np.repeat(starts[ids] - ends + sizes, sizes)].tobytes()


def text_slices(column: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow column in bounded lists; NULL counts as empty."""
    for at in range(0, len(column), TEXTS_AT_ONCE):
        yield [t or "" for t in column.slice(at, TEXTS_AT_ONCE).to_pylist()]


def encode_texts(
    docs: DataFrame, ranks_path: str, text_col: str = "text", with_offsets: bool = False, decoded_too: bool = False
) -> DataFrame:
    """All rows and columns, with ``token_ids`` (array<int>) of the whole text.

    ``with_offsets`` adds ``token_ends``, the byte offset at which each token
    ends.  ``decoded_too`` decodes the ids in the same task and adds ``decodes_back``,
    whether they give the text's bytes.  Columns of these names are replaced.  A NULL
    or empty text has no tokens.  Every other column is carried through as it is.
    """
    added = {"token_ids": "array<int>"}
    added |= {"token_ends": "array<int>"} if with_offsets else {}
    added |= {"decodes_back": "boolean"} if decoded_too else {}
    kept = docs.drop(*added)

    def lists(offsets: list[int], values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.int32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks_path)
        for batch in batches:
            for at, texts in enumerate(text_slices(batch.column(text_col))):
                part = batch.slice(at * TEXTS_AT_ONCE, len(texts))
                encoded = encoder.encode(texts)
                offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)]).tolist()
                new = [lists(offsets, np.frombuffer(b"".join(encoded), "<u4"))]
                if with_offsets:
                    ends = [token_ends(np.frombuffer(e, "<u4"), ranks_path) for e in encoded]
                    new.append(lists(offsets, np.concatenate(ends)))
                if decoded_too:
                    decoded = (decode_bytes(np.frombuffer(e, "<u4"), ranks_path) for e in encoded)
                    new.append(pa.array([d == t.encode() for d, t in zip(decoded, texts, strict=True)], pa.bool_()))
                yield pa.record_batch([*part.columns, *new], [*part.schema.names, *added])

    return kept.mapInArrow(run, with_fields(kept.schema, **added))


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """All rows and columns, with ``decoded`` (binary), the bytes of the ids; NULL ids give NULL."""
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                None if ids is None else decode_bytes(ids.to_numpy(zero_copy_only=False).astype(np.int64), ranks_path)
                for ids in (row.values for row in batch.column(ids_col))
            ]
            yield pa.record_batch([*batch.columns, pa.array(values, pa.binary())], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, with_fields(kept.schema, decoded="binary"))


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every whole text.

    Ids are digested as little-endian unsigned 32-bit integers.  Encoding and
    decoding share a task, so that neither ids nor decoded texts leave it.
    """
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks_path)
        for batch in batches:
            for at, texts in enumerate(text_slices(batch.column("text"))):
                found = []
                for ids in encoder.encode(texts):
                    decoded = decode_bytes(np.frombuffer(ids, "<u4"), ranks_path)
                    found.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded).hexdigest()))
                doc_ids = batch.column("doc_id").slice(at * TEXTS_AT_ONCE, len(texts))
                yield pa.record_batch([doc_ids, *map(pa.array, zip(*found))], schema.names)

    schema = with_fields(rows.select("doc_id").schema, n_tokens="bigint", ids_sha256="string", decoded_sha256="string")
    return rows.mapInArrow(run, schema)
