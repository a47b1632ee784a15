"""Token counts of whole texts; huge texts are encoded in overlapping chunks."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from helioframe.llm.byte_bpe import text_slices
from helioframe.llm.common import with_fields
from helioframe.llm.tokenizers_io import TextEncoder, file_encoder

# A text longer than a chunk is encoded chunk by chunk, so memory stays bounded.
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024


def _word_starts(tokenizer: Tokenizer, chunk: str) -> tuple[list[int], np.ndarray, int]:
    """Start offsets of the pre-split words of a chunk, tokens before each, and all tokens."""
    encoding = tokenizer.encode(chunk, add_special_tokens=False)
    words = np.array([-1 if w is None else w for w in encoding.word_ids])
    first = np.flatnonzero(np.diff(words, prepend=-2))
    offsets = encoding.offsets
    return [offsets[i][0] for i in first], first, len(words)


def chunked_count(
    tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> int:
    """Number of tokens of a long text, equal to that of encoding it in one go.

    Neighbouring chunks overlap.  They are spliced where both start a word of the
    split pattern: the words before that point were settled by the left chunk,
    which saw enough of what follows, and the words after it depend only on the
    text from there on.  Without a common start the overlap is doubled; once it
    exceeds half a chunk, the chunk is doubled too.
    """
    # What a word can depend on behind its end: one mark, or an added token's text.
    margin = 2 + max([len(t.content) for t in tokenizer.get_added_tokens_decoder().values()], default=0)
    total, begin, size, lap = 0, 0, chunk, overlap
    starts, before, tokens = _word_starts(tokenizer, text[:size])
    counted = 0  # tokens of the current chunk that lie before its splice
    while begin + size < len(text):
        end = begin + size
        following = max(begin + 1, end - lap)
        new_size = max(chunk, 2 * lap)
        new_starts, new_before, new_tokens = _word_starts(tokenizer, text[following : following + new_size])
        known = {s + following: i for i, s in enumerate(new_starts) if s > 0}
        settled = bisect_left(starts, size - margin)
        common = next((i for i in range(settled - 1, 0, -1) if starts[i] + begin in known), None)
        if common is None or before[common] < counted or following + new_size <= end and following + new_size < len(text):
            lap *= 2
            if lap > size // 2:
                size *= 2
                starts, before, tokens = _word_starts(tokenizer, text[begin : begin + size])
            continue
        total += int(before[common]) - counted
        counted = int(new_before[known[starts[common] + begin]])
        begin, size, lap = following, new_size, overlap
        starts, before, tokens = new_starts, new_before, new_tokens
    return total + tokens - counted


@lru_cache(maxsize=2)
def _pieces(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _counts(encoder: TextEncoder, texts: list[str]) -> list[int]:
    huge = {i for i, t in enumerate(texts) if len(t) > CHUNK_CHARS} if encoder.by_piece else set()
    short = encoder.encode(["" if i in huge else t for i, t in enumerate(texts)])
    return [chunked_count(encoder.tokenizer, texts[i]) if i in huge else len(ids) // 4 for i, ids in enumerate(short)]


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """All columns but the text, with ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    A ``.model`` file is read by sentencepiece, any other by tokenizers.  No
    special tokens are added.  NULL and empty texts have 0 bytes and 0 tokens.
    Columns named like the results are replaced; equal rows give equal rows.
    """
    carried = [c for c in docs.columns if c not in {text_col, "n_bytes", "n_tokens"}]
    names = [f"`{c}`" for c in carried]
    rows = docs.select(*names, F.coalesce(F.octet_length(f"`{text_col}`"), F.lit(0)).cast("long").alias("n_bytes"), F.col(f"`{text_col}`").alias("n_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[int] = []
            for texts in text_slices(batch.column(batch.num_columns - 1)):
                if tokenizer_path.endswith(".model"):
                    counts += map(len, _pieces(tokenizer_path).encode(texts, num_threads=1))
                else:
                    counts += _counts(file_encoder(tokenizer_path), texts)
            yield pa.record_batch([*batch.columns[:-1], pa.array(counts, pa.int64())], batch.schema.names)

    return rows.mapInArrow(run, with_fields(rows.drop("n_tokens").schema, n_tokens="bigint"))
