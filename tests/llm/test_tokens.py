"""Token ids, counts and files against the public tokenizer libraries."""

from __future__ import annotations

import random
import uuid
import zlib
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from helioframe.llm.byte_bpe import decode_ids, encode_texts, round_trip_digests
from helioframe.llm.huffman import LONGEST_CODE, CodeBook, code_lengths
from helioframe.llm.token_counts import chunked_count, count_tokens
from helioframe.llm.token_files import read_token_files, write_token_files
from helioframe.llm.tokenizers_io import SPLIT_PATTERN, TextEncoder, file_tokenizer, rank_encoder, read_ranks


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def json_path(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def by_rank(ranks_path):
    ranks = {token: i for i, token in enumerate(read_ranks(ranks_path))}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    parts = ["<|endoftext|>", " ", "  ", "it's", "word,", " another", " x" * 9, "日本", "\n\n", " " * 40, "a" * 70, "12", "\U0001f600"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 200))) for _ in range(count)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(" \n\t'se<|>abcÉX1 2,.é日  \x1c\x85")), max_size=5))
def test_rank_encoding_equals_tiktoken(ranks_path, by_rank, texts):
    expected = [np.array(by_rank.encode_ordinary(t), "<u4").tobytes() for t in texts]
    assert rank_encoder(ranks_path).encode(texts) == expected


def test_piecewise_encoding_equals_whole_encoding(json_path):
    tokenizer, texts = file_tokenizer(json_path), _random_texts(300)
    whole = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert TextEncoder(tokenizer).encode(texts) == whole


def test_chunks_are_spliced_without_changing_the_count(json_path):
    tokenizer = file_tokenizer(json_path)
    for text in _random_texts(200):
        expected = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert [chunked_count(tokenizer, text, c, o) for c, o in ((40, 8), (64, 20), (100, 5))] == [expected] * 3


def test_counts_of_odd_rows(odd_docs, no_docs, json_path):
    tokenizer = file_tokenizer(json_path)
    expected = sorted(
        (str(r.doc_id), len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
        for r in odd_docs.collect()
    )
    got = count_tokens(odd_docs, json_path)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got.collect()) == expected
    assert got.columns == [c for c in odd_docs.columns if c not in {"text", "n_tokens"}] + ["n_bytes", "n_tokens"]
    assert count_tokens(no_docs, json_path).count() == 0


def test_sentencepiece_files_are_counted(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, "Hello world"), (2, None)], "doc_id int, text string")
    counts = {r.doc_id: r.n_tokens for r in count_tokens(docs, f"{tokenizer_dir}/piece_bpe_32k.model").collect()}
    assert counts[1] > 0 and counts[2] == 0


def test_round_trip_and_offsets_of_odd_rows(odd_docs, no_docs, ranks_path, by_rank):
    encoded = encode_texts(odd_docs, ranks_path, with_offsets=True)
    rows = decode_ids(encoded, ranks_path).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text = r.text or ""
        assert r.token_ids == by_rank.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
        assert (r.token_ends or [0])[-1] == len(text.encode())
    digests = round_trip_digests(odd_docs, ranks_path).collect()
    expected = [
        (str(r.doc_id), len(r.token_ids), sha256(np.array(r.token_ids, "<u4").tobytes()).hexdigest(), sha256((r.text or "").encode()).hexdigest())
        for r in rows
    ]
    assert sorted((str(r.doc_id), *r[1:]) for r in digests) == sorted(expected)
    assert round_trip_digests(no_docs, ranks_path).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 10**9), min_size=1, max_size=300))
def test_code_is_complete_and_bounded(counts):
    lengths = code_lengths(np.array(counts)).astype(int)
    assert lengths.min() >= 1 and lengths.max() <= LONGEST_CODE
    assert sum(2.0**-lengths) == (1.0 if len(counts) > 1 else 0.5)


def test_shortest_possible_code_when_the_limit_is_loose():
    # Frequencies 1, 1, 2, 4: lengths 3, 3, 2, 1 give the least total of 14 bits.
    assert code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]


def test_blocks_decode_from_their_checkpoints():
    rng = np.random.default_rng(1)
    ids = (rng.pareto(0.5, 5_000) * 3).astype(int) % 4_000
    sizes = np.array([1, 1_500, 512, 513, 2_474])
    book = CodeBook(code_lengths(np.bincount(ids)))
    payloads, checkpoints = book.encode(ids, sizes)
    for payload, starts, size, end in zip(payloads, checkpoints, sizes, np.cumsum(sizes)):
        runs = np.minimum(512, size - np.arange(len(starts)) * 512)
        assert book.decode(payload, starts, runs).tolist() == ids[end - size : end].tolist()


def test_token_store_returns_what_was_written(odd_docs, no_docs, json_path, scratch_dir):
    tokenizer = file_tokenizer(json_path)
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    write_token_files(odd_docs, json_path, path, files=3)
    rows = read_token_files(odd_docs.sparkSession, path).collect()
    expected = sorted(
        (r.doc_id or -1, zlib.crc32(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()))
        for r in odd_docs.collect()
    )
    assert sorted((r.doc_id or -1, zlib.crc32(r.ids)) for r in rows) == expected
    start = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
    ids = [r.doc_id or -1 for r in sorted(rows, key=lambda r: r.start)]
    assert ids == sorted(ids)
    write_token_files(no_docs, json_path, f"{path}-none")
    assert read_token_files(no_docs.sparkSession, f"{path}-none").count() == 0
