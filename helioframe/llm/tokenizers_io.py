"""Loading tokenizers in tasks and encoding whole texts with remembered pieces.

A byte-level BPE tokenizer splits a text by a pattern before it merges bytes.
Each match of that pattern that follows a space and begins with a non-space
takes the space with it, so a text may be cut before every such space without
changing any id.  Most pieces recur, so their ids are remembered per process.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

# The split pattern that the rank files are used with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Remembered pieces per process and longest remembered piece: some 200 MB at most.
MOST_PIECES = 1_000_000
LONGEST_PIECE = 48

# Marks that follow most words; the split pattern parts them from letters, and no added token is one of them.
_PLAIN_MARKS = frozenset(".,;:!?")

_OPEN_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")
_SPLIT = regex.compile(SPLIT_PATTERN)
# Characters whose class may differ between the Unicode versions of two libraries.
_LATER_SCRIPTS = "[^\0-\u052f]"

# What stands for a space in byte-level vocabularies; other printable ASCII stands for itself.
SPACE = "\u0120"


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(moved)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file by id (its ids are 0, 1, 2, ...)."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in pairs]


def merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The last merge that builds ``token`` from its bytes using lower ranks only."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = min(range(len(joined)), key=joined.__getitem__)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


@lru_cache(maxsize=2)
def ranked_tokenizer(path: str) -> Tokenizer:
    """A tokenizer of the tokenizers library that encodes by the ranks in ``path``."""
    tokens = read_ranks(path)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    chars = byte_characters()
    spell = lambda token: "".join(chars[b] for b in token)
    merges = [tuple(map(spell, merge_of(token, ranks))) for token in tokens if len(token) > 1]
    tokenizer = Tokenizer(
        models.BPE({spell(t): r for t, r in ranks.items()}, merges, ignore_merges=True)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), behavior="isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


@lru_cache(maxsize=2)
def file_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def _cuts_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether cutting before a space keeps every id: byte-level splitting, added tokens like ``<|end|>``."""
    spec = json.loads(tokenizer.to_str())
    split = spec["pre_tokenizer"] or {}
    own = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
    ranked = split.get("type") == "Sequence" and split["pretokenizers"][0].get("pattern") == {"Regex": SPLIT_PATTERN}
    added = spec["added_tokens"]
    plain = all(re.fullmatch(r"[^\w\s]\S+", t["content"]) and not t["lstrip"] and not t["rstrip"] for t in added)
    return (own or ranked) and plain and not spec["normalizer"] and not spec["post_processor"]


class _Remembered(dict):
    """Ids by piece of text, worked out when first asked for; long pieces are not kept."""

    def __init__(self, ids_of: Callable[[str], bytes]) -> None:
        self._ids_of = ids_of

    def __missing__(self, piece: str) -> bytes:
        ids = self._ids_of(piece)
        if len(piece) <= LONGEST_PIECE:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes whole texts to the ids that the tokenizer gives, without added special tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.by_piece = _cuts_at_spaces(tokenizer)
        self._latin_to_chars = str.maketrans(dict(zip(map(chr, range(256)), byte_characters())))
        if self.by_piece:
            self._merge = tokenizer.model.tokenize
            added = (re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())
            self._left_to_library = re.compile("|".join([_LATER_SCRIPTS, *added]))
            self._matches = _Remembered(self._match_ids)
            self._after_space = _Remembered(self._piece_ids)

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _match_ids(self, match: str) -> bytes:
        """Ids of one match of the split pattern, which needs no further splitting."""
        if match.isascii() and match.isprintable():
            spelled = match.replace(" ", SPACE)
        else:
            spelled = match.encode().decode("latin-1").translate(self._latin_to_chars)
        return array("I", [token.id for token in self._merge(spelled)]).tobytes()

    def _piece_ids(self, piece: str) -> bytes:
        """Ids of a piece and the space before it."""
        if piece.isalpha():
            return self._match_ids(" " + piece)
        word, mark = piece[:-1], piece[-1:]
        if mark in _PLAIN_MARKS and word.isalpha():
            return self._after_space[word] + self._matches[mark]
        if self._left_to_library.search(piece):
            return self._ids([" " + piece])[0]
        first, *others = _SPLIT.findall(" " + piece)
        word = first[1:]
        head = self._after_space[word] if word.isalpha() else self._match_ids(first)
        return head + b"".join(map(self._matches.__getitem__, others))

    def _head_ids(self, head: str) -> bytes:
        """Ids of what a text holds before its first cut."""
        if self._left_to_library.search(head):
            return self._ids([head])[0]
        return b"".join(map(self._matches.__getitem__, _SPLIT.findall(head)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_piece:
            return self._ids(texts)
        out = []
        for text in texts:
            head, *pieces = _CUT.split(text) if _OPEN_SPACE.search(text) else text.split(" ")
            out.append(self._head_ids(head) + b"".join(map(self._after_space.__getitem__, pieces)))
            for known in (self._matches, self._after_space):
                if len(known) > MOST_PIECES:
                    known.clear()
        return out


@lru_cache(maxsize=2)
def file_encoder(path: str) -> TextEncoder:
    """One encoder per process for a tokenizers file; it keeps what it has learned between tasks."""
    return TextEncoder(file_tokenizer(path))


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> TextEncoder:
    """One encoder per process for a rank file."""
    return TextEncoder(ranked_tokenizer(path))
