"""Words for which only ASCII letters change case and only ASCII signs separate."""

from __future__ import annotations

from itertools import repeat

import numpy as np

# Digits, ASCII letters (in lower case) and all bytes of other characters stay; other ASCII bytes become spaces.
_TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_words(text: bytes) -> list[bytes]:
    """The lower-case words of a UTF-8 text, in order and with repeats."""
    return text.translate(_TO_WORDS).split()


def word_numbers(words: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each word, -1 for words without one."""
    return np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
