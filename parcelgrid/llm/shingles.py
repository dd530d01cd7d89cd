"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pandas.util import hash_array

WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 4_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def text_slices(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts (null: empty) in runs of about four million characters, to bound memory."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= _SLICE:
            yield run
            run, size = [], 0
    if run:
        yield run


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive word hashes; of all words if there are fewer."""
    width = min(width, len(words))
    if not width:
        return words[:0]
    out = words[: len(words) - width + 1].copy()
    for k in range(1, width):
        out = mixed(out) + words[k: len(words) - width + 1 + k]
    return mixed(out)


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    Words are runs of letters, digits and underscores, in lower case. A text of fewer words has one
    shingle of all of them; a text without words has none.
    """
    for run in text_slices(texts):
        words = [WORD.findall(text.lower()) for text in run]
        flat = np.array([w for own in words for w in own], dtype=object)
        hashes = hash_array(flat) if len(flat) else np.empty(0, np.uint64)
        start = 0
        for own in words:
            yield np.unique(windows(hashes[start: start + len(own)], width))
            start += len(own)
