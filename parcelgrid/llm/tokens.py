"""Token ids of whole texts with the ``tokenizers`` library, each different part of a word encoded once per worker.

Byte-pair encoders never merge across the space between two words, nor across the end of a run of letters. So a text's ids
are those of its words, and a word's those of its parts. Parts come back all the time; this makes encoding several times faster than
passing whole texts, with the same ids.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of parts of words that a worker remembers, with what Python needs for each; then it forgets the rare ones.
REMEMBERED, EACH = 160_000_000, 180
#: Bytes of text that are encoded together.
TOGETHER = 4_000_000

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Stands after each word when many are cut at once.
_END = "\uffff"
#: Runs of letters, with the space before them, and what stands between them. Words with letters beyond these are left whole.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-\u024f"
_PARTS = re.compile(f" ?[{_LETTER}]+|{_END}|[^{_LETTER}{_END}]+")
#: White space as Python knows it, for Arrow's expressions.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
#: Contractions, runs of white space, and characters that normalising may join with others are left to the tokenizer as they stand.
_WHOLE = rf"(?s:.) |{_SPACE}{_SPACE}|['İ]|[^\x{{0}}-\x{{24f}}]"


def text_runs(texts: pa.Array) -> Iterator[pa.Array]:
    """A column of texts in runs of about ``TOGETHER`` bytes; null becomes the empty text."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + TOGETHER)))
        yield texts.slice(at, to - at)
        at = to


def _gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _listed(values: pa.Array) -> list:
    """The values in a list, many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _flat(words: pa.ListArray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Where each text's first word stands, and all words."""
    counts = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return np.cumsum(counts) - counts, words.flatten().dictionary_encode()


def _odd(firsts: np.ndarray, words: pa.DictionaryArray) -> np.ndarray:
    """Which texts have white space beside a space."""
    beside, empty = (pc.match_substring_regex(words.dictionary, p).to_numpy(zero_copy_only=False) for p in (f"^{_SPACE}|{_SPACE}$", "^$"))
    if not (beside.any() or empty.any()):
        return np.zeros(len(firsts), bool)
    places = words.indices.to_numpy()
    odd = empty[places]
    odd[firsts] = False
    return np.logical_or.reduceat(odd | beside[places], firsts)


class WordEncoder:
    """Encodes texts with a tokenizer file. ``spaced``: its ids hold the space before a word."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        alone = [i for w in "ab" for i in self.tokenizer.encode(w, add_special_tokens=False).ids]
        self.spaced = self.tokenizer.encode("a b", add_special_tokens=False).ids != alone
        #: Places of parts in the tables below, where a new part gets the next one; words left whole are keyed by their bytes.
        self.places: dict[str | bytes, int] = defaultdict(count(1).__next__, {_END: 0})
        self.sizes, self.starts, self.uses = np.zeros((3, 1), np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.held = 0

    def _forget(self) -> None:
        """Keep only the parts that came most often, and more than once, in a quarter of the room."""
        self.uses[0] = np.iinfo(np.int64).max
        often = np.argsort(-self.uses, kind="stable")[: REMEMBERED // (4 * EACH)]
        often = np.sort(often[self.uses[often] > 1])
        parts = list(self.places)
        self.places = defaultdict(count(len(often)).__next__, {parts[k]: i for i, k in enumerate(often.tolist())})
        self.ids = _gathered(self.ids, self.starts[often], self.sizes[often])
        self.sizes, self.uses = self.sizes[often], np.zeros(len(often), np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.held = sum(map(len, self.places)) + self.ids.nbytes + EACH * len(often)

    def _codes(self, parts: list[str | bytes]) -> np.ndarray:
        """Places of parts in the tables."""
        if self.held > REMEMBERED:
            self._forget()
        codes = np.fromiter(map(self.places.__getitem__, parts), np.int64, len(parts))
        if new := len(self.places) - len(self.sizes):
            self._learn([*islice(reversed(self.places), new)][::-1])
        self.uses += np.bincount(codes, minlength=len(self.uses))
        return codes

    def _learn(self, parts: list[str | bytes]) -> None:
        """Add the ids of the newest parts to the tables."""
        sizes, ids = [self.sizes], [self.ids]
        for at in range(0, len(parts), 1000):
            some = [p if isinstance(p, str) else p.decode() for p in parts[at: at + 1000]]
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            sizes.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(some)))
            ids.append(np.array(found.ids, np.uint32))
        self.held += sum(map(len, parts)) + sum(x.nbytes for x in ids[1:]) + EACH * len(parts)
        self.sizes, self.ids = np.concatenate(sizes), np.concatenate(ids)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.uses = np.append(self.uses, np.zeros(len(parts), np.int64))

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different words in one array, and where each word's ids start and how many they are."""
        whole = pc.match_substring_regex(words, _WHOLE)
        cut = _PARTS.findall(_END.join([*_listed(words.filter(pc.invert(whole))), ""]))
        codes = self._codes(cut + _listed(words.filter(whole).cast(pa.binary())))
        sizes = self.sizes[codes]
        lasts = np.append(np.flatnonzero(codes[: len(cut)] == 0), np.arange(len(cut), len(codes)))
        ends = np.cumsum(sizes)[lasts]
        order = np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable")
        starts, own = np.empty((2, len(words)), np.int64)
        own[order] = np.diff(ends, prepend=0)
        starts[order] = ends - own[order]
        return _gathered(self.ids, self.starts[codes], sizes), starts, own

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, each text followed by the id ``end``, and the number of ids of each text.

        Texts that hold a special token are left to the tokenizer as they are.
        """
        if not self.special or not (special := pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False)).any():
            return self._by_words(texts, end)
        cuts = np.flatnonzero(np.diff(special)) + 1
        ids, counts = zip(*(self._whole(part, end) if special[a] else self._by_words(part, end)
                            for a, part in ((a, texts.slice(a, b - a)) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)], strict=True))), strict=True)
        return np.concatenate(ids), np.concatenate(counts)

    def _whole(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        found = [[*self.tokenizer.encode(t, add_special_tokens=False).ids, end] for t in texts.to_pylist()]
        return np.concatenate(found).astype(np.uint32), np.array([len(x) for x in found])

    def _by_words(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        words = pc.split_pattern(texts, " ")
        firsts, found = _flat(words)
        if self.spaced and (odd := _odd(firsts, found)).any():  # white space beside a space: cut only between words
            words = pa.array([_BETWEEN_WORDS.split(t) if o else t.split(" ") for t, o in zip(_listed(texts), odd, strict=True)], pa.list_(pa.string()))
            firsts, found = _flat(words)
        known, places = found.dictionary, found.indices.to_numpy()
        if self.spaced:  # all words but a text's first have a space before them
            openers = words.flatten().take(pa.array(firsts)).dictionary_encode()
            places = places.copy()
            places[firsts] = len(known) + openers.indices.to_numpy()
            known = pa.concat_arrays([pc.binary_join_element_wise(" ", known, ""), openers.dictionary])
        ids, starts, sizes = self._word_ids(known)
        lasts = np.append(firsts[1:], len(places))
        counts = np.add.reduceat(sizes[places], firsts) if len(firsts) else firsts
        with_end = np.insert(places, lasts, len(known))
        return _gathered(np.append(ids, np.uint32(end)), np.append(starts, len(ids))[with_end], np.append(sizes, 1)[with_end]), counts + 1


@cache
def encoder(file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return WordEncoder(file)
