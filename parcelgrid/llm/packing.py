"""Packing token streams into sequences of bounded length, in the order of the documents.

The documents of a run stand one after the other. Dynamic programming chooses where to cut the run into windows, so
that padding plus the penalties for cut documents is least: a cut between documents is free, one after a sentence
costs little, any other costs more. The best cut before each place is the least value in a sliding window,
which a monotone queue hands over in constant time. A run's last window stays open and starts the next run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from parcelgrid.llm.tokens import encoder, text_runs

#: Tokens of a sequence.
LENGTH = 4096
#: What a cut costs, in tokens of padding: after a sentence, and inside one.
SENTENCE_CUT, INSIDE_CUT = 16, 96
#: Farthest that possible cuts lie apart.
STRIDE = 512

_COLUMNS = {"start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}


def choose_cuts(places: np.ndarray, costs: np.ndarray, length: int, open_end: bool = False) -> np.ndarray:
    """The windows' ends among ``places`` (ascending, the last is the end of the run), at the least total cost.

    No window is longer than ``length``; no two places may lie farther apart. With an open end, the last window will be filled up
    later, so its padding costs nothing.
    """
    ends, cost = [0, *places.tolist()], [0, *costs.tolist()]
    total, before = [0] * len(ends), [0] * len(ends)
    queue = deque([(0, 0)])  # (padding-free cost, number) of possible window starts, cheapest first
    first = queue[0]
    for k in range(1, len(ends)):
        end = ends[k]
        while ends[first[1]] < end - length:
            queue.popleft()
            first = queue[0]
        before[k] = first[1]
        value = first[0] + length + cost[k]  # total[k] + end
        total[k] = value - end
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, k))
        first = queue[0]
    if open_end:
        before[-1] = min(range(bisect_left(ends, ends[-1] - length), len(ends) - 1), key=total.__getitem__)
    cuts, k = [], len(ends) - 1
    while k:
        cuts.append(ends[k])
        k = before[k]
    return np.array(cuts[::-1], np.int64)


def window_ends(ids: np.ndarray, counts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Ends of the windows of a run, whose last window stays open."""
    last = np.cumsum(counts)
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[STRIDE:: STRIDE] = INSIDE_CUT
    cost[np.flatnonzero(np.isin(ids, stops)) + 1] = SENTENCE_CUT
    cost[last] = 0
    places = np.flatnonzero(cost[1:] >= 0) + 1
    return choose_cuts(places, cost[places], length, open_end=True)


def powers_of_two(size: int) -> np.ndarray:
    """Ends of parts whose sizes are powers of two, largest first: they need no padding."""
    return np.cumsum([1 << k for k in reversed(range(size.bit_length())) if size >> k & 1])


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = 2) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens (a power of two).

    One row per piece: doc_id, start (ids of its document before it), length, ids (little-endian unsigned 32-bit), doc_tokens (all ids of
    the document, with the end id), sequence_id, offset (its place in the sequence). Each document gets ``end_id`` after its
    ids; null and empty texts have only that. Repeated rows are packed as often as they come. Documents keep their
    order within a partition, and each task packs its own, a run of some megabytes at a time. Only what is left at the end of a task
    is cut into powers of two.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(_pack(tokenizer_file, length, end_id), schema)


def _pack(tokenizer_file: str, length: int, end_id: int) -> Callable:
    def pieces(docs: pa.Array, ids: np.ndarray, counts: np.ndarray, tokens: np.ndarray, ends: np.ndarray, sequence: int) -> pa.RecordBatch:
        """The pieces up to the last of ``ends``. ``counts``: ids here of each document, which are the last of its ``tokens``."""
        firsts = np.cumsum(counts) - counts
        begins = np.append(0, ends[:-1])
        starts = np.union1d(firsts[firsts < ends[-1]], begins)
        sizes = np.diff(np.append(starts, ends[-1]))
        doc = np.searchsorted(firsts, starts, side="right") - 1
        window = np.searchsorted(begins, starts, side="right") - 1
        offsets = np.append(4 * starts, 4 * ends[-1]).astype(np.int32)
        held = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
        columns = [starts - firsts[doc] + (tokens - counts)[doc], sizes, held, tokens[doc], sequence + window, starts - begins[window]]
        return pa.RecordBatch.from_arrays(
            [docs.take(pa.array(doc)), *(pa.array(c, t) if isinstance(c, np.ndarray) else c for c, t in zip(columns, _COLUMNS.values(), strict=True))],
            names=["doc_id", *_COLUMNS])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        stops = np.array([words.tokenizer.encode(c, add_special_tokens=False).ids[-1] for c in ".!?"], np.uint32)
        sequence = TaskContext.get().partitionId() << 33
        rest = None  # the open window: documents, ids, counts and tokens
        for batch in batches:
            done = 0
            for texts in text_runs(batch.column("text")):
                ids, counts = words.encode(texts, end_id)
                docs, tokens = batch.column("doc_id").slice(done, len(texts)), counts
                done += len(texts)
                if rest:
                    docs = pa.concat_arrays([rest[0], docs])
                    ids, counts, tokens = (np.concatenate(x) for x in zip(rest[1:], (ids, counts, tokens), strict=True))
                ends = window_ends(ids, counts, stops, length)[:-1]
                if len(ends):
                    yield pieces(docs, ids, counts, tokens, ends, sequence)
                    sequence += len(ends)
                    last = np.cumsum(counts)
                    doc = int(np.searchsorted(last, ends[-1], side="right"))
                    left = counts[doc:].copy()
                    left[0] = last[doc] - ends[-1]
                    docs, ids, counts, tokens = docs.slice(doc), ids[ends[-1]:].copy(), left, tokens[doc:].copy()
                rest = docs, ids, counts, tokens
        if rest:
            yield pieces(*rest, powers_of_two(len(rest[1])), sequence)
    return pack
