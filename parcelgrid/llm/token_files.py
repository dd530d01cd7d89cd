"""Token ids in Arrow files of equal-length sequences.

A file holds one stream of ids, cut into sequences of ``LENGTH`` ids with a mask that marks padding. Both are
fixed-size lists in record batches of equal size, so the place of any id follows from its number, and a memory-mapped
file gives it without copying. An index table tells where each document's ids stand.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from parcelgrid.llm.storage import file_system, stored
from parcelgrid.llm.tokens import encoder, text_runs

#: Ids of a sequence, and sequences of a record batch.
LENGTH, BATCH = 2048, 256


class TokenWriter:
    """Writes one file; ids are added in turn, and the last sequence is padded."""

    def __init__(self, sink, dtype: pa.DataType):
        self.dtype, self.held, self.size = dtype, [], 0
        self.schema = pa.schema({"ids": pa.list_(dtype, LENGTH), "mask": pa.list_(pa.bool_(), LENGTH)})
        self.writer = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype.to_pandas_dtype()))
        self.size += len(ids)
        if self.size >= LENGTH * BATCH:
            ids = np.concatenate(self.held)
            whole = len(ids) // (LENGTH * BATCH) * LENGTH * BATCH
            for at in range(0, whole, LENGTH * BATCH):
                self._write(ids[at: at + LENGTH * BATCH], LENGTH * BATCH)
            self.held, self.size = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, used: int) -> None:
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < used)]
        self.writer.write_batch(pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(c, LENGTH) for c in columns], schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.held)
            self._write(np.append(ids, np.zeros(-len(ids) % LENGTH, ids.dtype)), len(ids))
        self.writer.close()


class TokenFile:
    """Random access to the ids of a file."""

    def __init__(self, source):
        self.reader = pa.ipc.open_file(source)
        self.at, self.ids = -1, np.zeros(0)

    def read(self, start: int, n: int) -> np.ndarray:
        """The ids [start, start + n)."""
        parts = []
        while n:
            batch, offset = divmod(start, LENGTH * BATCH)
            if batch != self.at:
                self.at, self.ids = batch, self.reader.get_batch(batch).column("ids").flatten().to_numpy()
            parts.append(self.ids[offset: offset + n])
            start, n = start + len(parts[-1]), n - len(parts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> DataFrame:
    """Write the ids of every row of ``docs`` (doc_id, text) in ascending order of doc_id, ``end_id`` after each document.

    Returns the index: doc_id, start (ids of all documents before it), n_tokens, file, place (of its first id in the
    file). Null and empty texts have only the end id; a null doc_id comes first, and rows that repeat a doc_id
    stand in the order of their texts. Files of failed tasks may stay in the folder; the index never names them.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    index = stored(ordered.mapInArrow(_write(tokenizer_file, folder, end_id), f"doc_id {kind}, n_tokens long, part int, file string, place long"), "index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("part")) - F.col("size")
    return index.join(parts.select("part", before.alias("before")), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "file", "place")


def _write(tokenizer_file: str, folder: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = encoder(tokenizer_file), TaskContext.get().partitionId()
        dtype = pa.uint16() if words.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        store, path = file_system(folder)
        store.create_dir(path)
        name = f"{part:06d}-{uuid.uuid4().hex}.arrow"
        place = 0
        with store.open_output_stream(f"{path}/{name}") as sink:
            writer = TokenWriter(sink, dtype)
            for batch in batches:
                counts = [np.zeros(0, np.int64)]
                for texts in text_runs(batch.column("text")):
                    ids, own = words.encode(texts, end_id)
                    writer.add(ids)
                    counts.append(own)
                sizes = np.concatenate(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes), pa.array(np.full(len(sizes), part, np.int32)),
                     pa.array([name] * len(sizes), pa.string()), pa.array(place + np.cumsum(sizes) - sizes)],
                    names=["doc_id", "n_tokens", "part", "file", "place"])
                place += int(sizes.sum())
            writer.close()
    return write


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read documents back: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit) of each row of the index."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        name, tokens = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, found = batch.slice(at, 500), []
                for file, place, n in zip(*(rows.column(c).to_pylist() for c in ("file", "place", "n_tokens")), strict=True):
                    if file != name:
                        name, tokens = file, TokenFile(store.open_input_file(f"{path}/{file}"))
                    found.append(tokens.read(place, n).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("start"), rows.column("n_tokens"), pa.array(found, pa.binary())],
                                                 names=["doc_id", "start", "n_tokens", "ids"])
    kind = index.schema["doc_id"].dataType.simpleString()
    return index.repartition("file").sortWithinPartitions("file", "place").mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids binary")
