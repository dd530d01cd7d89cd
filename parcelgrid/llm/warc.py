"""Web archives (WARC 1.1) from a table of pages, and back, one chunk of a payload at a time.

Payloads travel as rows of (record, chunk number, bytes). Writers append chunks to a compressed archive as they come, and
readers hand them out with the digest of everything up to the chunk, so no task ever holds more of a record than one chunk.

A payload that occurs before is not stored again: the record revisits the first one.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from parcelgrid.llm.storage import file_system, stored

#: Bytes of a chunk.
CHUNK = 1 << 20
#: Smaller payloads are always stored.
LEAST_REVISITED = 100

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_CHUNKS = pa.schema({"record_id": pa.string(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "chunk": pa.int64(),
                     "data": pa.binary(), "payload_bytes": pa.int64(), "digest": pa.string(), "last": pa.bool_()})


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK) -> DataFrame:
    """(page_id, url, html) -> chunk rows of the records to write, with the size and SHA-256 of the whole payload.

    Of equal payloads of at least ``LEAST_REVISITED`` bytes, the one with the smallest page_id is a response; the others
    refer to it and carry no data. Rows that repeat that page_id are responses too.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.length("payload"))
    first = (rows.where(F.col("size") >= LEAST_REVISITED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "first"))
    rows = rows.join(first, "digest", "left").withColumn("first", F.when(F.col("page_id") != F.col("first"), F.col("first")))
    held = F.when(F.col("first").isNull(), F.col("size")).otherwise(0)
    return (rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(held / chunk_bytes).cast("int") - 1, F.lit(0)))))
            .select(F.col("page_id").cast("string").alias("record_id"), "url", F.col("first").cast("string").alias("refers_to"), "size", "digest", "chunk",
                    F.when(F.col("first").isNull(), F.expr(f"substring(payload, chunk * {chunk_bytes} + 1, {chunk_bytes})")).alias("data")))


def _header(lines: list[tuple[str, object]], first: str) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in lines if v is not None), "\r\n"]).encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Append the chunk rows of each task to an archive of its own in ``folder``; returns the names of the archives (file).

    A record's chunks must follow each other in their order, as ``payload_chunks`` gives them.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        store.create_dir(path)
        name, packer, n = f"{uuid.uuid4().hex}.warc.gz", None, 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as sink:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["chunk"] == 0:
                        if packer:
                            sink.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        packer, n = zlib.compressobj(6, wbits=31), n + 1
                        sink.write(packer.compress(_record_head(row, now)))
                    if row["data"]:
                        sink.write(packer.compress(row["data"]))
            if packer:
                sink.write(packer.compress(b"\r\n\r\n") + packer.flush())
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n])], names=["file", "n_records"])

    return stored(chunks.mapInArrow(write, "file string, n_records long").where("n_records > 0"), "archives").select("file")


def _record_head(row: dict, now: str) -> bytes:
    http = _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", row["size"])], "HTTP/1.1 200 OK")
    refers = row["refers_to"]
    return _header([
        ("WARC-Type", "response" if refers is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if row['record_id'] is None else row['record_id']}>"),
        ("WARC-Date", now),
        ("WARC-Target-URI", None if row["url"] is None else _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", row["url"])),
        ("WARC-Payload-Digest", f"sha256:{row['digest']}"),
        ("WARC-Refers-To", None if refers is None else f"<urn:page:{refers}>"),
        ("WARC-Profile", None if refers is None else _PROFILE),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(http) + (row["size"] if refers is None else 0)),
    ], "WARC/1.1") + http


def read_archives(files: DataFrame, folder: str, chunk_bytes: int = CHUNK) -> DataFrame:
    """The records of the archives (file) in ``folder`` as chunk rows.

    record_id, url, record_type, refers_to, chunk, data, payload_bytes and digest (both of the payload up to this chunk;
    for a revisit, of the payload that it refers to), last (true for a record's last chunk).
    """
    n = max(1, files.count())
    return files.repartition(n).mapInArrow(_read(folder, chunk_bytes), (
        "record_id string, url string, record_type string, refers_to string, chunk long, data binary, payload_bytes long, digest string, last boolean"))


def _read(folder: str, chunk_bytes: int) -> Callable:
    def fields(stream) -> dict[str, str]:
        found = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            found[name.lower()] = value.strip()
        return found

    def own_id(urn: str | None) -> str | None:
        return (urn or "").strip("<>").removeprefix("urn:page:") or None

    def records(stream) -> Iterator[dict]:
        while line := stream.readline():
            if not line.strip():
                continue  # the empty lines after a record
            head = fields(stream)
            start = stream.tell()
            stream.readline()  # the reply's status
            reply = fields(stream)
            left = int(head["content-length"]) - (stream.tell() - start)
            row = {"record_id": own_id(head.get("warc-record-id")), "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
                   "refers_to": own_id(head.get("warc-refers-to"))}
            if head["warc-type"] == "revisit":
                yield row | {"chunk": 0, "data": None, "payload_bytes": int(reply["content-length"]),
                             "digest": head["warc-payload-digest"].removeprefix("sha256:"), "last": True}
                continue
            digest, done, chunk = sha256(), 0, 0
            while chunk == 0 or left:
                data = stream.read(min(left, chunk_bytes))
                if not data and left:
                    raise EOFError(f"record {row['record_id']} is cut off")
                digest.update(data)
                done, left = done + len(data), left - len(data)
                yield row | {"chunk": chunk, "data": data, "payload_bytes": done, "digest": digest.hexdigest(), "last": not left}
                chunk += 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as source, gzip.GzipFile(fileobj=source) as stream:
                    rows, size = [], 0
                    for row in records(stream):
                        rows.append(row)
                        size += len(row["data"] or b"") + 500
                        if size >= 4 * chunk_bytes:
                            yield pa.RecordBatch.from_pylist(rows, _CHUNKS)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, _CHUNKS)
    return read
