"""WARC archives: write pages as sorted, sharded, gzipped records and read them back.

The sorted page ids are cut into shards of equally many pages, so the same pages
give the same files whatever the cluster looks like. A shard rolls over to a further file
when its compressed size passes a limit. Each file is written under a temporary
name and renamed when it is complete; a manifest, written by Spark's own commit,
lists the files that count. A task that runs twice replaces its files by equal ones.

Of pages with equal payloads one record holds the payload (the page with the
largest id); the others are revisit records, which keep all headers and refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.llm.text import column_ref
from ledgerlint.session import fresh_path, materialize

#: Pages per shard, and compressed bytes after which a shard's file rolls.
SHARD_PAGES = 2000
FILE_BYTES = 64 << 20

#: Shards of pages with an id, at most; beyond that they hold more pages each. The
#: driver and every executor know the first id of each.
MOST_SHARDS = 1 << 20

#: Tasks that share out the files when archives are read.
MOST_READERS = 10_000

#: Number of the first shard of pages without an id.
_NAMELESS = 1 << 40

_GZIP_LEVEL = 3
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, shard long, records long, bytes long"
_RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long")
_BATCH_ROWS = 1000


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _one_line(value: str | None) -> str:
    """A header value whose control characters are percent-encoded."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value or "")


def make_record(page_id: int | None, url: str | None, payload: bytes, revisits: int | None = None) -> bytes:
    """One WARC/1.1 record; with ``revisits`` a revisit of that page's response.

    The HTTP headers state the payload's length, also in a revisit record,
    which leaves the payload itself out.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if revisits is None else http
    digest = payload_digest(payload)
    headers = {"WARC-Type": "response" if revisits is None else "revisit", "WARC-Record-ID": _record_id(page_id),
               "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": _one_line(url),
               "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
               "Page-ID": "" if page_id is None else str(page_id)}
    if revisits is not None:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(revisits),
                    "Refers-To-Page-ID": str(revisits)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an unpacked archive."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record is cut off")
        yield headers, block


def _store_of(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system that holds ``folder`` (a path or URI), and its path there."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    if folder.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), folder
    return pyarrow.fs.FileSystem.from_uri(folder)


class _ArchiveFile:
    """A file that gets its own name only once it is complete."""

    def __init__(self, store: pyarrow.fs.FileSystem, folder: str, shard: int, part: int):
        self.store, self.shard, self.part = store, shard, part
        self.name = f"pages-{shard:010d}-{part:05d}.warc.gz"
        self.path, self.draft = f"{folder}/{self.name}", f"{folder}/_draft-{uuid.uuid4().hex}"
        self.out, self.records, self.size = store.open_output_stream(self.draft, compression=None), 0, 0

    def add(self, record: bytes) -> None:
        member = zlib.compress(record, _GZIP_LEVEL, 31)
        self.out.write(member)
        self.records, self.size = self.records + 1, self.size + len(member)

    def commit(self) -> pa.RecordBatch:
        self.out.close()
        self.store.move(self.draft, self.path)
        return pa.RecordBatch.from_pydict({"file": [self.name], "shard": [self.shard],
                                           "records": [self.records], "bytes": [self.size]})


def shard_edges(ids: DataFrame, shard_pages: int) -> np.ndarray:
    """First id of every shard but the first, for the sorted ``id`` of all pages.

    The ids are sorted in ranges; where those are cut has no influence on the
    rank of an id, nor on the edges.
    """
    sorted_ids = materialize(ids.repartitionByRange("id").withColumn("part", F.spark_partition_id()))
    sizes = {r.part: r["count"] for r in sorted_ids.groupBy("part").count().collect()}
    if not sizes:
        return np.zeros(0, np.int64)
    shard_pages = max(shard_pages, -(-sum(sizes.values()) // MOST_SHARDS))
    parts = sorted(sizes)
    before = dict(zip(parts, np.cumsum([0, *[sizes[p] for p in parts[:-1]]]).tolist()))
    first = F.element_at(F.create_map(*[F.lit(v) for pair in before.items() for v in pair]), F.col("part"))
    rank = first + F.row_number().over(Window.partitionBy("part").orderBy("id")) - 1
    edges = sorted_ids.withColumn("rank", rank).where((F.col("rank") > 0) & (F.col("rank") % shard_pages == 0))
    return np.unique(np.array([r.id for r in edges.select("id").collect()], np.int64))


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url: str = "url",
                   payload: str = "html", shard_pages: int = SHARD_PAGES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` to archives in the new ``folder``; returns the manifest.

    A null payload is an empty one. Rows without an id form the last shards, dealt
    by their payloads, and are always responses; they are never referred to. Of rows that repeat both
    the id and the payload of a response, one is the response.
    """
    rows = pages.select(
        column_ref(id_column).cast("long").alias("id"), column_ref(url).cast("string").alias("url"),
        F.coalesce(column_ref(payload).cast("string"), F.lit("")).cast("binary").alias("payload"))

    # pages whose payload occurs again, from digests alone: counts are summed up before the shuffle
    digests = rows.select("id", F.sha1("payload").alias("digest")).where("id is not null")
    holders = digests.groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    repeats = digests.join(holders, "digest").select("id", "holder", "digest").distinct()

    edges = pages.sparkSession.sparkContext.broadcast(shard_edges(rows.select("id").where("id is not null"), shard_pages))

    @F.pandas_udf(T.LongType())
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges.value, ids.fillna(0).to_numpy(np.int64), side="right"))

    without_id = rows.where("id is null").count()
    nameless = F.lit(_NAMELESS) + F.pmod(F.xxhash64("digest", "url"), F.lit(without_id // shard_pages + 1))

    # these notes travel to the shards together with the pages, so page bodies are shuffled once
    nothing = F.lit(None)
    mixed = (repeats.select("id", nothing.cast("string").alias("url"), nothing.cast("binary").alias("payload"),
                            "holder", "digest")
             .unionByName(rows.select("*", nothing.cast("long").alias("holder"), F.sha1("payload").alias("digest")))
             .withColumn("shard", F.when(F.col("id").isNull(), nameless).otherwise(shard_of("id"))))
    ordered = mixed.repartition("shard").sortWithinPartitions(
        "shard", "id", "digest", F.col("holder").isNull(), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store_of(folder)
        store.create_dir(path, recursive=True)
        out, note = None, None
        for batch in batches:
            for page_id, link, body, holder, digest, shard in zip(*map(pa.Array.to_pylist, batch.columns)):
                if holder is not None:
                    note = [page_id, digest, holder, False]
                    continue
                if out is not None and (out.shard != shard or out.size >= file_bytes):
                    part = out.part + 1 if out.shard == shard else 0
                    yield out.commit()
                    out = _ArchiveFile(store, path, shard, part)
                out = out or _ArchiveFile(store, path, shard, 0)
                revisits = None
                if note is not None and note[:2] == [page_id, digest]:
                    # the holder's own first row is the response
                    revisits = note[2] if note[2] != page_id or note[3] else None
                    note[3] = True
                out.add(make_record(page_id, link, body, revisits))
        if out is not None:
            yield out.commit()

    manifest = ordered.mapInArrow(write, _MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives that ``manifest`` lists.

    Files are streamed, never held whole. Payload length and digest are those
    of the full payload; a response's are taken from its payload and must agree
    with its headers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store_of(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                found = []
                with store.open_input_stream(f"{path}/{name}", compression=None) as packed:
                    for headers, block in read_records(gzip.GzipFile(fileobj=packed)):
                        found.append(_describe(headers, block))
                        if len(found) == _BATCH_ROWS:
                            yield _as_batch(found)
                            found = []
                yield _as_batch(found)

    # with a stated number of partitions Spark does not merge them, however short the list is
    readers = min(max(manifest.count(), 1), MOST_READERS)
    return manifest.select("file").repartitionByRange(readers, "file").mapInArrow(read, _RECORDS)


def _describe(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its headers")
    number = lambda name: int(headers[name]) if headers.get(name) else None
    return (number("Page-ID"), headers["WARC-Target-URI"], size, digest, headers["WARC-Type"],
            number("Refers-To-Page-ID"))


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages under the shared work folder and read the records back."""
    folder = fresh_path(spark, "warc")
    manifest = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(manifest, folder)
