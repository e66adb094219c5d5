"""Web archives of pages in seekable Zstandard bundles.

Pages become WARC records. Of equal payloads only the first is stored; the others refer to
it as revisits. A bundle is a series of Zstandard frames that decompress on their own,
followed by a table of their sizes in the published seekable format: any Zstandard tool
reads the whole bundle, and one record takes only the frame it lies in.

Bundles are written by the tasks that hold the pages, each under a name of its own. The
index is a table that Spark commits once, so a bundle left by a failed attempt is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import WorkTables, prepare

#: Bytes of records in a frame, and compressed bytes in a bundle, before the next is begun.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
#: Bytes of records that a reading task takes on average.
READ_BYTES = 64 << 20

#: Seekable format: a skippable frame with 8 bytes per frame and a footer of 9 bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id bigint, record_id string, bundle string, frame int, start bigint, bytes bigint"
RECORD = ("record_id string, page_id bigint, url string, record_type string, refers_to bigint, "
          "payload_digest string, payload_bytes bigint, payload binary")


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_number(name: str | None) -> int | None:
    digits = (name or "")[len("<urn:page:"):-1]
    return int(digits) if digits else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> tuple[str, bytes]:
    """Record id and bytes of a page; ``first`` is the page that a revisit refers to."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    block = HTTP_HEAD + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": record_id, "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Page-ID": page_name(page_id),
        "Page-Payload-Length": len(payload)}
    if first is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "Page-Refers-To": page_name(first)}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return record_id, head.encode() + block + b"\r\n\r\n"


def decode_records(data: bytes) -> Iterator[tuple]:
    """The records in ``data``, in the order of ``RECORD``. A response whose payload was altered raises an error."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(head["Content-Length"])
        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
        payload = data[data.index(b"\r\n\r\n", body) + 4:end] if kind == "response" else None
        if payload is not None and payload_digest(payload) != digest:
            raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
        yield (head["WARC-Record-ID"], page_number(head["Page-ID"]), head["WARC-Target-URI"] or None, kind,
               page_number(head.get("Page-Refers-To")), digest, int(head["Page-Payload-Length"]), payload)
        at = end + 4


class BundleWriter:
    """Writes one bundle frame by frame; ``places`` has the record ids with frame, offset and length."""

    def __init__(self, store: fs.FileSystem, path: str, frame_bytes: int):
        self.path, self.frame_bytes, self.places = path, frame_bytes, []
        self.out = store.open_output_stream(path, compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.frame, self.filled, self.written = [], 0, 0

    def add(self, page_id: int | None, record_id: str, record: bytes) -> None:
        self.places.append((page_id, record_id, self.path, len(self.sizes), self.filled, len(record)))
        self.frame.append(record)
        self.filled += len(record)
        if self.filled >= self.frame_bytes:
            self.end_frame()

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor().compress(b"".join(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), self.filled))
        self.written += len(packed)
        self.frame, self.filled = [], 0

    def close(self) -> list[tuple]:
        if self.frame:
            self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + FOOTER.pack(len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return self.places


class BundleReader:
    """Random access to the frames of a bundle by its seek table."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.file = store.open_input_file(path)
        size = self.file.size()
        frames, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * frames, size - FOOTER.size - 8 * frames)
        self.starts = [0]
        for packed, _ in struct.iter_unpack("<II", table):
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        start, end = self.starts[number:number + 2]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(end - start, start))


def batches_of(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def write_archive(pages: DataFrame, path: str, date: str, least_revisit: int = 0, frame_bytes: int = FRAME_BYTES,
                  bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as bundles in the folder ``path``; returns the index of all records.

    Among pages whose payloads are equal and have at least ``least_revisit`` bytes, the smallest
    id is stored and the others are revisits of it. A null page counts as empty, and a null id as
    larger than any other. Rows that repeat an id all get a record, and those with the smallest id
    are all stored. Other columns are ignored; an empty table gives an empty index.
    ``date`` is the time of the crawl, as in 2026-12-01T00:00:00Z.

    ``path`` must be a folder that all executors reach by pyarrow (local or shared disk, HDFS, S3, GCS).
    """
    tables = WorkTables(prepare(pages.sparkSession), "archive")
    body = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.when(F.octet_length(body) >= least_revisit, F.sha2(body, 256))
    pages = pages.select("page_id", "url", body.alias("body"), digest.alias("digest"))
    first = tables.put(pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                       .where("n > 1 AND digest IS NOT NULL AND first IS NOT NULL").select("digest", "first"))
    marked = pages.join(first, "digest", "left").select(
        "page_id", "url", "body", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))
    schema = arrow_schema(INDEX)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        bundle = None
        for batch in batches:
            for page_id, url, payload, first in zip(*batch.columns):
                if bundle is None:
                    bundle = BundleWriter(store, f"{folder}/{uuid.uuid4().hex}.warc.zst", frame_bytes)
                page_id = page_id.as_py()
                bundle.add(page_id, *encode_record(page_id, url.as_py(), payload.as_py(), first.as_py(), date))
                if bundle.written >= bundle_bytes:
                    yield from batches_of(bundle.close(), schema)
                    bundle = None
        if bundle:
            yield from batches_of(bundle.close(), schema)

    return tables.put(marked.mapInArrow(run, INDEX))


def read_records(index: DataFrame, path: str, whole: bool = False) -> DataFrame:
    """The records that ``index`` points to, read from the bundles in ``path``.

    Each frame that holds a wanted record is read once. With ``whole``, all records of those
    frames are returned, without cutting them out one by one.
    """
    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("start", "bytes")).alias("places"))
    if whole:
        frames = index.select("bundle", "frame").distinct().withColumn("places", F.lit(None))
    # The rows are tiny, but each stands for a frame: the tasks follow the bytes behind them.
    tasks = -(-(index.agg(F.sum("bytes")).first()[0] or 1) // READ_BYTES)
    schema = arrow_schema(RECORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(path)
        name = bundle = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name, bundle = row["bundle"], BundleReader(store, row["bundle"])
                data = bundle.frame(row["frame"])
                parts = [data] if row["places"] is None else [data[p["start"]:p["start"] + p["bytes"]] for p in row["places"]]
                yield from batches_of([r for part in parts for r in decode_records(part)], schema)

    return frames.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame").mapInArrow(run, RECORD)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the bundles back and list what each record says about its payload."""
    path = WorkTables(spark, "warc").root
    index = write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path, "2026-12-01T00:00:00Z")
    return (read_records(index, path, whole=True)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
