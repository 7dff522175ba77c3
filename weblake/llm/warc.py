"""Web archives (WARC 1.1) written in shards, and read back.

Records are sorted by page and written in ranges of pages. Files are closed at
a compressed size, appear under their name only when complete, and count only
if the manifest lists them; a task that runs twice writes the same bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_BYTES = 16 << 20  # payload of a range of pages, about
FILE_BYTES = 8 << 20  # compressed size at which a file is closed
SAMPLED_PAGES = 20_000  # page ids, about, that the ranges are taken from
DATE = "2025-04-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, shard int, records long, bytes long"
_RECORD = "page_id long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, first: tuple[int | None] | None, number: int, date: str) -> bytes:
    """One compressed record: a response, or a revisit if ``first`` names the page it repeats."""
    digest = _digest(payload)
    name = "none" if page is None else str(page)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}", f"WARC-Record-ID: <urn:page:{name}:{digest}:{number}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{_digest(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f]", lambda x: f"%{ord(x[0]):02X}", url))
    if first:
        page = "none" if first[0] is None else str(first[0])
        lines += [f"WARC-Refers-To: <urn:page:{page}:{digest}:0>", f"WARC-Profile: {_PROFILE}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0)


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if re.match(r"\w+:", folder) else (fs.LocalFileSystem(), folder)


class _Shard:
    """Writes a shard's records to files that are closed at a compressed size."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.files, self.folder = _filesystem(folder)
        self.shard, self.limit, self.count = shard, file_bytes, 0
        self.out = None

    def add(self, data: bytes) -> Iterator[tuple[str, int, int, int]]:
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{self.count:04d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.files.open_output_stream(self.temporary, compression=None)
            self.records = self.size = 0
        self.out.write(data)
        self.records += 1
        self.size += len(data)
        if self.size >= self.limit:
            yield from self.close()

    def close(self) -> Iterator[tuple[str, int, int, int]]:
        if self.out is not None:
            self.out.close()
            self.files.move(self.temporary, f"{self.folder}/{self.name}")
            self.out = None
            self.count += 1
            yield self.name, self.shard, self.records, self.size


def write_warc(
    pages: DataFrame, folder: str, page: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0,
    date: str = DATE, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record for each page below ``folder`` (new, and shared by all machines).

    Of pages with equal payloads of ``least_bytes`` or more the one with the
    smallest id is a response and the others revisit it; of repeated rows the
    first is. Null payloads are empty, null ids come last. Returns the manifest.
    """
    spark = pages.sparkSession
    place = F.coalesce(F.col(page).cast("long"), F.lit(2**63 - 1))
    rows = pages.select(
        place.alias("place"), F.col(page).cast("long").alias("page"), F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"),
    )
    light = rows.select("place", "page", F.sha1("payload").alias("content"), F.octet_length("payload").alias("size"))
    total, count = light.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    # Which ids are sampled depends on the ids alone, so ranges are the same in every run.
    kept = F.pmod(F.xxhash64("place"), F.lit(max(count, 1))) < SAMPLED_PAGES
    sample = sorted(x for (x,) in light.where(kept).select("place").distinct().collect())
    shards = min(total // shard_bytes + 1, len(sample) + 1)
    bounds = sorted({float(sample[i * len(sample) // shards]) for i in range(1, shards)})
    splits = [float("-inf"), *bounds, float("inf")]
    repeated = light.where(F.col("size") >= least_bytes).groupBy("content").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    marks = light.join(repeated.where("n > 1"), "content").select("place", "content", "first").distinct()
    both = rows.withColumn("content", F.sha1("payload")).unionByName(marks, allowMissingColumns=True)
    both = both.withColumn("at", F.col("place").cast("double"))
    if len(splits) > 2:
        both = Bucketizer(splits=splits, inputCol="at", outputCol="shard").transform(both)
    else:
        both = both.withColumn("shard", F.lit(0.0))
    both = both.withColumn("shard", F.col("shard").cast("int")).repartitionById(len(splits) - 1, F.col("shard"))
    # A page's marks come before its payloads.
    both = both.select("shard", "place", "page", "url", "payload", "content", "first").sortWithinPartitions(
        "shard", "place", F.col("first").isNull(), "content", "url"
    )
    target, _ = _filesystem(folder)
    target.create_dir(_filesystem(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, at, firsts, seen, done = None, None, {}, {}, []
        for batch in batches:
            for i in range(len(batch)):
                number, place, page_id, uri, payload, content, first = (batch[k][i].as_py() for k in range(7))
                if shard is None or shard.shard != number:
                    done += shard.close() if shard else []
                    shard = _Shard(folder, number, file_bytes)
                if place != at:
                    at, firsts, seen = place, {}, {}
                if first is not None:
                    firsts[content] = first
                    continue
                times = seen.get(content, 0)
                seen[content] = times + 1
                original = firsts.get(content)
                again = original is not None and (original != place or times > 0)
                refers = ((None if original == 2**63 - 1 else original),) if again else None
                done += shard.add(record(page_id, uri, payload, refers, times, date))
        done += shard.close() if shard else []
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "shard", "records", "bytes"), x, strict=True)) for x in done], schema=manifest)

    manifest = pa.schema([("file", pa.string()), ("shard", pa.int32()), ("records", pa.int64()), ("bytes", pa.int64())])
    both.mapInArrow(write, _MANIFEST).write.json(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST).json(f"{folder}/manifest")


def _records(stream) -> Iterator[dict]:
    while line := stream.readline():
        if not line.strip():
            continue
        header = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            header[name.lower()] = value
        left = int(header["content-length"])
        block = stream.read(left)
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = header["warc-payload-digest"].removeprefix("sha1:")
        if header["warc-block-digest"] != f"sha1:{_digest(block)}":
            raise ValueError(f"damaged record {header['warc-record-id']}")
        ids = [header.get(x, "::none").split(":")[2] for x in ("warc-record-id", "warc-refers-to")]
        page, first = (None if x == "none" else int(x) for x in ids)
        uri = header.get("warc-target-uri")
        yield {
            "page_id": page, "uri": uri and re.sub("%([0-9A-F]{2})", lambda x: chr(int(x[1], 16)) if int(x[1], 16) in (*range(33), 37, 127) else x[0], uri),
            "record_type": header["warc-type"], "refers_to": first,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "payload": payload if header["warc-type"] == "response" else None,
        }


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the files that the manifest lists; revisits have no payload."""
    listed = spark.read.schema(_MANIFEST).json(f"{folder}/manifest")
    files = max(1, listed.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, base = _filesystem(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with source.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    rows, size = [], 0
                    for row in _records(stream):
                        size += len(row["payload"] or b"") + 200
                        rows.append(row if payloads else row | {"payload": None})
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])
    return listed.select("file").repartition(files).mapInArrow(read, _RECORD)
