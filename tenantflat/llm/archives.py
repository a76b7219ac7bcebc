"""Write web pages to WARC archives from many tasks, and read them back.

The same pages always give the same files, byte for byte.  Pages are cut into shards by
ranges of page_id that hold about equal amounts of text, and each shard is written
by one task in the order of page_id.  A shard's archives roll over at a given
compressed size.  Every record is a gzip member of its own, with headers and digests
made anew from the payload.

Large payloads are stored once: of equal ones, the page with the largest
page_id has the response, and the others are "revisit" records that refer to it.

A task writes under a temporary name and renames the finished archive, so a task
that is lost leaves nothing that counts, and one that runs twice writes the same file.  The
manifest, written last, lists all archives; readers trust only the manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, functions as F

SHARD_BYTES = 128 << 20    # of payloads
ARCHIVE_BYTES = 32 << 20   # compressed
LEAST_SHARED = 1000        # bytes of a payload that is worth a revisit record
RANGES = 4096
CAPTURED = "2026-01-01T00:00:00Z"

MANIFEST = "archive string, shard int, records long, bytes long, sha256 string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload string")
_IDS = uuid.UUID("6f0f3a52-6f0c-5c36-9d6c-3a0c36b6f4c1")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_IDS, f'{page_id}/{digest}')}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str,
            refers_to: int | None, captured: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit with its HTTP header only."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": _record_id(page_id, digest), "WARC-Date": captured,
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page-ID": str(refers_to)}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", mtime=0)


class _Archive:
    """An archive under a temporary name until it is finished."""

    def __init__(self, folder: str, shard: int, part: int):
        self.shard, self.name = shard, f"pages-{shard:06d}-{part:04d}.warc.gz"
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.temporary = f"{self.folder}/_temporary/{self.name}.{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(self.temporary, compression=None)
        self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()

    def add(self, record: bytes) -> None:
        self.out.write(record)
        self.records += 1
        self.bytes += len(record)
        self.digest.update(record)

    def finish(self) -> pa.RecordBatch:
        self.out.close()
        final = f"{self.folder}/{self.name}"
        if self.files.get_file_info(final).type == fs.FileType.NotFound:
            self.files.move(self.temporary, final)
        else:  # from an earlier run of this task, with the same bytes
            self.files.delete_file(self.temporary)
        return pa.RecordBatch.from_pylist([{
            "archive": self.name, "shard": self.shard, "records": self.records,
            "bytes": self.bytes, "sha256": self.digest.hexdigest()}], pa.schema([
                ("archive", pa.string()), ("shard", pa.int32()), ("records", pa.int64()),
                ("bytes", pa.int64()), ("sha256", pa.string())]))


def _ranges(pages: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``range``: of page_ids, with about equally many in each wherever they lie.

    Borders are the page_ids with the smallest hashes, so the same pages always have the same.
    Pages without a page_id are dealt out by their content, to ranges below all others.
    """
    numbers = pages.where("page_id is not null").select("page_id").distinct()
    sample = numbers.orderBy(F.xxhash64("page_id"), "page_id").limit(RANGES).collect()
    borders = sorted({float(row.page_id) for row in sample}) or [0.0]
    buckets = Bucketizer(splits=[-math.inf, *borders, math.inf], inputCol="_number", outputCol="_bucket")

    def ranged(rows: DataFrame) -> DataFrame:
        numbered = rows.withColumn("_number", F.coalesce("page_id", F.lit(0)).cast("double"))
        dealt = -1 - F.pmod(F.xxhash64("url", "html"), F.lit(RANGES))
        return (buckets.transform(numbered).withColumn("range", F.when(F.col("page_id").isNull(), dealt)
                                                       .otherwise(F.col("_bucket").cast("long")))
                .drop("_number", "_bucket"))

    return ranged


def _shards(ranged: DataFrame, shard_bytes: int) -> list[tuple[int, int]]:
    """The shard of each range."""
    sizes = (ranged.groupBy("range").agg(F.sum(F.octet_length(F.coalesce("html", F.lit("")))).alias("bytes"))
             .orderBy("range").collect())
    shards, total = [], 0
    for row in sizes:
        shards.append((row.range, total // shard_bytes))
        total += row.bytes
    return shards


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES, captured: str = CAPTURED) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in the new ``folder``; the manifest.

    Null html is an empty payload; a null url has no target header.  Rows
    without a page_id come first and are always responses.  Repeated rows give
    repeated records.  An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    ranged = _ranges(pages)
    shards = _shards(ranged(pages), shard_bytes)
    of_range = spark.createDataFrame(shards, "range long, shard int")

    payload = F.coalesce("html", F.lit(""))
    large = (pages.where(F.octet_length(payload) >= LEAST_SHARED).where("page_id is not null")
             .select("page_id", F.sha1(F.encode(payload, "UTF-8")).alias("digest")))
    shared = (large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_least"))
              .where("refers_to != _least").drop("_least"))
    # Dealt out anew, so that a payload with very many pages can be split among tasks.
    revisits = large.join(shared.hint("rebalance"), "digest").where("page_id != refers_to").distinct()

    # What to refer to travels as rows of its own, just before the page, so pages are shuffled once.
    notes = revisits.select("page_id", F.lit(0).alias("kind"), F.col("digest").alias("url"),
                            F.lit(None).cast("string").alias("html"), "refers_to")
    rows = notes.unionByName(pages.select("page_id", F.lit(1).alias("kind"), "url", "html",
                                          F.lit(None).cast("long").alias("refers_to")))
    rows = (ranged(rows).join(F.broadcast(of_range), "range").drop("range")
            .repartitionById(max((s for _, s in shards), default=0) + 1, F.col("shard"))
            .sortWithinPartitions("shard", "page_id", "kind", "url", "html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, part, page, known = None, 0, None, {}
        for batch in batches:
            for start in range(0, len(batch), 256):
                for row in batch.slice(start, 256).to_pylist():
                    if row["page_id"] != page:
                        page, known = row["page_id"], {}
                    if row["kind"] == 0:
                        known[row["url"]] = row["refers_to"]
                        continue
                    if archive and (archive.shard != row["shard"] or archive.bytes >= archive_bytes):
                        part = part + 1 if archive.shard == row["shard"] else 0
                        yield archive.finish()
                        archive = None
                    archive = archive or _Archive(folder, row["shard"], part)
                    body = (row["html"] or "").encode()
                    digest = hashlib.sha1(body).hexdigest()
                    archive.add(_record(page, row["url"], body, digest, known.get(digest), captured))
        if archive:
            yield archive.finish()

    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(f"{path}/_temporary", recursive=True)
    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))


def _read(fields: dict[str, str], block: bytes, with_payload: bool) -> dict:
    header, _, payload = block.partition(b"\r\n\r\n")
    http = dict(x.split(": ", 1) for x in header.decode().split("\r\n")[1:])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    number = {k: int(fields[k]) if k in fields else None for k in ("Page-ID", "Refers-To-Page-ID")}
    return {"page_id": number["Page-ID"], "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": number["Refers-To-Page-ID"],
            "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
            "payload": payload.decode() if response and with_payload else None}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives that the manifest in ``folder`` lists.

    A task reads the archives of one shard as streams, one record at a time.  A response whose payload doesn't match its
    digest fails the read.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("archive", "shard")
    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(n, kinds[k]) for n, k in (x.split() for x in RECORDS.split(", "))])

    def read(batches):
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for fields, block in parse_records(stream):
                        rows.append(_read(fields, block, with_payload))
                        size += len(block) if with_payload else 200
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    last = manifest.agg(F.max("shard")).first()[0] or 0
    return manifest.repartitionById(last + 1, F.col("shard")).mapInArrow(read, RECORDS)
