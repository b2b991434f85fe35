"""A deterministic, sharded WARC writer and its reader.

Pages are sorted by their ids and cut into shards of about equal size. A shard's records go to
numbered files, each a row of gzip members that is closed once it has reached a compressed size.
Record ids, headers and digests follow from the content alone, so a run over equal input
writes equal files. Of pages with equal payloads the one with the smallest id is stored
whole, as a response; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.files import Output, in_shards, one_task_per_file, open_folder
from ordersight.llm.storage import fresh_dir, read_input

# Payload bytes of a shard, and the compressed bytes after which one of its files is closed.
SHARD_BYTES = 64 << 20
FILE_BYTES = 64 << 20
WARC_DATE = "2020-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _one_line(text: str | None) -> str:
    return "".join((text or "").splitlines())


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None = None) -> bytes:
    """One compressed WARC record; with ``first_id``, a revisit of that page's equal payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id, digest)}",
        f"WARC-Date: {WARC_DATE}", f"WARC-Target-URI: {_one_line(url)}", f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if page_id is not None:
        headers.append(f"X-Page-ID: {page_id}")
    if first_id is not None:
        headers += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_record_id(first_id, digest)}", f"X-Refers-To-Page-ID: {first_id}"]
    return gzip.compress("\r\n".join([*headers, "", ""]).encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of each record of an uncompressed stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record is cut short")
        yield headers, block


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Rows come in order of shard and page id, the notes on where a page's payloads are stored before the page."""
    output, shard, part, count, noted, firsts = None, None, 0, 0, None, {}

    def finished() -> pa.RecordBatch:
        output.commit()
        return pa.record_batch({"name": [name], "records": [count], "bytes": [output.size]})

    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("shard", "page_id", "first_id", "digest", "is_page", "url", "html")), strict=True):
            own, page_id, first_id, digest, is_page, url, html = row
            if page_id != noted:
                noted, firsts = page_id, {}
            if not is_page:
                firsts[digest] = first_id
                continue
            if output and (own != shard or output.size >= FILE_BYTES):
                yield finished()
                output, part = None, part + 1 if own == shard else 0
            if output is None:
                shard, count, name = own, 0, f"pages-{own:012d}-{part:05d}.warc.gz"
                output = Output(folder, name)
            payload = (html or "").encode()
            output.write(record(page_id, url, payload, firsts.get(hashlib.sha1(payload).hexdigest()) if firsts else None))
            count += 1
    if output:
        yield finished()


def write_warc(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC files and return the manifest ``(name, records, bytes)``.

    A null html is an empty payload and a null url an empty target. Rows without
    ``page_id`` are responses that no other page refers to. Rows that repeat a ``page_id`` are
    all written, each by its own payload. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    digests = pages.where("page_id is not null").select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where("first_id < last_id")
    notes = digests.join(firsts, "digest").where("page_id <> first_id").select("page_id", "first_id", "digest").distinct()
    # The notes travel with the pages, which are so shuffled once.
    rows = pages.select(
        "page_id", F.lit(None).cast("long").alias("first_id"), F.lit(None).cast("string").alias("digest"), F.lit(True).alias("is_page"), "url", "html").unionByName(
        notes.withColumn("is_page", F.lit(False)), allowMissingColumns=True)
    sizes = pages.select("page_id", F.coalesce(F.octet_length("html"), F.lit(0)).alias("size"))
    manifest = in_shards(rows, "page_id", sizes, shard_bytes, "is_page", "url", "html").mapInArrow(
        lambda batches: _write(batches, folder), "name string, records long, bytes long")
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = open_folder(folder)
    for batch in batches:
        for name in batch["name"].to_pylist():
            rows = []
            with files.open_input_stream(f"{root}/{name}", compression=None) as stream, gzip.open(stream) as text:
                for headers, block in records(text):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
                    size = len(payload)
                    if kind == "revisit":
                        size = int(http.rpartition(b"Content-Length: ")[2])
                    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{name}: the payload of {headers['warc-record-id']} does not match its digest")
                    page, first = headers.get("x-page-id"), headers.get("x-refers-to-page-id")
                    rows.append((page and int(page), size, digest, kind, first and int(first)))
            columns = list(zip(*rows, strict=True))
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of every record in the files."""
    return one_task_per_file(manifest.select("name")).mapInArrow(
        lambda batches: _read(batches, folder),
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    folder = fresh_dir(spark, "warc")
    return read_warc(write_warc(read_input(spark, base_dir, "pages"), folder), folder)
