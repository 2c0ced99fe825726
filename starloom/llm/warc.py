"""WARC archives written in parallel, and an index that finds single records in them.

Each task writes archives of its own and returns one index entry per record:
archive, offset, length, URL and payload digest. Readers select entries first.
Entries are then sorted by place, and neighbouring byte ranges are read
together, so that a few records cost a few small reads and all records cost one
pass. An entry only ever names a finished archive; what a lost task had written
is not in the index.

Every record is a gzip member of its own. A payload that occurs several times
is stored once, by the page with the smallest id, and revisited by the others.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read_table
from starloom.session import delete_at_end, scratch_path, staged

COMPRESSION = 1
SAME_READ_GAP = 1 << 16
LONGEST_READ = 1 << 23
#: Bytes of archive that one task reads at most, about, and the pieces that are dealt to tasks.
TASK_BYTES = 1 << 28
PIECE_BYTES = 1 << 21
#: Payloads whose pages stay where they are when they learn which page is their response.
COMMON_PAYLOADS = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, archive string, offset long, length long, payload_digest string, record_type string"
_RECORD_ID = re.compile(rb"<urn:page:(-?\d*):(\w+)>")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder on shared storage."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None, revisits: bool, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to page ``first_id``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    own_id = _record_id(page_id, digest)
    address = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url) if url else own_id[1:-1]
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisits else 'response'}", f"WARC-Record-ID: {own_id}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
    ]
    if revisits:
        lines += [f"WARC-Refers-To: {_record_id(first_id, digest)}", f"WARC-Profile: {PROFILE}"]
    block = http if revisits else http + payload
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """What one record says: page_id, record_type, refers_to, and length, digest and bytes of its payload.

    Length and digest are those of the bytes read; a revisit states its payload's.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    block = block[: int(fields[b"Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page_id = _RECORD_ID.fullmatch(fields[b"WARC-Record-ID"])[1]
    found = {"page_id": int(page_id) if page_id else None, "record_type": fields[b"WARC-Type"].decode()}
    if found["record_type"] == "revisit":
        refers_to = _RECORD_ID.fullmatch(fields[b"WARC-Refers-To"])[1]
        digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:").decode()
        return found | {"refers_to": int(refers_to), "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": digest, "payload": None}
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    return found | {"refers_to": None, "payload_bytes": len(payload), "payload_digest": digest, "payload": payload}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as archives in a new ``folder`` and return their index.

    A null html is an empty payload. Of the pages with equal payloads those with
    the smallest page_id are responses and the others, null ids included, revisit
    them; if no page has an id, all are responses. The index is stored in the
    folder as well. An empty table gives an empty index and no archive.

    Pages learn of their response by a join on the digest. The most common payloads
    are joined by broadcast, so that no task gets all pages of one of them.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        archive, offset = None, 0
        try:
            for batch in batches:
                entries = []
                for row in zip(*(batch.column(k).to_pylist() for k in range(6))):
                    page_id, url, payload, sha1, first_id, revisits = row
                    if archive is None:
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        archive = store.open_output_stream(f"{path}/{name}", compression=None)
                    digest = b32encode(bytes.fromhex(sha1)).decode()
                    member = gzip.compress(record(page_id, url, payload, digest, first_id, revisits, date), COMPRESSION, mtime=0)
                    archive.write(member)
                    entries.append((page_id, url, name, offset, len(member), digest, "revisit" if revisits else "response"))
                    offset += len(member)
                yield pa.RecordBatch.from_pylist([dict(zip(index_schema.names, e)) for e in entries], index_schema)
        finally:
            if archive is not None:
                archive.close()

    index_schema = pa.schema([
        (name, pa.int64() if kind == "long" else pa.string()) for name, kind in (field.split() for field in INDEX.split(", "))
    ])
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    several = digested.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1")
    several = staged(several, "payloads")
    common = several.orderBy(F.desc("pages"), "sha1").limit(COMMON_PAYLOADS).select("sha1", F.col("first_id").alias("common_id"), F.lit(True).alias("common"))
    spread = F.when(F.col("common"), F.xxhash64("page_id", "url").cast("string")).otherwise(F.col("sha1"))
    others = several.select(F.col("sha1").alias("place"), "first_id")
    linked = digested.join(F.broadcast(common), "sha1", "left").withColumn("place", spread).join(others, "place", "left").select(
        "page_id", "url", "payload", "sha1", F.coalesce("common_id", "first_id").alias("first_id"),
    ).select(
        "page_id", "url", "payload", "sha1", "first_id",
        (F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))).alias("revisits"),
    )
    linked.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def dealt_places(index: DataFrame) -> DataFrame:
    """archive, offset and length of the index entries, sorted by place in partitions of about equal bytes.

    Partitions follow the size of the records, not that of the far smaller index.
    There are enough of them for all cores if every one gets at least a piece.
    """
    places = index.select("archive", "offset", "length")
    size = places.agg(F.sum("length")).first()[0] or 0
    cores = index.sparkSession.sparkContext.defaultParallelism
    parts = max(1, math.ceil(size / TASK_BYTES), min(cores, math.ceil(size / PIECE_BYTES)))
    dealt = places.repartition(parts, "archive", F.expr(f"offset div {PIECE_BYTES}"))
    return dealt.sortWithinPartitions("archive", "offset")


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that the index entries name, read from the archives in ``folder``; none for an empty index."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * payloads
    kinds = {"payload_digest": "string", "record_type": "string", "payload": "binary"}
    arrow = {"string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, arrow.get(kinds.get(n), pa.int64())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for batch in batches:
            places = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            for archive, start, length, group in _joined_ranges(places):
                with store.open_input_file(f"{path}/{archive}") as file:
                    data = file.read_at(length, start)
                found = [parsed(gzip.decompress(data[a - start : a - start + n])) for a, n in group]
                yield pa.RecordBatch.from_pylist([{n: f[n] for n in names} for f in found], schema)

    return dealt_places(index).mapInArrow(read, ", ".join(f"{n} {kinds.get(n, 'long')}" for n in names))


def _joined_ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Sorted places as reads (archive, start, length) with the records in each."""
    group: list[tuple[int, int]] = []
    of, start, end = "", 0, 0
    for archive, offset, length in places:
        if group and (archive != of or offset > end + SAME_READ_GAP or offset + length > start + LONGEST_READ):
            yield of, start, end - start, group
            group = []
        if not group:
            of, start = archive, offset
        group.append((offset, length))
        end = offset + length
    if group:
        yield of, start, end - start, group


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back through the index."""
    archives = scratch_path(spark, "archives")
    index = write_archives(read_table(spark, folder, "pages"), archives)
    delete_at_end(spark, archives)
    return read_records(index, archives, payloads=False)
