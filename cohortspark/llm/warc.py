"""Web archives: a deterministic sharded WARC writer, and a reader.

Records are range-sorted by their key, so file names and contents depend on the
rows alone. Every record is a gzip member of its own; a file is closed once its
compressed size reaches the roll size. Tasks write under temporary names and
move complete files in place; the manifest of complete files is what a reader
starts from.

Records with equal payloads are stored once: the one with the smallest key is a
``response``, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.files import commit_file, open_folder

#: Compressed bytes after which the next record starts a new file.
ROLL_BYTES = 64 << 20
#: Shorter payloads are always stored in full.
REVISIT_MIN_BYTES = 100
#: Date of all records, unless given: output depends on the input alone.
RECORD_DATE = "2000-01-01T00:00:00Z"

MANIFEST_SCHEMA = "file string, records long, compressed_bytes long, first_key long, last_key long"
RECORD_SCHEMA = ("record_key long, target_uri string, record_type string, refers_to long, "
                 "payload_bytes long, payload_digest string, payload binary")

_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(key: int, url: str | None, payload: bytes | None, size: int, digest: str,
            refers_to: int | None, date: str) -> bytes:
    """One WARC record with fresh headers; ``payload`` is None for a revisit."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    block = http + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{key}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
               roll_bytes: int = ROLL_BYTES, date: str = RECORD_DATE) -> DataFrame:
    """Write a record per row of ``pages`` and return the manifest (lazily).

    A null payload is empty; a null URL leaves its header out. Repeated rows get
    a record each. ``key`` is an integer that is never null. Other columns are
    ignored. An empty table makes no files and an empty manifest.
    """
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), body.alias("payload"),
                        F.sha2(body, 256).alias("digest"))
    # revisits are found on keys and digests alone; each mark then travels to its
    # page by the same sort, so that payloads move once
    prints = rows.filter(F.length("payload") >= REVISIT_MIN_BYTES).select("key", "digest")
    firsts = (prints.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last"))
              .filter("first < last").select("digest", "first"))
    marks = prints.join(firsts, "digest").filter("first < key").select("key", "digest", "first").distinct()
    records = (rows.unionByName(marks, allowMissingColumns=True).repartitionByRange("key")
               .sortWithinPartitions("key", F.col("first").isNull(), "url", "digest"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        part, files = TaskContext.get().partitionId(), []
        members, keys, total = [], [], 0
        marked, firsts = None, {}

        def close() -> None:
            name = f"part-{part:06d}-{len(files):06d}.warc.gz"
            commit_file(store, path, name, lambda out: [out.write(m) for m in members])
            files.append((f"{folder}/{name}", len(keys), total, keys[0], keys[-1]))

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("key", "url", "payload", "digest", "first"))):
                own, address, body, digest, first = (v.as_py() for v in row)
                if own != marked:
                    marked, firsts = own, {}
                if first is not None:
                    firsts[digest] = first
                    continue
                refers = firsts.get(digest)
                members.append(gzip.compress(_record(own, address, body if refers is None else None, len(body), digest, refers, date), 6, mtime=0))
                keys.append(own)
                total += len(members[-1])
                if total >= roll_bytes:
                    close()
                    members, keys, total = [], [], 0
        if members:
            close()
        if files:
            names = [f.split()[0] for f in MANIFEST_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files)], names=names)

    return records.mapInArrow(write, MANIFEST_SCHEMA)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def records_of(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive as rows of ``RECORD_SCHEMA``; digests of
    stored payloads are computed again and must match."""
    def key(value: str) -> int:
        return int(value.strip("<>").rpartition(":")[2])

    with gzip.GzipFile(fileobj=stream) as plain:
        while plain.readline():
            head = _headers(plain)
            block = io.BytesIO(plain.read(int(head["content-length"])))
            plain.read(4)
            block.readline()
            size = int(_headers(block)["content-length"])
            digest = head["warc-payload-digest"].removeprefix("sha256:")
            payload = None
            if head["warc-type"] == "response":
                payload = block.read()
                if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record {head['warc-record-id']}")
            refers = head.get("warc-refers-to")
            yield (key(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"],
                   key(refers) if refers else None, size, digest, payload)


def read_warc(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the archives that a manifest lists, a row per record."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for file in batch.column(0).to_pylist():
                folder, _, name = file.rpartition("/")
                store, path = open_folder(folder)
                rows, held = [], 0
                with store.open_input_file(f"{path}/{name}") as stream:
                    for row in records_of(stream):
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += len(rows[-1][-1] or b"")
                        if len(rows) >= 1000 or held > 8 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    # a task per archive; a count of its own keeps small rows from being merged
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(read, RECORD_SCHEMA)
