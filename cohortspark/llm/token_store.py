"""Token ids of documents in binary shards with keyed access.

A shard holds the raw ids of its documents in ascending key order, followed by
an index: a minimal perfect hash gives each key a slot of its own, and the slot
stores a fingerprint of the key and where its ids lie. Finding a document takes
the same few reads in a shard of any size; a key that was never stored is told
by its fingerprint.

Layout, little-endian: the header (``HEADER``), ids, keys (int64, ascending),
displacements (int64 per bucket), then per slot fingerprints (uint32), first
ids (uint64) and lengths (uint64).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.files import commit_file, open_folder
from cohortspark.llm.texts import mix, slices
from cohortspark.llm.tokens import ENCODED_BYTES, encoder

MAGIC = 0x31534449
HEADER = np.dtype([("magic", "<u4"), ("id_bytes", "<u4"), ("documents", "<u8"), ("ids", "<u8"), ("buckets", "<u8")])
MANIFEST_SCHEMA = "file string, shard long, documents long, ids long, first_key long, last_key long"
#: Ids after which the next document starts a new shard.
ROLL_IDS = 16 << 20
_KEYS_PER_BUCKET = 4


def key_hashes(keys: np.ndarray) -> np.ndarray:
    """64-bit hashes of sorted keys; the n-th row of a repeated key hashes with n."""
    first = np.searchsorted(keys, keys, side="left")
    return mix(keys.astype(np.uint64) ^ mix((np.arange(len(keys)) - first).astype(np.uint64)))


def _slot(hashes: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    """The slot of each hash: a negative displacement names it directly."""
    moved = (mix(hashes ^ displacement.astype(np.uint64)) % np.uint64(n)).astype(np.int64)
    return np.where(displacement < 0, -displacement - 1, moved)


def perfect_hash(hashes: np.ndarray) -> np.ndarray:
    """Displacements per bucket that send distinct hashes to distinct slots
    0..n-1. Large buckets are placed first; single keys take the free slots."""
    n = len(hashes)
    buckets = max(1, n // _KEYS_PER_BUCKET)
    bucket = (hashes >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket.astype(np.int64), minlength=buckets)
    ends = np.cumsum(sizes)
    displacements, taken = np.zeros(buckets, np.int64), np.zeros(n, bool)
    by_size = np.argsort(-sizes, kind="stable")
    for b in by_size[sizes[by_size] > 1]:
        own, tried = hashes[order[ends[b] - sizes[b]:ends[b]]], 0
        while True:
            trial = np.arange(tried, tried + 64, dtype=np.int64)
            slots = np.sort(_slot(own[None, :], trial[:, None], n), axis=1)
            fits = ~taken[slots].any(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1)
            if fits.any():
                displacements[b] = trial[fits.argmax()]
                taken[slots[fits.argmax()]] = True
                break
            tried += 64
    alone = np.flatnonzero(sizes == 1)
    displacements[alone] = -np.flatnonzero(~taken) - 1
    return displacements


def shard_bytes(keys: np.ndarray, lengths: np.ndarray, ids: bytes, id_bytes: int) -> list[bytes]:
    """The parts of a shard file, in order."""
    hashes = key_hashes(keys)
    displacements = perfect_hash(hashes)
    slots = _slot(hashes, displacements[((hashes >> np.uint64(20)) % np.uint64(len(displacements))).astype(np.int64)], len(keys))
    prints, firsts, sizes = np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<u8"), np.zeros(len(keys), "<u8")
    prints[slots] = (hashes & np.uint64(0xFFFFFFFF)).astype("<u4")
    firsts[slots] = np.cumsum(lengths) - lengths
    sizes[slots] = lengths
    header = np.array([(MAGIC, id_bytes, len(keys), lengths.sum(), len(displacements))], HEADER)
    return [x.tobytes() for x in (header,)] + [ids] + [
        x.tobytes() for x in (keys.astype("<i8"), displacements.astype("<i8"), prints, firsts, sizes)]


class Shard:
    """An open shard file; reads its index once and ids on demand."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        head = np.frombuffer(stream.read(HEADER.itemsize), HEADER)[0]
        if head["magic"] != MAGIC:
            raise ValueError("not a token shard")
        self.width, n, self.total = int(head["id_bytes"]), int(head["documents"]), int(head["ids"])
        stream.seek(HEADER.itemsize + self.total * self.width)
        self.keys = np.frombuffer(stream.read(8 * n), "<i8")
        self.displacements = np.frombuffer(stream.read(8 * int(head["buckets"])), "<i8")
        self.prints = np.frombuffer(stream.read(4 * n), "<u4")
        self.firsts, self.sizes = (np.frombuffer(stream.read(8 * n), "<u8").astype(np.int64) for _ in range(2))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each key hash, or -1 where the key is not stored."""
        bucket = ((hashes >> np.uint64(20)) % np.uint64(len(self.displacements))).astype(np.int64)
        slots = _slot(hashes, self.displacements[bucket], len(self.keys))
        return np.where(self.prints[slots] == (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32), slots, -1)

    def read(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from the ``first`` one of the shard on."""
        self.stream.seek(HEADER.itemsize + first * self.width)
        return np.frombuffer(self.stream.read(count * self.width), f"<u{self.width}")

    def ids(self, key: int) -> np.ndarray | None:
        """The ids of one document, or None if the shard lacks it."""
        slot = int(self.find(key_hashes(np.array([key], np.int64)))[0])
        return None if slot < 0 else self.read(int(self.firsts[slot]), int(self.sizes[slot]))


def write_store(documents: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id",
                text: str = "text", id_bytes: int = 2, roll_ids: int = ROLL_IDS) -> DataFrame:
    """Encode every text, append ``end_id`` and write shards in key order.

    Returns the manifest (lazily), a row per shard. A null or empty text is the
    end id alone; repeated rows are stored each. Keys are integers, never null.
    ``id_bytes`` is 2 or 4 and must hold every id. Other columns are ignored.
    """
    rows = (documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .repartitionByRange("key").sortWithinPartitions("key"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        encode, part, made = encoder(tokenizer).encode_ended, TaskContext.get().partitionId(), []
        keys, lengths, ids, total = [], [], [], 0

        def close() -> None:
            name = f"part-{part:06d}-{len(made):06d}.ids"
            all_keys = np.concatenate(keys)
            parts = shard_bytes(all_keys, np.concatenate(lengths), b"".join(ids), id_bytes)
            commit_file(store, path, name, lambda out: [out.write(p) for p in parts])
            made.append((f"{folder}/{name}", (part << 32) + len(made), len(all_keys), total,
                         int(all_keys[0]), int(all_keys[-1])))

        for rows, _, _ in slices(batches, "text", ENCODED_BYTES):
            found, counts = encode(rows.column("text"), end_id)
            if int(found.max()) >> (8 * id_bytes):
                raise ValueError(f"an id does not fit in {id_bytes} bytes")
            keys.append(rows.column("key").to_numpy())
            lengths.append(counts)
            ids.append(found.astype(f"<u{id_bytes}").tobytes())
            total += len(found)
            if total >= roll_ids:
                close()
                keys, lengths, ids, total = [], [], [], 0
        if keys:
            close()
        if made:
            names = [f.split()[0] for f in MANIFEST_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names=names)

    return rows.mapInArrow(write, MANIFEST_SCHEMA)


def read_store(manifest: DataFrame) -> DataFrame:
    """Each stored document through its shard's index: ``doc_id``, ``start`` (ids
    of all documents before it), ``n_tokens`` and ``ids_crc32`` over its ids as
    little-endian unsigned 32-bit integers."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                folder, _, name = file.rpartition("/")
                store, path = open_folder(folder)
                with store.open_input_file(f"{path}/{name}") as stream:
                    shard = Shard(stream)
                    slots = shard.find(key_hashes(shard.keys))
                    if (slots < 0).any():
                        raise ValueError(f"{file}: a stored key is missing from the index")
                    firsts, sizes, sums = shard.firsts[slots], shard.sizes[slots], []
                    ids = shard.read(0, shard.total)
                    for first, size in zip(firsts, sizes):
                        sums.append(zlib.crc32(ids[first:first + size].astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.keys), pa.array(firsts + base), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # a task per shard; a count of its own keeps small rows from being merged
    return shards.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
