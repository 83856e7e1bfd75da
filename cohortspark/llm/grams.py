"""Hashed word and character n-grams of whole texts, and labelled samples of them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.texts import gram_hashes, mix, owners, slices, span_hashes, window_hashes, word_bounds


@dataclass(frozen=True)
class GramSpec:
    """Which n-grams are hashed, and into how many buckets (a power of two) each
    size has. Characters are UTF-8 bytes, so grams follow word borders and any
    script alike. A word that repeats the one before it gives the same bigram
    whatever the word, so that runs of any word look alike."""

    words: tuple[int, ...]
    chars: tuple[int, ...]
    bits: int

    @property
    def families(self) -> int:
        return len(self.words) + len(self.chars)

    @property
    def buckets(self) -> int:
        return self.families << self.bits


def gram_buckets(data: np.ndarray, offsets: np.ndarray, spec: GramSpec) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each family: the bucket of every n-gram in text order, and how many
    come before each text."""
    starts, ends, first_word = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    families = [(gram_hashes(words, n), first_word, n) for n in spec.words]
    if 2 in spec.words:
        families[spec.words.index(2)][0][words[:-1] == words[1:]] = 0
    families += [(window_hashes(data, n), offsets, n) for n in spec.chars]
    for family, (hashes, first, size) in enumerate(families):
        inside = np.zeros(int(first[-1]) + 1, np.int64)
        for_text = np.repeat(first[1:], np.diff(first))
        whole = np.arange(len(for_text)) + size <= for_text
        inside[1:] = np.cumsum(whole)
        bucket = mix(hashes[whole[:len(hashes)]] + np.uint64(family)) >> np.uint64(64 - spec.bits)
        yield bucket.astype(np.int64) + (family << spec.bits), inside[first]


def mean_weights(data: np.ndarray, offsets: np.ndarray, spec: GramSpec, weights: np.ndarray) -> np.ndarray:
    """For each text and family, the mean weight of its n-grams (0 without any)
    and their number: an array of shape (2, families, texts)."""
    out = np.zeros((2, spec.families, len(offsets) - 1))
    for family, (bucket, before) in enumerate(gram_buckets(data, offsets, spec)):
        running = np.zeros(len(bucket) + 1)
        np.cumsum(weights[bucket], out=running[1:])
        out[1, family] = np.diff(before)
        out[0, family] = (running[before[1:]] - running[before[:-1]]) / np.maximum(1, out[1, family])
    return out


@dataclass
class LabelledGrams:
    """Labelled texts as sparse rows: ``counts`` of ``buckets`` from ``ends[i-1]``
    to ``ends[i]`` belong to text i. ``share`` is the share of label 1 among all
    labelled rows, not only the sampled ones."""

    labels: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    ends: np.ndarray
    share: float

    def row(self, i: int) -> slice:
        return slice(int(self.ends[i - 1]) if i else 0, int(self.ends[i]))


def labelled_grams(documents: DataFrame, labels: DataFrame, label: str, spec: GramSpec, per_label: int,
                   key: str = "doc_id", text: str = "text") -> LabelledGrams:
    """The n-grams of at most ``per_label`` texts of each label, 0 and 1.

    The sample is the rows with the smallest hashes of their key. Rows with a
    null label are left out.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    picked = [rows.filter(F.col("label") == v).orderBy(F.xxhash64("key"), "key").limit(per_label) for v in (0, 1)]
    texts = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
             .join(picked[0].union(picked[1]), "key").select("key", "label", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "text"):
            found = [(b, owners(before)) for b, before in gram_buckets(data, offsets, spec)]
            joined = np.concatenate([owner * spec.buckets + b for b, owner in found])
            distinct, counts = np.unique(joined, return_counts=True)
            ends = np.searchsorted(distinct // spec.buckets, np.arange(part.num_rows), side="right")
            buckets = (distinct % spec.buckets).astype("<i4")
            cut = list(zip([0, *ends[:-1]], ends))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("label"), pa.array([buckets[a:b].tobytes() for a, b in cut], pa.binary()),
                 pa.array([counts[a:b].astype("<f4").tobytes() for a, b in cut], pa.binary())],
                names=["key", "label", "buckets", "counts"])

    schema = texts.drop("text").schema.add("buckets", "binary").add("counts", "binary")
    table = texts.mapInArrow(count, schema).toArrow().sort_by("key")
    buckets = [np.frombuffer(b, "<i4") for b in table["buckets"].to_pylist()]
    counts = [np.frombuffer(b, "<f4") for b in table["counts"].to_pylist()]
    none = [np.zeros(0, np.int32)]
    return LabelledGrams(table["label"].to_numpy(), np.concatenate(buckets + none).astype(np.int64),
                         np.concatenate(counts + none), np.cumsum([len(b) for b in buckets], dtype=np.int64),
                         (totals.get(1, 0) + 1) / (sum(totals.values()) + 2))
