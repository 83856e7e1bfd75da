"""Numbers in packed columns: many small records shuffled as a few rows.

A task that has millions of short records for other tasks sorts them by
receiver and sends one row per receiver, with each field as one binary value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


#: Records that a task holds before it sends them.
HELD = 1_000_000


def receivers(spark: SparkSession) -> int:
    """How many receivers records are dealt to: some per shuffle partition, so
    that partitions stay even, and more with a larger cluster setting."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def schema(fields: Iterable[str]) -> str:
    """The schema of packed rows."""
    return "receiver int, " + ", ".join(f"{f} binary" for f in fields)


def deal(to: np.ndarray, parts: int, **fields: np.ndarray) -> pa.RecordBatch:
    """Records as one row per receiver; records with equal ``to`` have the same one."""
    to = ((to >> np.uint64(33)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(to, kind="stable")
    to = to[order]
    starts = np.flatnonzero(np.diff(to, prepend=-1))
    ends = np.append(starts[1:], len(to))
    columns = [pa.array(to[starts])]
    for values in fields.values():
        raw, width = values[order].tobytes(), values.itemsize
        columns.append(pa.array([raw[a * width:b * width] for a, b in zip(starts, ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["receiver", *fields])


def deal_all(records: Iterable[dict[str, np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Deal groups of records (field ``to`` and others) a task makes one after
    the other, several groups at once, so that rows stay few."""
    held: list[dict[str, np.ndarray]] = []
    waiting = 0
    for group in records:
        held.append(group)
        waiting += len(group["to"])
        if waiting > HELD:
            yield deal(**_joined(held), parts=parts)
            held, waiting = [], 0
    if waiting:
        yield deal(**_joined(held), parts=parts)


def _joined(groups: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {f: np.concatenate([g[f] for g in groups]) for f in groups[0]}


def gather(batches: Iterator[pa.RecordBatch], **kinds: str) -> dict[str, np.ndarray]:
    """All records of the packed rows in ``batches``, by field."""
    parts: dict[str, list[np.ndarray]] = {f: [] for f in kinds}
    for batch in batches:
        for field, kind in kinds.items():
            parts[field] += [np.frombuffer(v, kind) for v in batch.column(field).to_pylist()]
    return {f: np.concatenate([np.zeros(0, kinds[f]), *p]) for f, p in parts.items()}


def to_receivers(rows: DataFrame) -> DataFrame:
    """Send packed rows to their receivers."""
    return rows.repartition("receiver")


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted records: where each run of equal keys starts, and its length."""
    fresh = np.zeros(len(keys[0]), bool)
    fresh[:1] = True
    for key in keys:
        fresh[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(fresh)
    return starts, np.diff(np.append(starts, len(fresh)))


def per_receiver(batches: Iterator[pa.RecordBatch], **kinds: str) -> Iterator[dict[str, np.ndarray]]:
    """The records of one receiver after the other, so that a task unpacks no
    more than one receiver's share at a time."""
    rows: dict[int, list[pa.RecordBatch]] = {}
    for batch in batches:
        for i, receiver in enumerate(batch.column("receiver").to_pylist()):
            rows.setdefault(receiver, []).append(batch.slice(i, 1))
    while rows:
        yield gather(iter(rows.popitem()[1]), **kinds)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
