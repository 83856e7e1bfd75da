"""Best-fit packing of documents into sequences of a fixed length.

Packing looks at lengths only. The documents' pieces are counted by length, a
plan is made over those counts (at most one per possible length, whatever the
number of documents), and each piece then takes its planned place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import bisect
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.texts import slices
from cohortspark.llm.tokens import ENCODED_BYTES, encoder

SEQUENCE_LENGTH = 4096
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Encode each text, append ``end_id`` and cut what is longer than ``size``.

    A null or empty text is the end id alone; repeated rows give pieces each. The
    column ``ids`` is added only ``with_ids``.
    """
    schema = PIECE_SCHEMA + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode_ended
        for rows, _, _ in slices(batches, "text", ENCODED_BYTES):
            ids, counts = encode(rows.column("text"), end_id)
            found, first = [], 0
            for doc, count in zip(rows.column("key").to_pylist(), counts.tolist()):
                for piece, at in enumerate(range(0, count, size)):
                    length = min(size, count - at)
                    found.append((doc, piece, at, length, zlib.crc32(ids[first + at:first + at + length])))
                first += count
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
            if with_ids:
                ends = np.append(0, np.cumsum([row[3] for row in found]))
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Each step fills one sequence, starting with the longest length left and
    adding the longest that still fits, then repeats it as often as the counts
    allow. Returns rows (length, first rank, per sequence, first sequence,
    offset): from ``first rank`` on, ``per sequence`` pieces of that length lie
    side by side from ``offset`` on in each sequence from ``first sequence`` on.
    """
    left = {n: c for n, c in counts.items() if c}
    lengths = sorted(left)
    used = dict.fromkeys(lengths, 0)
    plan, sequence = [], 0
    while lengths:
        room, top, pattern = size, len(lengths), []
        while top and (top := bisect.bisect_right(lengths, room, 0, top)):
            length = lengths[top - 1]
            fit = min(room // length, left[length])
            pattern.append((length, fit, size - room))
            room -= fit * length
            top -= 1
        times = min(left[length] // fit for length, fit, _ in pattern)
        for length, fit, offset in pattern:
            plan.append((length, used[length], fit, sequence, offset))
            used[length] += fit * times
            left[length] -= fit * times
            if not left[length]:
                lengths.pop(bisect.bisect_left(lengths, length))
        sequence += times
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``PIECE_SCHEMA``; further
    columns pass through.

    ``pieces`` is a written table: it is read for the counts and again for the
    ranks. An empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    spread = max(1, math.isqrt(sum(counts.values())))
    plan = np.array(sorted(plan_sequences(counts, size)), np.int64).reshape(-1, 5)
    plan_keys = (plan[:, 0] << 48) + plan[:, 1]

    rows = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = (rows.groupBy("length", "share").count()
              .select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = (rows.withColumn("rank", F.row_number().over(within) - 1).join(shares, ["length", "share"])
              .select(*pieces.columns, (F.col("rank") + F.col("before")).alias("rank")))

    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = plan[np.searchsorted(plan_keys, (length << 48) + rank, side="right") - 1]
            turn = rank - row[:, 1]
            columns = batch.columns[:-1] + [pa.array(row[:, 3] + turn // row[:, 2]),
                                            pa.array(row[:, 4] + turn % row[:, 2] * length)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return ranked.mapInArrow(place, ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long"))
