"""Byte-level BPE ids of whole texts by a rank file, and the texts back.

A rank file lists a vocabulary's byte strings with their ids, lowest rank first
merged. The split pattern cuts a text into matches that are merged apart. Long
texts are first cut where every match must end, so that no call holds more than
a part of a text; the ids are those of the uncut text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from cohortspark.llm.texts import slices

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a text is cut at the next safe place.
PART_CHARS = 1 << 16

#: White space only begins a match, so one always ends before it.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])")


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Parts of about ``size`` characters whose ids, joined, are the text's."""
    at = 0
    while at < len(text):
        cut = _SAFE_CUT.search(text, at + size) if len(text) - at > size else None
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


_encodings: dict[tuple[str, str], object] = {}


def load_encoding(ranks: str, pattern: str):
    """The worker's encoding for a rank file, without special tokens."""
    if (ranks, pattern) not in _encodings:
        import tiktoken

        with open(ranks, "rb") as file:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        _encodings[ranks, pattern] = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
    return _encodings[ranks, pattern]


def encode_texts(documents: DataFrame, ranks: str, text: str = "text", ids: str = "ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace the column ``text`` by ``ids``, an array of token ids.

    Strings that name special tokens are ordinary text. A null or empty text has
    no ids; repeated rows stay. A column already named ``ids`` is replaced;
    others pass through. ``ranks`` is a path that every executor can open.
    """
    kept = [c for c in documents.columns if c not in (text, ids)]
    source = documents.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks, pattern)
        for rows, _, _ in slices(batches, "__text"):
            parts, ends = [np.zeros(0, np.int32)], [0]
            for value in rows.column("__text").to_pylist():
                found = [encoding.encode_to_numpy(part, disallowed_special=()) for part in text_parts(value or "")]
                parts += found
                ends.append(ends[-1] + sum(map(len, found)))
            values = pa.array(np.concatenate(parts).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(i) for i in range(len(kept))), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                names=[*kept, ids])

    return source.mapInArrow(run, StructType([*source.schema[:-1], StructField(ids, ArrayType(IntegerType()))]))


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the bytes that each row's ``ids`` stand for as ``decoded``.

    Bytes, not text: ids cut out of a text need not end at a character. Null
    ids give no bytes. A column already named ``decoded`` is replaced.
    """
    kept = [c for c in encoded.columns if c != decoded]
    source = encoded.select(*(F.col(f"`{c}`") for c in kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks, pattern)
        for rows in batches:
            column = rows.column(kept.index(ids))
            values = [encoding.decode_bytes(row.values.to_pylist() if row.is_valid else []) for row in column]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(values, pa.binary())], names=[*kept, decoded])

    return source.mapInArrow(run, StructType([*source.schema, StructField(decoded, BinaryType())]))
