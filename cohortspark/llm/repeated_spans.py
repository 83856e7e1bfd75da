"""Remove byte spans that an earlier document has too, by depth-limited radix sort.

Every position of a text starts a window of ``width`` bytes. Windows are sorted
by most-significant-digit passes of eight bytes, each pass only within the
groups that the last one left, and no deeper than the width: the groups of equal
windows at the end are exactly the repeated strings.

Most windows occur once, and those are kept out of the sort. A window is filed
under the smallest hash among its short substrings. Equal windows have equal
smallest hashes, so a window whose smallest hash no other document has is
unique. Neighbouring windows with the same smallest hash travel as one segment
of text to the task that sorts them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.llm import packed
from cohortspark.llm.texts import mix, slices, span_hashes, window_hashes
from cohortspark.session import Workspace

WIDTH = 50
#: Bytes of the short substrings by whose hashes windows are filed.
_PIECE = 20
_DIGIT = 8


def _window_keys(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest substring hash of every window, and which windows lie in one text."""
    piece = min(_PIECE, width)
    keys = window_hashes(data, piece)
    span, reach = 1, width - piece + 1
    while span < reach:
        step = min(span, reach - span)
        keys = np.minimum(keys[:-step], keys[step:]) if len(keys) > step else keys[:0]
        span += step
    text_end = np.repeat(offsets[1:], np.diff(offsets))[:len(keys)]
    return keys, np.arange(len(keys)) + width <= text_end


def _shared_keys(texts: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``keys``: a document's window keys that others have too.

    A task settles what its own documents share and asks about each other key
    once, so that a passage in many documents is no more work than any other.
    """
    parts = packed.receivers(texts.sparkSession)
    shared_schema = packed.schema(["key", "doc", "known"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0

        def flush() -> pa.RecordBatch:
            key, doc = (np.concatenate(c) for c in zip(*held))
            held.clear()
            order = np.argsort(key, kind="stable")
            key, doc = key[order], doc[order]
            starts, lengths = packed.runs(key)
            several = np.repeat(lengths > 1, lengths)
            # a key of several documents is known to be shared; one record tells other tasks
            told = starts[lengths > 1]
            to = np.concatenate([mix(key[~several]), mix(doc[several].astype(np.uint64)), mix(key[told])])
            return packed.deal(to, parts, key=np.concatenate([key[~several], key[several], key[told]]),
                               doc=np.concatenate([doc[~several], doc[several], doc[told]]),
                               known=np.repeat(np.array([0, 1, 2], np.int8), [np.sum(~several), np.sum(several), len(told)]))

        for part, data, offsets in slices(batches, "text"):
            keys, valid = _window_keys(data, offsets, width)
            for i, doc in enumerate(part.column("doc_id").to_numpy()):
                own = slice(int(offsets[i]), int(offsets[i + 1]))
                distinct = np.unique(keys[own][valid[own]])
                held.append((distinct, np.full(len(distinct), doc)))
                waiting += len(distinct)
            if waiting > packed.HELD:
                yield flush()
                held, waiting = [], 0
        if held:
            yield flush()

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for got in packed.per_receiver(batches, key="<u8", doc="<i8", known="i1"):
            settled, asked = got["known"] == 1, got["known"] != 1
            key, doc, known = (got[f][asked] for f in ("key", "doc", "known"))
            order = np.argsort(key, kind="stable")
            key, doc, known = key[order], doc[order], known[order]
            starts, lengths = packed.runs(key)
            found = np.repeat(lengths > 1, lengths) & (known == 0)
            key, doc = np.concatenate([got["key"][settled], key[found]]), np.concatenate([got["doc"][settled], doc[found]])
            yield {"to": mix(doc.astype(np.uint64)), "key": key, "doc": doc}

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed.deal_all(answers(batches), parts)

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for got in packed.per_receiver(batches, key="<u8", doc="<i8"):
            order = np.lexsort((got["key"], got["doc"]))
            key, doc = got["key"][order], got["doc"][order]
            starts, lengths = packed.runs(doc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[starts]), pa.array([key[a:a + n].tobytes() for a, n in zip(starts, lengths)], pa.binary())],
                names=["doc_id", "keys"])

    asked = packed.to_receivers(texts.mapInArrow(ask, shared_schema))
    return packed.to_receivers(asked.mapInArrow(answer, packed.schema(["key", "doc"]))).mapInArrow(
        by_document, "doc_id long, keys binary")


def equal_windows(text: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``text`` that occur more than once, and the group of each.

    One pass per digit, most significant first; a window that is alone in its
    group takes no part in later passes.
    """
    group = np.zeros(len(starts), np.int64)
    left = np.arange(len(starts))
    padded = np.concatenate([text, np.zeros(_DIGIT, np.uint8)])
    for at in range(0, width, _DIGIT):
        at = min(at, max(0, width - _DIGIT))
        digit = padded[starts[left][:, None] + np.arange(at, min(at + _DIGIT, width))]
        if digit.shape[1] < _DIGIT:
            digit = np.pad(digit, ((0, 0), (0, _DIGIT - digit.shape[1])))
        digit = np.ascontiguousarray(digit).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        _, lengths = packed.runs(group, digit)
        group = np.repeat(np.arange(len(lengths)), lengths)
        several = np.repeat(lengths > 1, lengths)
        left, group = left[several], group[several]
    return left, group


def _repeats(texts: DataFrame, shared: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``starts`` and ``counts``: runs of windows that a document with
    a smaller id has too."""
    parts = packed.receivers(texts.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0

        def flush() -> pa.RecordBatch:
            key, doc, start, count, content = (np.concatenate(c) for c in list(zip(*held))[:5])
            text = np.concatenate([h[5] for h in held])
            held.clear()
            size = count + width - 1
            at = np.cumsum(size) - size
            order = np.lexsort((doc, content))
            _, lengths = packed.runs(content[order])
            least = np.repeat(doc[order][np.cumsum(lengths) - lengths], lengths)
            known = np.zeros(len(doc), np.int8)
            known[order] = doc[order] > least
            # segments that an earlier document of this task has too are settled and need no text
            to = np.where(known == 1, mix(doc.astype(np.uint64)), mix(key))
            receiver = (to >> np.uint64(33)) % np.uint64(parts)
            order = np.argsort(receiver, kind="stable")
            sent = np.where(known[order] == 1, 0, size[order])
            letters, ends = text[packed.ragged(at[order], sent)], np.cumsum(sent)
            rows = packed.deal(to, parts, doc=doc, start=start, count=count, known=known)
            last = np.searchsorted(receiver[order], rows.column("receiver").to_numpy().astype(np.uint64), side="right") - 1
            cuts = np.concatenate([[0], ends[last]]) if len(ends) else np.zeros(1, np.int64)
            return pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array([letters[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                names=[*rows.schema.names, "text"])

        for part, data, offsets in slices(batches, "text"):
            keys, suspect = _window_keys(data, offsets, width)
            for i, known in enumerate(part.column("keys").to_pylist()):
                own, mine = slice(int(offsets[i]), int(offsets[i + 1])), np.frombuffer(known, "<u8")
                found = np.searchsorted(mine, keys[own]).clip(max=len(mine) - 1)
                suspect[own] &= mine[found] == keys[own]
            at = np.flatnonzero(suspect)
            if not len(at):
                continue
            owner = np.searchsorted(offsets, at, side="right") - 1
            first, count = packed.runs(at - np.arange(len(at)), keys[at], owner)
            begin = at[first]
            held.append((keys[begin], part.column("doc_id").to_numpy()[owner[first]], begin - offsets[owner[first]], count,
                         span_hashes(data, begin, begin + count + width - 1), data[packed.ragged(begin, count + width - 1)]))
            waiting += len(held[-1][-1])
            if waiting > 8 * packed.HELD:
                yield flush()
                held, waiting = [], 0
        if held:
            yield flush()

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for got in packed.per_receiver(batches, doc="<i8", start="<i8", count="<i8", known="i1", text="u1"):
            settled = got["known"] == 1
            doc, start, count = (got[f][~settled] for f in ("doc", "start", "count"))
            size = count + width - 1
            windows = packed.ragged(np.cumsum(size) - size, count)
            segment = np.repeat(np.arange(len(doc)), count)
            left, group = equal_windows(got["text"], windows, width)
            least = np.full(int(group.max(initial=-1)) + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, group, doc[segment[left]])
            at = np.sort(left[doc[segment[left]] > least[group]])
            first, counts = packed.runs(at - np.arange(len(at)), segment[at])
            begin = at[first]
            place = start[segment[begin]] + begin - (np.cumsum(count) - count)[segment[begin]]
            doc = np.concatenate([got["doc"][settled], doc[segment[begin]]])
            yield {"to": mix(doc.astype(np.uint64)), "doc": doc, "start": np.concatenate([got["start"][settled], place]),
                   "count": np.concatenate([got["count"][settled], counts])}

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed.deal_all(sorted_runs(batches), parts)

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for got in packed.per_receiver(batches, doc="<i8", start="<i8", count="<i8"):
            order = np.lexsort((got["start"], got["doc"]))
            doc, start, count = (got[f][order] for f in ("doc", "start", "count"))
            first, lengths = packed.runs(doc)
            cut = list(zip(first, first + lengths))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[first]), pa.array([start[a:b].tobytes() for a, b in cut], pa.binary()),
                 pa.array([count[a:b].tobytes() for a, b in cut], pa.binary())], names=["doc_id", "starts", "counts"])

    suspects = texts.join(shared, "doc_id").select("doc_id", "text", "keys")
    sent = packed.to_receivers(suspects.mapInArrow(send, packed.schema(["doc", "start", "count", "known", "text"])))
    sorted_ = packed.to_receivers(sent.mapInArrow(sort, packed.schema(["doc", "start", "count"])))
    return sorted_.mapInArrow(by_document, "doc_id long, starts binary, counts binary")


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted spans with those that touch or overlap joined."""
    reach = np.maximum.accumulate(ends)
    fresh = np.ones(len(starts), bool)
    fresh[1:] = starts[1:] > reach[:-1]
    return starts[fresh], reach[np.append(np.flatnonzero(fresh)[1:] - 1, len(starts) - 1)]


def _whole_characters(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans widened to the characters that they cut."""
    inner = np.append((text & 0xC0) == 0x80, False)
    for _ in range(3):
        begin, end = begin - inner[begin], end + inner[end]
    return _merge(begin, end)


def _joined(text: np.ndarray, begin: np.ndarray, end: np.ndarray, spaced: bool) -> bytes:
    """What lies outside the spans; ``spaced``, with white space between parts: a
    line break for a span that held one, else a space."""
    parts = [text[a:b].tobytes() for a, b in zip([0, *end], [*begin, len(text)])]
    if not spaced:
        return b"".join(parts)
    kept = b""
    for part, a, b in zip(parts, [0, *begin], [0, *end]):
        apart = not kept or not part or kept[-1:].isspace() or part[:1].isspace()
        kept += part if apart else (b"\n" if 10 in text[a:b] else b" ") + part
    return kept


def remove_repeats(documents: DataFrame, work: Workspace, width: int = WIDTH, key: str = "doc_id",
                   text: str = "text", kept_col: str = "kept", removed_col: str = "removed", as_text: bool = False) -> DataFrame:
    """Documents without the bytes that repeat an earlier document.

    A byte goes when it lies in a string of ``width`` bytes that also starts in
    a document with a smaller id; strings are judged on the texts as given and
    never cross documents. The text column is replaced by ``kept`` (binary: a
    cut may fall inside a character) and ``removed`` (an array of ``start`` and
    ``length``, in bytes of the given text). Other columns pass through, but for
    columns that already have these names (``kept_col``, ``removed_col``).
    With ``as_text`` what is left can be read as text: characters that a span cuts
    go whole, and white space parts the words beside it.

    A null text is empty; texts shorter than ``width`` stay whole. Rows that
    repeat an id are one document: they do not count as earlier than each other,
    and what is removed from one is removed from all at the same places.
    """
    texts = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    shared = work.table(_shared_keys(texts, width), "shared-keys")
    repeats = work.table(_repeats(texts, shared, width), "repeats")
    work.drop("shared-keys")

    kept = [c for c in documents.columns if c not in (text, kept_col, removed_col)]
    rows = (documents.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias("__text"), F.col(key).cast("long").alias("__id"))
            .join(repeats.select(F.col("doc_id").alias("__id"), F.col("starts").alias("__starts"), F.col("counts").alias("__counts")),
                  "__id", "left")
            .select(*(F.col(f"`{c}`") for c in kept), "__text", "__starts", "__counts"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "__text"):
            left, removed = [], []
            for i, (starts, counts) in enumerate(zip(part.column("__starts").to_pylist(), part.column("__counts").to_pylist())):
                whole = data[offsets[i]:offsets[i + 1]]
                if starts is None:
                    left.append(whole.tobytes())
                    removed.append([])
                    continue
                begin = np.frombuffer(starts, "<i8")
                begin, end = _merge(begin, np.minimum(begin + np.frombuffer(counts, "<i8") + width - 1, len(whole)))
                if as_text:
                    begin, end = _whole_characters(whole, begin, end)
                left.append(_joined(whole, begin, end, as_text))
                removed.append([{"start": a, "length": b - a} for a, b in zip(begin.tolist(), end.tolist())])
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-3], pa.array(left, pa.binary()), pa.array(removed, span)], names=[*kept, kept_col, removed_col])

    added = f"`{kept_col}` binary, `{removed_col}` array<struct<start: long, length: long>>"
    schema = StructType([rows.schema[c] for c in kept] + StructType.fromDDL(added).fields)
    return rows.mapInArrow(cut, schema)
