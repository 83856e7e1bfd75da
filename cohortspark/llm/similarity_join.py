"""Documents whose word n-grams overlap: a Jaccard join with several prefix filters.

If two sets are similar enough, then under any order of all n-grams they share
one among the first few of each. One order leaves many false candidates, so two
orders are used and a pair must pass both. An order starts with the n-grams of
its own part of the hash range, rarest first, and goes on with the others by
hash; common passages thus come late and bring no candidates.

1. Equal sets are one from here on (``sets``).
2. The first n-grams under each order are counted over all documents, and every
   document gets the counts of those it shares (``_prefixes``).
3. Documents that share such n-grams under both orders form groups (``_groups``).
4. Groups are compared exactly, in blocks of documents (``_links``).
5. Links are followed to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm import packed
from cohortspark.llm.components import connected_components
from cohortspark.llm.texts import ASCII_LOWER, gram_hashes, mix, slices, span_hashes, word_bounds
from cohortspark.session import Workspace

#: Orders of the prefix filter, and the share of n-grams that each counts first.
ORDERS, COUNTED_SHARE = 2, 0.25
#: An n-gram of more documents in one task counts as common everywhere.
COMMON_IN_TASK = 64
_COMMON = 1 << 40
#: Tasks' worth of parts that the copies of one text are dealt to.
COPY_PARTS = 16
#: Documents of a group that are compared with as many others at once.
BLOCK = 250
#: Columns of the comparison matrix at once.
_COLUMNS = 4096


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of each text, as hashes. A shorter text is
    one n-gram; a text without words has none."""
    low = ASCII_LOWER[data]
    starts, ends, first = word_bounds(low, offsets)
    words = span_hashes(low, starts, ends)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(gram_hashes(words[a:b], min(size, max(1, int(b - a)))))


def _prefix_length(n: int, percent: int) -> int:
    """How many first n-grams of a set hold one of any similar set."""
    return n - -(-percent * n // 100) + 1


def _sets(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and a digest of each set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "text"):
            counts, digests = [], []
            for grams in _shingles(data, offsets, size):
                counts.append(len(grams))
                digests.append(np.array([mix(grams).sum(), mix(grams ^ np.uint64(1)).sum()], np.uint64).tobytes())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary())],
                                             names=["doc_id", "n_shingles", "digest"])

    return texts.mapInArrow(run, "doc_id long, n_shingles long, digest binary")


def _prefixes(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``order`` and ``gram`` for the n-grams by which documents can
    meet: those in a document's prefix that another document has as well.

    A task counts n-grams of many of its own documents as common itself and
    sends other tasks one record about each, so no task gets all of a common
    n-gram's documents.
    """
    parts, spark = packed.receivers(texts.sparkSession), texts.sparkSession

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = np.uint64(int(COUNTED_SHARE * 2 ** 64))
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            gram, doc, spare = (np.concatenate(c) for c in zip(*held))
            held.clear()
            order = np.argsort(gram, kind="stable")
            gram, doc, spare = gram[order], doc[order], spare[order]
            starts, lengths = packed.runs(gram)
            common = np.repeat(lengths > COMMON_IN_TASK, lengths)
            told = starts[lengths > COMMON_IN_TASK]
            state = np.concatenate([common.astype(np.int8), np.full(len(told), 2, np.int8)])
            to = np.concatenate([np.where(common, mix(doc.astype(np.uint64)), mix(gram)), mix(gram[told])])
            gram, doc, spare = (np.concatenate([c, c[told]]) for c in (gram, doc, spare))
            return packed.deal(to, parts, gram=gram, doc=doc, spare=spare, state=state)

        waiting = 0
        for part, data, offsets in slices(batches, "text"):
            for doc, grams in zip(part.column("doc_id").to_numpy(), _shingles(data, offsets, size)):
                if not len(grams):
                    continue
                need = _prefix_length(len(grams), percent)
                for order in range(ORDERS):
                    place = mix(grams + np.uint64(order))
                    chosen = grams[place < limit]
                    spare = len(chosen) - need
                    if spare < 0:
                        rest = np.argsort(place)[len(chosen):need]
                        chosen, spare = np.concatenate([chosen, grams[rest]]), 0
                    tagged = (chosen << np.uint64(1)) | np.uint64(order)
                    held.append((tagged, np.full(len(chosen), doc), np.full(len(chosen), spare, np.int32)))
                    waiting += len(chosen)
            if waiting > packed.HELD:
                yield flush()
                waiting = 0
        if held:
            yield flush()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for got in packed.per_receiver(batches, gram="<u8", doc="<i8", spare="<i4", state="i1"):
            order = np.lexsort((got["gram"], got["state"] == 1))
            got = {f: v[order] for f, v in got.items()}
            settled = got["state"] == 1
            starts, lengths = packed.runs(got["gram"], settled)
            told = np.maximum.reduceat(got["state"], starts) > 0 if len(starts) else lengths > 0
            common = np.repeat(np.where(told, _COMMON, lengths), lengths)
            shared = (common > 1) & (got["state"] != 2)
            doc = got["doc"][shared]
            yield {"to": mix(doc.astype(np.uint64)), "gram": got["gram"][shared], "doc": doc,
                   "spare": got["spare"][shared], "common": common[shared].astype(np.int64)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed.deal_all(counted(batches), parts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for got in packed.per_receiver(batches, gram="<u8", doc="<i8", spare="<i4", common="<i8"):
            which = (got["gram"] & np.uint64(1)).astype(np.int64)
            order = np.lexsort((got["gram"], got["common"], which, got["doc"]))
            got, which = {f: v[order] for f, v in got.items()}, which[order]
            starts, lengths = packed.runs(got["doc"], which)
            rank = np.arange(len(order)) - np.repeat(starts, lengths)
            chosen = np.flatnonzero(rank < np.repeat(lengths - got["spare"][starts], lengths))
            yield pa.RecordBatch.from_arrays(
                [pa.array(got["doc"][chosen]), pa.array(which[chosen]), pa.array(got["gram"][chosen].view(np.int64))],
                names=["doc_id", "order", "gram"])

    sent = packed.to_receivers(texts.mapInArrow(send, packed.schema(["gram", "doc", "spare", "state"])))
    answered = packed.to_receivers(sent.mapInArrow(count, packed.schema(["gram", "doc", "spare", "common"])))
    return answered.mapInArrow(choose, "doc_id long, order long, gram long")


def _groups(prefixes: DataFrame, work: Workspace) -> DataFrame:
    """``group_id`` and ``doc_id``: any two documents that share a prefix n-gram
    under every order are in one group together."""
    label = F.col("doc_id")
    named = prefixes.withColumn("label", label)
    for _ in range(2):
        by_gram = named.groupBy("gram").agg(F.min("label").alias("group_id"), F.min("doc_id").alias("a"),
                                            F.max("doc_id").alias("b")).filter("a < b").select("gram", "group_id")
        met = prefixes.join(by_gram, "gram")
        named = met.join(met.groupBy("doc_id").agg(F.min("group_id").alias("label")), "doc_id").select(
            "doc_id", "order", "gram", "label")
    members = work.table(met.select("order", "group_id", "doc_id").distinct(), "members")
    sides = [members.filter(F.col("order") == k).select("doc_id", F.col("group_id").alias(f"group{k}")) for k in range(ORDERS)]
    both = sides[0]
    for side in sides[1:]:
        both = both.join(side, "doc_id")
    keys = [f"group{k}" for k in range(ORDERS)]
    kept = both.groupBy(*keys).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select(*keys)
    return both.join(kept, keys).select(F.col("group0").alias("group_id"), "doc_id").distinct()


def _block_links(documents: list[int], grams: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among a block's documents, as few as keep it connected."""
    sizes = np.array([len(g) for g in grams])
    owner = np.repeat(np.arange(len(grams)), sizes)
    distinct, column, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    useful = np.flatnonzero(times > 1)
    number = np.full(len(distinct), -1)
    number[useful] = np.arange(len(useful))
    column = number[column]
    overlap = np.zeros((len(grams), len(grams)), np.float32)
    for start in range(0, len(useful), _COLUMNS):
        inside = (column >= start) & (column < start + _COLUMNS)
        matrix = np.zeros((len(grams), _COLUMNS), np.float32)
        matrix[owner[inside], column[inside] - start] = 1
        overlap += matrix @ matrix.T
    overlap = overlap.astype(np.int64)
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    found, seen = [], np.zeros(len(grams), bool)
    for root in np.argsort(documents, kind="stable"):
        if seen[root]:
            continue
        seen[root], reached = True, [root]
        while reached:
            near = np.flatnonzero(linked[reached.pop()] & ~seen)
            seen[near] = True
            reached += near.tolist()
            found += [(documents[root], documents[i]) for i in near]
    return found


def _links(texts: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between similar documents that share a group; enough of
    them to connect whatever is connected. Groups are cut into blocks, and each
    pair of blocks is compared by itself, so no task holds a whole group."""
    sizes = groups.groupBy("group_id").count().select("group_id", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    placed = (groups.join(sizes, "group_id")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("doc_id", "group_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([g.tobytes() for g in _shingles(data, offsets, size)], pa.binary())],
                names=["doc_id", "grams"])

    def compare(table: pa.Table) -> pa.Table:
        grams = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
        found = _block_links(table["doc_id"].to_pylist(), grams, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    sets = texts.join(groups.select("doc_id").distinct(), "doc_id").select("doc_id", "text").mapInArrow(
        as_sets, "doc_id long, grams binary")
    return sets.join(placed, "doc_id").groupBy("group_id", "low", "high").applyInArrow(compare, "a long, b long")


def similar_documents(documents: DataFrame, work: Workspace, size: int = 5, percent: int = 80, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of distinct ``size``-word n-grams
    (letters A-Z in lower case) share at least ``percent`` per cent of their
    union. ``component_id`` is the smallest id reachable over links. A text with
    fewer words is one n-gram; a null, empty or blank text has none and is linked
    with nothing. Rows that repeat an id are one document. Other columns are
    ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = work.table(_sets(texts, size), "sets")
    # the copies of one text are spread over tasks, each of which is told the first
    firsts = (sets.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("first < last").select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))).alias("part")))
    parted = sets.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).cast("int"))
    named = work.table(parted.join(firsts, ["digest", "part"], "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "named")
    copies = named.filter("first != doc_id or n_shingles = 0").select("doc_id").distinct()
    distinct = texts.join(copies, "doc_id", "left_anti")
    prefixes = work.table(_prefixes(distinct, size, percent), "prefixes")
    groups = work.table(_groups(prefixes, work), "groups")
    links = work.table(_links(texts, groups, size, percent), "block-links")
    components = connected_components(links, work)
    return (named.join(components, named["first"] == components["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))
