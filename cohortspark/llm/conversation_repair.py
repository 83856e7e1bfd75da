"""Repair the structure of conversations with the fewest, cheapest edits.

A sound conversation has an optional system turn and then user and assistant
turns in alternation, or no turns at all. Blank and repeated turns are deleted;
others are kept, given another role or deleted, and missing turns are inserted
without text. An item "the turns before this one are repaired and the last kept
role is r" follows from another by one edit, which adds its cost and letter.
Items leave an agenda in the order of (cost, letters), as in Knuth's algorithm
for lightest derivations: no edit makes either smaller, so an item is final when
it leaves.

Long conversations are repaired in blocks: for each role before a block and each
role at its end the lightest edits are found, in any task, and a conversation
joins the results of its blocks. Only letters meet there, never texts.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.session import Workspace

KEEP_COST, ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 4, 3, 3
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Turns of a block; a block's rows are consecutive.
BLOCK_BITS = 8
#: Role initials that may follow each other; one alone may come first.
_MAY_BEGIN, _MAY_FOLLOW = frozenset("su"), frozenset(("su", "ua", "au"))
#: Roles before a block ("" before the first turn), and those a repair may end with.
_STATES, _FINAL = ("", "s", "u", "a"), ("", "a")
_WAYS = "ways array<struct<enter string, leave string, cost long, audit string, edits string>>"

_FOUND = "cost long, audit string, edits array<struct<block long, edits string>>"


def _follows(before: str, role: str) -> bool:
    return before + role in _MAY_FOLLOW if before else role in _MAY_BEGIN


def lightest_edits(turns: list[tuple[str, int]], enter: str) -> dict[str, tuple[int, str, str]]:
    """The lightest repair of consecutive turns (role initial, fault) after the
    role ``enter``: for every role it can end with, its cost, its letters (K keep,
    R change the role, D delete, I insert) and the same with the role given:
    U or A for a changed role, u or a for an inserted turn."""
    agenda, final, ends = [(0, "", "", 0, enter)], set(), {}
    while agenda:
        cost, audit, edits, at, before = heapq.heappop(agenda)
        if (at, before) in final:
            continue
        final.add((at, before))

        def derive(extra: int, letter: str, edit: str, row: int, role: str) -> None:
            heapq.heappush(agenda, (cost + extra, audit + letter, edits + edit, row, role))

        for role in "ua":
            if _follows(before, role):
                derive(INSERT_COST, "I", role, at, role)
        if at == len(turns):
            ends[before] = (cost, audit, edits)
            continue
        initial, fault = turns[at]
        derive(DELETE_COST, "D", "D", at + 1, before)
        if fault in (BLANK, DUPLICATE):
            continue
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial and _follows(before, initial):
            derive(KEEP_COST + extra, "K", "K", at + 1, initial)
        for role in "ua":
            if _follows(before, role):
                derive(ROLE_COST + extra, "R", role.upper(), at + 1, role)
    return ends


def _block_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the turns of each block by its lightest edits."""
    kind = pa.list_(pa.struct([("enter", pa.string()), ("leave", pa.string()), ("cost", pa.int64()),
                               ("audit", pa.string()), ("edits", pa.string())]))
    for batch in batches:
        ways = []
        for first, turns in zip(batch.column("is_first").to_pylist(), batch.column("turns").to_pylist()):
            rows = [(t["initial"], t["fault"]) for t in turns]
            ways.append([{"enter": enter, "leave": leave, "cost": cost, "audit": audit, "edits": edits}
                         for enter in _STATES[:1 if first else None]
                         for leave, (cost, audit, edits) in lightest_edits(rows, enter).items()])
        names = batch.schema.names
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, kind)], names=[*names, "ways"])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lightest way through all blocks of each conversation."""
    kind = pa.list_(pa.struct([("block", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        costs, audits, edits = [], [], []
        for blocks in batch.column("blocks").to_pylist():
            best = {"": (0, "", ())}
            for block in blocks:
                after: dict[str, tuple] = {}
                for way in block["ways"]:
                    if way["enter"] in best:
                        cost, audit, path = best[way["enter"]]
                        found = (cost + way["cost"], audit + way["audit"], (path, way["edits"]))
                        if way["leave"] not in after or found[:2] < after[way["leave"]][:2]:
                            after[way["leave"]] = found
                best = after
            cost, audit, path = min((best[end] for end in _FINAL if end in best), key=lambda found: found[:2])
            chosen = []
            while path:
                path, last = path
                chosen.append(last)
            costs.append(cost)
            audits.append(audit)
            edits.append([{"block": b["block"], "edits": e} for b, e in zip(blocks, reversed(chosen))])
        kept = [batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] != "blocks"]
        names = [n for n in batch.schema.names if n != "blocks"]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(edits, kind)],
            names=[*names, "cost", "audit", "edits"])


@dataclass
class Repair:
    """``summary`` has a row per conversation: ``gaps`` in its turn numbers,
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours, the
    ``cost`` and the letters of its edits (``audit``). ``turns`` has a row per
    repaired turn: ``position`` and ``part`` give its order, ``edit`` its letter."""

    summary: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, work: Workspace, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> Repair:
    """Find and mend the faults of every conversation.

    Turns are taken by number, those without one first, equal numbers by role and
    text. A null role or text is one space, so such a turn is blank or needs a
    role. A turn is blank without a visible character, else a duplicate if an
    earlier one has its role and text, else truncated if it does not end with
    ``.``, ``!`` or ``?``. Repairs tie to the letters that come first. ``key`` is
    never null; other columns are ignored; an empty table gives empty tables.
    """
    said = F.coalesce(F.col(f"`{text}`"), F.lit(" "))
    named = F.coalesce(F.col(f"`{role}`"), F.lit(" "))
    rows = turns.select(F.col(f"`{key}`").alias("key"), F.col(f"`{turn}`").cast("long").alias("turn"),
                        named.alias("role"), said.alias("text"))
    ordered = (rows.repartitionByRange("key", "turn", "role", F.substring("text", 1, 40))
               .sortWithinPartitions("key", "turn", "role", "text")
               .withColumn("position", F.monotonically_increasing_id()))
    ordered = work.table(ordered, "ordered").withColumn("block", F.shiftright("position", BLOCK_BITS))

    said_as = ["key", "role", "said"]
    marks = ordered.select("key", "block", "position", "role", F.md5("text").alias("said"),
                           F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1).alias("last"))
    repeated = (marks.groupBy(*said_as).agg(F.min("position").alias("first"), F.max("position").alias("latest"))
                .filter("first < latest").drop("latest"))
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("position") > F.col("first"), DUPLICATE)
             .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    coded = marks.join(repeated, said_as, "left").select(
        "key", "block", F.struct("position", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")).alias("coded"))

    blocks = coded.groupBy("key", "block").agg(F.sort_array(F.collect_list("coded")).alias("turns"))
    in_order = Window.partitionBy("key").orderBy("block")
    ends = lambda at: F.element_at("turns", at)["initial"]
    initials = F.transform("turns", lambda t: t["initial"])
    legal = F.zip_with(F.slice(initials, 1, F.size("turns") - 1), F.slice(initials, 2, F.size("turns")),
                       lambda a, b: F.concat(a, b).isin(*_MAY_FOLLOW))
    turns_with = lambda kind: F.size(F.filter("turns", lambda t: t["fault"] == kind)).cast("long")
    faults = {"blank": turns_with(BLANK), "duplicate": turns_with(DUPLICATE), "truncated": turns_with(TRUNCATED)}
    joint = F.concat(F.lag(ends(-1)).over(in_order), ends(1)).isin(*_MAY_FOLLOW)
    illegal = F.size(F.filter(legal, lambda ok: ~ok)) + F.coalesce((~joint).cast("int"), F.lit(0))
    blocks = blocks.select("key", "block", "turns", *(count.alias(name) for name, count in faults.items()), illegal.cast("long").alias("illegal"),
                           F.lag("block").over(in_order).isNull().alias("is_first"))
    ways = blocks.mapInArrow(_block_ways, StructType([*blocks.schema, *StructType.fromDDL(_WAYS)]))
    counts = [*faults, "illegal"]
    joined = ways.groupBy("key").agg(*(F.sum(c).alias(c) for c in counts),
                                     F.sort_array(F.collect_list(F.struct("block", "ways"))).alias("blocks"))
    found = StructType([*joined.drop("blocks").schema, *StructType.fromDDL(_FOUND)])
    repaired = work.table(joined.mapInArrow(_join_blocks, found), "repaired")

    numbers = (ordered.select("key", "turn").distinct().groupBy("key")
               .agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps")))
    summary = repaired.join(numbers, "key").select(
        F.col("key").alias(key), F.coalesce("gaps", F.lit(0)).alias("gaps"), *counts, "cost", "audit")

    edits = repaired.select("key", F.inline("edits"))
    firsts = ordered.groupBy("key", "block").agg(F.min("position").alias("first"))
    own = F.regexp_extract_all("edits", F.lit("[ua]*[KDUA](?:[ua]*$)?"), F.lit(0))
    steps = (ordered.join(edits.join(firsts, ["key", "block"]), ["key", "block"])
             .withColumn("own", F.element_at(own, (F.col("position") - F.col("first") + 1).cast("int")))
             .select("key", "position", "role", "text", F.posexplode(F.split("own", "")).alias("part", "edit"))
             .filter("edit != 'D' AND edit != ''"))
    made = F.lower("edit")
    mended = steps.select(
        F.col("key").alias(key), "position", "part", F.translate("edit", "UAua", "RRII").alias("edit"),
        F.when(made == "u", "user").when(made == "a", "assistant").otherwise(F.col("role")).alias(role),
        F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias(text))
    return Repair(summary, mended)


def joined_sha256(lines: DataFrame, key: str, order: list[str], line: str, digest: str = "sha256") -> DataFrame:
    """The SHA-256 of each key's lines in order, joined by line breaks, as
    lowercase hex. Lines stream through, so a key may have any number."""
    rows = lines.select(key, *order, line).repartition(key).sortWithinPartitions(key, *order).select(key, line)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        open_key, total, keys, sums = None, None, [], []
        for batch in batches:
            kind = batch.schema.field(0).type
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if total is None or own != open_key:
                    if total is not None:
                        keys.append(open_key)
                        sums.append(total.hexdigest())
                    open_key, total = own, hashlib.sha256(value.encode())
                else:
                    total.update(b"\n" + value.encode())
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(sums)], names=[key, digest])
                keys, sums = [], []
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([open_key], kind), pa.array([total.hexdigest()])], names=[key, digest])

    return rows.mapInArrow(run, StructType([rows.schema[0]]).add(digest, "string"))
