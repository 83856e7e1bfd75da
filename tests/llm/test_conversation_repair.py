"""Conversation repair against every possible edit, on made-up turns."""

import hashlib
import itertools
import random
import re

import pytest

from cohortspark.llm import conversation_repair as repair
from cohortspark.session import Workspace

SCHEMA = "conv_id long, turn int, role string, text string, cost string, block string"


def edits_by_hand(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """The cheapest edits, letters first in order, by trying all with up to three insertions."""
    best = None
    for inserts in (c for n in range(4) for c in itertools.combinations_with_replacement(range(len(turns) + 1), n)):
        for edits in itertools.product("KUAD", repeat=len(turns)):
            for new in itertools.product("ua", repeat=len(inserts)):
                cost, letters, roles = 3 * len(inserts), "", ""
                for at in range(len(turns) + 1):
                    for place, role in zip(inserts, new):
                        if place == at:
                            letters, roles = letters + "I", roles + role
                    if at < len(turns):
                        (initial, fault), edit = turns[at], edits[at]
                        if edit == "D":
                            cost, letters = cost + 4, letters + "D"
                            continue
                        if fault in (repair.BLANK, repair.DUPLICATE):
                            cost += 1000
                        cost += 3 * (fault == repair.TRUNCATED) + 3 * (edit != "K")
                        letters += "K" if edit == "K" else "R"
                        roles += initial if edit == "K" else edit.lower()
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, letters) < best):
                    best = cost, letters
    return best


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(5)
    cases = [[(rng.choice("suuaat"), rng.choice((0, 0, 0, 1, 2, 3))) for _ in range(rng.randint(0, 3))] for _ in range(60)]
    for turns in cases:
        ends = repair.lightest_edits(turns, "")
        found = min(ends[e][:2] for e in ("", "a") if e in ends)
        assert found == edits_by_hand(turns), turns


def conversation(seed: int, turns: int) -> list[tuple]:
    """Made-up turns, many of them out of order, blank, repeated or cut."""
    rng = random.Random(seed)
    texts = ["Hello there.", "Yes!", "No?", "cut off", " ", "", None, "Fine. ", "é."]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    return [(seed, rng.choice([None, *range(turns * 2)]), rng.choice(roles), rng.choice(texts + [f"Point {i}." for i in range(turns)]))
            for _ in range(turns)]


def repaired_by_hand(rows: list[tuple]) -> tuple:
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or " ", (r[3] if r[3] is not None else " ").encode())
    rows = [(t, r or " ", x if x is not None else " ") for _, t, r, x in sorted(rows, key=key)]
    seen, coded = set(), []
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = 1 if not visible else 2 if (role, text) in seen else 3 if visible[-1] not in ".!?" else 0
        seen.add((role, text))
        coded.append((role[:1], fault))
    ends = repair.lightest_edits(coded, "")
    cost, audit, edits = min(ends[e] for e in ("", "a") if e in ends)
    lines, at = [], iter(rows)
    for edit in edits:
        _, role, text = (None, "", "") if edit in "ua" else next(at)
        if edit != "D":
            lines.append(f"{({'u': 'user', 'a': 'assistant'}).get(edit.lower(), role)}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(coded, coded[1:]))
    faults = [sum(f == kind for _, f in coded) for kind in (1, 2, 3)]
    return gaps, *faults, illegal, cost, audit, "\n".join(lines)


@pytest.mark.parametrize("bits", [1, 8])
def test_tables_match_repair_in_one_piece(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "BLOCK_BITS", bits)
    wanted, rows = {}, []
    for seed in range(40):
        turns = conversation(seed, 1 + seed * seed % 50)
        wanted[seed] = repaired_by_hand(turns)
        rows += [(*t, "clash", "clash") for t in turns]
    random.Random(1).shuffle(rows)
    found = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), Workspace(spark, "test"))
    texts = {key: [] for key in wanted}
    for r in sorted(found.turns.collect(), key=lambda r: (r.conv_id, r.position, r.part)):
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    assert {r.conv_id: (*r[1:], "\n".join(texts[r.conv_id])) for r in found.summary.collect()} == wanted
    lines = found.turns.selectExpr("conv_id", "position", "part", "concat(role, ':', text) AS line")
    sums = {r.conv_id: r.sha256 for r in repair.joined_sha256(lines, "conv_id", ["position", "part"], "line").collect()}
    assert sums == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items() if v}


def test_no_conversations_stay_none(spark):
    found = repair.repair_conversations(spark.createDataFrame([], SCHEMA), Workspace(spark, "test"))
    assert found.summary.count() == found.turns.count() == 0
