"""Repeated spans and similar documents against brute force, on made-up texts."""

import itertools
import random
import re

import pytest

from cohortspark.llm.repeated_spans import remove_repeats
from cohortspark.llm.similarity_join import similar_documents
from cohortspark.session import Workspace

SCHEMA = "doc_id long, text string, kept string, n_shingles int"


def corpus(seed: int) -> list[tuple]:
    """Random texts with copies, edited copies, shared passages and odd rows;
    the last two columns have names that the results use too."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    texts = [None, "", " \n ", "one", "One", "a" * 500, "a" * 300, "é" * 60, "x" + "é" * 60]
    for _ in range(25):
        own = rng.choices(words, k=rng.randint(3, 120))
        texts.append(" ".join(own))
        for _ in range(rng.randint(0, 4)):
            copy = list(own)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        if rng.random() < 0.4:
            texts.append(f"{own[0]} {passage} {own[-1]}")
    rng.shuffle(texts)
    return [(i * 7, t, "clash", 1) for i, t in enumerate(texts)]


def removed_bytes(rows: list[tuple], width: int) -> dict[int, bytes]:
    first, left = {}, {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - width + 1):
            if first.setdefault(data[at:at + width], doc) < doc:
                gone.update(range(at, at + width))
        left[doc] = bytes(b for i, b in enumerate(data) if i not in gone)
    return left


@pytest.mark.parametrize("width", [20, 50])
def test_repeats_match_brute_force(spark, width):
    rows = corpus(width)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = remove_repeats(df, Workspace(spark, "test"), width=width).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == removed_bytes(rows, width)
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert all(len(texts[r.doc_id]) == len(r.kept) + sum(s.length for s in r.removed) for r in found)


def components(rows: list[tuple], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        k = min(size, len(words))
        sets[doc] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()
    root = {d: d for d in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_documents_match_brute_force(spark, size, percent):
    rows = corpus(percent)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = similar_documents(df, Workspace(spark, "test"), size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, size, percent)


def test_empty_tables_stay_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(none, Workspace(spark, "test")).count() == 0
    assert similar_documents(none, Workspace(spark, "test")).count() == 0
