"""Group spelling variants: words one letter apart from a much more common one.

Near words differ by one inserted, deleted or replaced letter, so they agree in
their first or in their second half. Words are therefore dealt by their halves,
and each task builds an index over its share: the words, each between
delimiters, with their suffixes ranked. A search matches one half of a word
exactly, then extends the interval of suffix ranks letter by letter across the
other half and allows one error on the way. Searches run in both directions;
backward ones take the words reversed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.packed import ragged
from cohortspark.session import Workspace

#: How many times as common as a word its form must be.
FORM_RATIO = 10
#: Words in one index; halves that more words share are split over several.
INDEX_WORDS = 50_000
#: Words searched for at once.
_SEARCHED = 4_000
LETTER_RUN = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_END, _EDGE, _FIRST_LETTER = 0, 1, 2
_FOUND = "word string, n_near long, near_n long, near string"


class WordIndex:
    """Suffix ranks of words, each written backwards between delimiters, so that
    extending a match to the left reads a word from its start."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self.alphabet = np.unique(letters)
        ends = np.cumsum(self.lengths + 1)
        self.n = int(ends[-1]) + 2
        text = np.full(self.n, _EDGE, np.int64)
        text[-1] = _END
        text[ragged(ends - self.lengths, self.lengths)] = self.codes(letters)[
            np.repeat(2 * np.cumsum(self.lengths) - self.lengths - 1, self.lengths) - np.arange(len(letters))]
        suffixes = self._suffixes(text)
        before = text[suffixes - 1]
        order = np.argsort(before, kind="stable")
        self.before, self.keys = before, before[order] * self.n + order
        self.word_at = np.searchsorted(ends, suffixes[:len(words) + 2], side="right")

    def codes(self, letters: np.ndarray) -> np.ndarray:
        """Letters as numbers; one that no word has gets a number without matches."""
        at = np.searchsorted(self.alphabet, letters)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == letters if len(self.alphabet) else np.zeros(len(letters), bool)
        return np.where(known, at, len(self.alphabet)) + _FIRST_LETTER

    def _suffixes(self, text: np.ndarray) -> np.ndarray:
        """Where the suffixes of the text start, in order: sorted by twice as
        many letters each time until all differ."""
        rank, width = text, 1
        while True:
            key = rank * (self.n + len(self.alphabet) + 2)
            key[:-width] += rank[width:] + 1
            order = np.argsort(key, kind="stable")
            rank = np.empty(self.n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            if rank[order[-1]] == self.n - 1:
                return order
            width *= 2

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of suffix ranks after one more letter; empty ones have low = high."""
        return np.searchsorted(self.keys, letter * self.n + low), np.searchsorted(self.keys, letter * self.n + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that can extend each interval: interval numbers and letters."""
        spans, owner = np.unique(low * (self.n + 1) + high, return_inverse=True)
        low, high = spans // (self.n + 1), spans % (self.n + 1)
        size = high - low
        pairs = np.unique(np.repeat(np.arange(len(spans)), size) * self.n + self.before[ragged(low, size)])
        span, letter = pairs // self.n, pairs % self.n
        span, letter = span[letter >= _FIRST_LETTER], letter[letter >= _FIRST_LETTER]
        firsts = np.searchsorted(span, np.arange(len(spans) + 1))
        counts = np.diff(firsts)[owner]
        return np.repeat(np.arange(len(owner)), counts), letter[ragged(firsts[:-1][owner], counts)]

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a given word and an indexed one that starts with the same
        ``exact`` letters and differs by one error after them."""
        lengths = np.array([len(w) for w in words], np.int64)
        letters = np.zeros((len(words), int(lengths.max(initial=0)) + 1), np.int64)
        letters[np.repeat(np.arange(len(words)), lengths), ragged(np.zeros_like(lengths), lengths)] = self.codes(
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4"))
        low, high = self.extend(np.zeros(len(words), np.int64), np.full(len(words), self.n), _EDGE)
        own, at, erred = np.arange(len(words)), 0, []
        while len(own):
            late = np.flatnonzero(at >= exact[own])
            which, letter = self.choices(low[late], high[late])
            which = late[which]
            inside = at < lengths[own[which]]
            other = which[inside & (letter != letters[own[which], at])]
            changed = letter[inside & (letter != letters[own[which], at])]
            erred += [(own[which], np.full(len(which), at), *self.extend(low[which], high[which], letter)),
                      (own[other], np.full(len(other), at + 1), *self.extend(low[other], high[other], changed))]
            left_out = late[at < lengths[own[late]]]
            erred.append((own[left_out], np.full(len(left_out), at + 1), low[left_out], high[left_out]))
            going = at < lengths[own]
            own, low, high = own[going], low[going], high[going]
            low, high = self.extend(low, high, letters[own, at])
            own, low, high = own[low < high], low[low < high], high[low < high]
            at += 1
        own, at, low, high = (np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*erred)) if erred else [np.zeros(0, np.int64)] * 4
        pairs = [np.zeros(0, np.int64)]
        while len(own):
            done = at == lengths[own]
            first, last = self.extend(low[done], high[done], _EDGE)
            pairs.append(np.repeat(own[done], last - first) * self.n + self.word_at[ragged(first, last - first)])
            own, at, low, high = own[~done], at[~done], low[~done], high[~done]
            low, high = self.extend(low, high, letters[own, at])
            own, at, low, high = own[low < high], at[low < high] + 1, low[low < high], high[low < high]
        pairs = np.unique(np.concatenate(pairs))
        return pairs // self.n, pairs % self.n


def _search(rows: list[tuple[str, int, bool, bool]], backward: bool) -> pa.RecordBatch:
    """For each asking word how many near words the others hold, and the most
    common of them. Pairs that the forward search finds are left to it."""
    counts = {word: n for word, n, _, holds in rows if holds}
    held = sorted(counts)
    asking = list(dict.fromkeys(word for word, _, asks, _ in rows if asks))
    found: list[tuple] = []
    if held and asking:
        turn = (lambda w: w[::-1]) if backward else (lambda w: w)
        index = WordIndex([turn(w) for w in held])
        common = np.array([counts[w] for w in held], np.int64)
        for first in range(0, len(asking), _SEARCHED):
            words = asking[first:first + _SEARCHED]
            exact = np.array([len(w) - len(w) // 2 if backward else len(w) // 2 for w in words], np.int64)
            own, near = index.near([turn(w) for w in words], exact)
            if backward:
                new = np.array([not held[b].startswith(words[a][:len(words[a]) // 2]) for a, b in zip(own, near)], bool)
                own, near = own[new], near[new]
            order = np.lexsort((near, -common[near], own))
            own, near = own[order], near[order]
            firsts = np.flatnonzero(np.diff(own, prepend=-1))
            sizes = np.diff(np.append(firsts, len(own)))
            found += [(words[own[at]], int(size), int(common[near[at]]), held[near[at]]) for at, size in zip(firsts, sizes)]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    columns = list(zip(*found)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=[f.split()[0] for f in _FOUND.split(", ")])


def _search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search rows sorted by direction and half, several halves at a time, but
    a half that is split over several indexes by itself."""
    rows: list[tuple] = []
    group = None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("backward", "half", "part", "is_split", "word", "n", "asks", "holds")]
        for backward, half, part, is_split, *row in zip(*columns):
            if group != (backward, half, part, is_split):
                if rows and (group[0] != backward or group[3] or is_split or len(rows) >= INDEX_WORDS):
                    yield _search(rows, group[0])
                    rows = []
                group = (backward, half, part, is_split)
            rows.append(tuple(row))
    if rows:
        yield _search(rows, group[0])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``near_n`` and ``near`` for every word that has near
    words: how many, and the most common one (of several the first by code
    points) with its count. ``words`` has distinct words with their counts ``n``."""
    length = F.length("word")
    sides = []
    for backward in (False, True):
        half = (lambda n: F.ceil(n / 2)) if backward else (lambda n: F.floor(n / 2))
        text = F.reverse("word") if backward else F.col("word")
        sides.append(words.select("word", "n", F.lit(backward).alias("backward"), text.alias("text"), half(length).alias("own"),
                                  F.explode(F.array_distinct(F.array(half(F.greatest(length - 1, F.lit(0))), half(length),
                                                                     half(length + 1)))).alias("size")))
    rows = sides[0].unionByName(sides[1]).select(
        "word", "n", "backward", (F.col("own") == F.col("size")).alias("asks"),
        F.substring("text", F.lit(1), F.col("size").cast("int")).alias("half"))
    shared = (rows.groupBy("backward", "half").count().filter(F.col("count") > INDEX_WORDS)
              .select("backward", "half", F.ceil(F.col("count") / INDEX_WORDS).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own_part = F.pmod(F.xxhash64("word"), parts)
    rows = (rows.join(shared, ["backward", "half"], "left")
            .select("word", "n", "backward", "half", "asks", (parts > 1).alias("is_split"), own_part.alias("own_part"),
                    F.explode(F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(own_part))).alias("part"))
            .withColumn("holds", F.col("part") == F.col("own_part")))
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["backward", "half", "part"]
    found = rows.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInArrow(_search_all, _FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def group_variants(words: DataFrame, work: Workspace, word: str = "word", n: str = "n") -> DataFrame:
    """Each word with its more common form: ``word``, ``n``, ``form``, ``root``,
    ``n_near`` and ``form_n``.

    The form of a word is its most common near word, if that is at least
    ``FORM_RATIO`` times as common; else it is null. The root is where following
    forms ends, the word itself without one. Rows with a null word are left out,
    repeated words count together, other columns are ignored. Letters are code
    points. An empty table gives an empty table.
    """
    words = work.table(words.select(F.col(word).alias("word"), F.col(n).cast("long").alias("n")).filter("word IS NOT NULL")
                       .groupBy("word").agg(F.sum("n").alias("n")), "words")
    common = F.col("near_n") >= FORM_RATIO * F.col("n")
    found = work.table(words.join(near_words(words), "word", "left").select(
        "word", "n", F.when(common, F.col("near")).alias("form"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("near_n")).alias("form_n")), "forms")
    most = words.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log(max(most, 2), FORM_RATIO))
    roots = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for doubling in range(math.ceil(math.log2(steps + 1))):
        roots = work.table(roots, f"roots-{doubling}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")


def ascii_lower(text: Column) -> Column:
    """``text`` with only the letters A to Z in lower case."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def letter_runs(documents: DataFrame, min_length: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of Latin letters, A to Z in
    lower case, of at least ``min_length`` code points. A null text has none."""
    runs = documents.select(F.col(key).alias("doc_id"), F.explode(F.regexp_extract_all(text, F.lit(LETTER_RUN), F.lit(0))).alias("word"))
    return runs.filter(F.length("word") >= min_length).select("doc_id", ascii_lower(F.col("word")).alias("word"))
