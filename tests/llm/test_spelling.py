"""Near words, forms and roots against brute force, on made-up words."""

import random

import pytest

from cohortspark.llm import spelling
from cohortspark.session import Workspace


def one_edit(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def vocabulary(seed: int, letters: str, n: int) -> dict[str, int]:
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(0, 9))) for _ in range(n)}
    for word in list(words)[::2]:
        words.add(rng.choice(sorted(one_edit(word, letters))))
    return {w: rng.choice((1, 2, 3, 30, 40, 500, 6000)) for w in sorted(words)}


def variants_by_hand(words: dict[str, int], letters: str) -> dict[str, tuple]:
    near = {w: sorted(one_edit(w, letters) & words.keys(), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] for w, v in near.items() if v and words[v[0]] >= 10 * words[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    return {w: (words[w], form.get(w), root(w), len(near[w]), words.get(form.get(w))) for w in words}


@pytest.mark.parametrize("letters,index_words", [("ab", 50_000), ("abcdé𝕏", 50_000), ("abc", 20)])
def test_variants_match_brute_force(spark, monkeypatch, letters, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    words = vocabulary(len(letters), letters, 400)
    rows = [(w, n, "clash") for w, n in words.items()] + [(None, 5, "clash")]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n int, near string").repartition(3), Workspace(spark, "test"))
    assert {r.word: tuple(r[1:]) for r in found.collect()} == variants_by_hand(words, letters)


def test_no_words_and_lone_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.group_variants(none, Workspace(spark, "test")).count() == 0
    lone = spark.createDataFrame([("alone", 1), ("alone", 2), ("x" * 5000, 2)], "word string, n long")
    found = spelling.group_variants(lone, Workspace(spark, "test")).collect()
    assert sorted(map(tuple, found)) == [("alone", 3, None, "alone", 0, None), ("x" * 5000, 2, None, "x" * 5000, 0, None)]


def test_letter_runs_lower_only_ascii(spark):
    docs = spark.createDataFrame([(1, "It's ÉTÉ, Naïve2x"), (2, None), (3, "")], "doc_id int, text string")
    found = [tuple(r) for r in spelling.letter_runs(docs, min_length=2).collect()]
    assert found == [(1, "it"), (1, "ÉtÉ"), (1, "naïve")]
