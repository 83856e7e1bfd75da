"""Stages of the corpus pipeline on documents made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortspark.session import Workspace

#: Columns with names that stages use for their own values.
SCHEMA = "doc_id long, text string, n_chars long, kept string, removed int, scored_text string, quality_score double"


@pytest.fixture()
def tables(spark, scratch):
    """A folder with a benchmark: a long item, and one of a single common word."""
    rng = random.Random(2)
    item = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(20))
    spark.createDataFrame([(1, item), (2, "the"), (3, None)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    return scratch, item


def documents(spark, texts: dict):
    return spark.createDataFrame([(d, t, -1, "own", 7, "own", 0.5) for d, t in texts.items()], SCHEMA)


def test_cuts_leave_words_apart_and_characters_whole(spark):
    line = "This one line of sixty bytes or more stands in two documents."
    texts = {1: f"first {line} one", 2: f"second {line} two", 3: f"third\n{line}\nthree \ufffd", 4: line, 5: None,
             6: "é" * 60, 7: "x" + "é" * 60 + "\ufffd", 8: ""}
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), "").collect()}
    assert {d: r.text for d, r in found.items()} == {
        1: texts[1], 2: "second two", 3: "third\n\nthree \ufffd", 5: "", 6: "é" * 60, 7: "x \ufffd", 8: ""}
    assert all(r.n_chars == len(r.text) and tuple(r[3:]) == ("own", 7, "own", 0.5) for r in found.values())


def test_one_of_each_and_leaks(spark, tables):
    folder, item = tables
    words = [f"w{i}" for i in range(60)]
    texts = {1: " ".join(words), 2: " ".join(words + ["more"]), 3: "the one with the common word", 4: f"and {item} inside", 5: None, 6: "", 7: " ".join(words)}
    docs = documents(spark, texts)
    one = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    assert {r.doc_id for r in one.collect()} == {1, 3, 4, 5, 6} and one.columns == docs.columns
    clean = corpus_pipeline.drop_benchmark_leaks(spark, one, folder)
    assert {r.doc_id for r in clean.collect()} == {1, 3, 5, 6} and clean.columns == docs.columns
    assert corpus_pipeline.keep_one_of_each(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs.limit(0), folder).count() == 0


def test_sequences_hold_their_ids(spark):
    docs = documents(spark, {1: "some words here", 2: "word " * 9000, 3: None})
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    assert sum(r.length for r in rows) == 3 + 9000 + 3


def test_ids_are_joined_to_their_own_rows_without_sorting_them(spark):
    docs = spark.createDataFrame([(1, "some words here"), (1, "others"), (2, "word")], "doc_id long, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortAggregate" not in plan
    rows = packed.collect()
    assert len(rows) == 3
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("words "), 1000).alias("text"))
    found = [r.size for r in Workspace(spark, "test").table(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 3000 * 6000 and max(found) < 5 << 20


def test_good_quality_keeps_all_columns(spark, scratch):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(300)]
    texts = {i: " ".join(rng.choices(words, k=80)) if i % 2 else " ".join([rng.choice(words)] * 20 + ["|"] * 40) for i in range(200)}
    labels = [(i, i % 2) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    docs = documents(spark, texts)
    kept = corpus_pipeline.keep_good_quality(spark, docs, scratch)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in texts if i % 2}
