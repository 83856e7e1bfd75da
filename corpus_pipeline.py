"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and a folder of tables.
All but the last return documents again, with the columns they came with; columns
may have any names. What a stage finds out lies in a small table of the shared
folder and is applied when its rows are written; ``run`` does so for each. A null
text is an empty one, which every stage keeps but the first may reject.
Rows that repeat an id are one document; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import decontamination, jobs, repeated_spans, similarity_join, text_classifier
from cohortspark.session import Workspace, ship_package
from cohortspark.sources.tables import read_table

#: A document is rejected when good quality is less likely than this.
KEEP_FROM = 0.5
#: Benchmark items of fewer words remove no document: such phrases are common.
LEAK_WORDS = 8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    ship_package(spark)
    model = text_classifier.fit(docs, read_table(spark, sf_dir, "labels"), "quality")
    scored = text_classifier.score(docs.withColumn("__scored", F.col("text")), model, text="__scored", score_col="__score")
    return scored.filter(F.col("__score") >= KEEP_FROM).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    ship_package(spark)
    work = Workspace(spark, "one-of-each")
    laid = work.by_key(docs, "documents", "doc_id")
    groups = similarity_join.similar_documents(laid, work, size=5, percent=80)
    extra = work.finish(groups.filter("component_id != doc_id").select("doc_id"))
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents left empty.
    White space takes the place of a passage; ``n_chars`` is counted again."""
    ship_package(spark)
    work = Workspace(spark, "cut-passages")
    cut = repeated_spans.remove_repeats(docs, work, kept_col="__kept", removed_col="__removed", as_text=True)
    cut = cut.withColumn("text", F.col("__kept").cast("string")).filter((F.size("__removed") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark of at least
    ``LEAK_WORDS`` words."""
    work = Workspace(spark, "benchmark-leaks")
    laid = work.by_key(docs, "documents", "doc_id")
    found = decontamination.find_passages(laid, read_table(spark, sf_dir, "benchmark"))
    leaks = work.finish(found.filter(F.col("item_words") >= LEAK_WORDS).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents with their ids, placed in training sequences."""
    ship_package(spark)
    return jobs.training_sequences(docs, Workspace(spark, "pack"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. A stage's rows are deleted
    once those of the next one are written."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        docs = work.table(stage(spark, docs, sf_dir), f"stage-{number}")
        work.drop(f"stage-{number - 1}")
    return work.finish(STAGES[-1][1](spark, docs, sf_dir))
