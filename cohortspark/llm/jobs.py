"""The operators of this package applied to whole tables of a folder.

Every job takes the session and the folder, reads the tables it needs in full,
and returns a row per document or page. Tokenizer files lie in the folder that
``tokenizers`` or the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import byte_pairs, decontamination, html_text, packing, quality_rules, repeated_spans, similarity_join, \
    text_classifier, token_store, warc
from cohortspark.session import Workspace
from cohortspark.sources.tables import read_table


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an
    earlier one has: sizes, removed runs, and the digest of the rest."""
    work = Workspace(spark, "repeated-text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return work.finish(
        repeated_spans.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), work)
        .select("doc_id", (F.length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and list their records."""
    work = Workspace(spark, "page-archive")
    manifest = work.table(warc.write_warc(read_table(spark, tables_dir, "pages"), work.folder("archive")), "manifest")
    return work.finish(warc.read_warc(manifest, with_payload=False).select(
        F.col("record_key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the verdict of the calibrated model for every document."""
    documents = read_table(spark, tables_dir, "documents")
    model = quality_rules.fit(documents, read_table(spark, tables_dir, "labels"))
    return quality_rules.judge(documents, model)


def token_ids(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to a store and read them back by key:
    where each document's ids start, how many there are, and their checksum."""
    work = Workspace(spark, "token-ids")
    path = _tokenizer(tokenizers, "byte_bpe_50k.json")
    manifest = work.table(token_store.write_store(read_table(spark, tables_dir, "documents"), work.folder("store"), path, end_id=2),
                          "manifest")
    return work.finish(token_store.read_store(manifest))


def byte_pair_ids(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document by a rank file and decode it again: how many ids it
    has, the digest of the ids as text, and that of the decoded bytes."""
    ranks = _tokenizer(tokenizers, "byte_bpe_50k.tiktoken")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(documents, ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out(key: str) -> Column:
    """A third of the rows, by checksum of their id, that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier's probability of good quality for every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = text_classifier.fit(documents, read_table(spark, tables_dir, "labels").filter(~_held_out("doc_id")), "quality")
    return text_classifier.score(documents, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096."""
    work = Workspace(spark, "packed-sequences")
    return work.finish(pack_documents(read_table(spark, tables_dir, "documents"), work, tokenizers))


def pack_documents(documents: DataFrame, work: Workspace, tokenizers: str | None = None) -> DataFrame:
    """Tokenize, cut and pack ``documents``."""
    path = _tokenizer(tokenizers, "word_bpe_49k.json")
    return packing.pack(work.table(packing.token_pieces(documents, path, end_id=1), "pieces"))


def training_sequences(documents: DataFrame, work: Workspace, tokenizers: str | None = None) -> DataFrame:
    """As :func:`pack_documents`, with the ids of every piece: those of one
    ``sequence_id``, in the order of ``offset``, are a training sequence."""
    path = _tokenizer(tokenizers, "word_bpe_49k.json")
    pieces = packing.token_pieces(documents, path, end_id=1, with_ids=True)
    pieces = work.table(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    # places are found without the ids; these then move once and are neither sorted nor held
    places = packing.pack(pieces.drop("ids"))
    return places.hint("shuffle_hash").join(pieces.select("row", "ids"), "row").drop("row")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their four-word n-grams."""
    work = Workspace(spark, "near-duplicates")
    return work.finish(similarity_join.similar_documents(read_table(spark, tables_dir, "documents"), work, size=4, percent=85))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in documents, replaced words tolerated."""
    return decontamination.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
