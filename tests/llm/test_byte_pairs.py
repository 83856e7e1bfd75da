"""Byte-pair ids against the library's direct encoding, on made-up texts."""

import os

import pytest

from cohortspark.llm import byte_pairs

TEXTS = [None, "", " ", "Hello  world", "It's 1234 o'clock.\n\nYes \n no ", "<|endoftext|> stays text", "word " * 30000, "İé\x00x",
         "日本語のテキスト。" * 9000, " " * 70000 + "x", "a" * 70000 + " b", "Hello  world", "\x1c \x85　 tail \t\t"]


@pytest.fixture()
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_are_those_of_the_whole_text(spark, ranks):
    rows = [(i, t, "clash", -1) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id int, text string, decoded string, ids int").repartition(3)
    found = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(df, ranks), ranks).collect()}
    encoding = byte_pairs.load_encoding(ranks, byte_pairs.SPLIT_PATTERN)
    for i, text in enumerate(TEXTS):
        assert found[i].ids == encoding.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
    assert byte_pairs.encode_texts(df.limit(0), ranks).count() == 0


def test_parts_are_cut_at_safe_places(ranks):
    encoding = byte_pairs.load_encoding(ranks, byte_pairs.SPLIT_PATTERN)
    for text in filter(None, TEXTS):
        text = text[:2000]
        for size in (1, 2, 5, 100):
            parts = list(byte_pairs.text_parts(text, size))
            assert "".join(parts) == text
            assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_ids_cut_inside_a_character_decode_to_bytes(spark, ranks):
    encoding = byte_pairs.load_encoding(ranks, byte_pairs.SPLIT_PATTERN)
    ids = encoding.encode_ordinary("𝕏")
    df = spark.createDataFrame([(1, ids[:1]), (2, None)], "doc_id int, ids array<int>")
    found = {r.doc_id: bytes(r.decoded) for r in byte_pairs.decode_ids(df, ranks).collect()}
    assert found == {1: encoding.decode_bytes(ids[:1]), 2: b""} and len(ids) > 1
