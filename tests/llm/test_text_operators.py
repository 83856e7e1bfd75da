"""Page text, archives, preference pairs, rules, token files, packing and
benchmark passages, on rows made up for the tests."""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortspark.llm import decontamination, packing, quality_rules, text_classifier, token_store, warc
from cohortspark.llm.files import open_folder
from cohortspark.llm.html_text import extract_text, page_text
from cohortspark.llm.preferences import format_pairs
from cohortspark.session import Workspace

TEXTS = [None, "", " ", "Hello  world", "It's 1234 o'clock.\n\nYes \n no", "DON'T <|endoftext|>", "word " * 3000, "İé\x00x",
         "Hello  world"]


def test_page_text_keeps_the_article_only():
    page = """<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy this now</div>
      <article><h1>Title &amp; more</h1><p>First <b>part</b> of
      the text, long enough.<p>Second part, &lt;tagged&gt;, also long.<div class="comments"><p>I disagree with all of it.</p></div>
      </article><script>var t = "</p>"</script><footer>&copy; us</footer></body></html>"""
    assert page_text(page) == "Title & more\nFirst part of the text, long enough.\nSecond part, <tagged>, also long."
    assert [page_text(p) for p in (None, "", "<p>", "plain", "<div>a<br>b</div>")] == ["", "", "", "plain", "a b"]


def test_page_text_keeps_short_blocks_of_an_article():
    def p(word: str, chars: int) -> str:
        return f"<p>{(word + ' ') * (chars // (len(word) + 1))}</p>"

    def words(page: str) -> list[str]:
        return [line.split()[0] for line in page_text(page).split("\n")]

    core = f"<div>{p('core', 300) * 5}</div>"
    links = "<ul>" + "<li><a href='/x'>elsewhere</a></li>" * 5 + "</ul>"
    assert words(f"<article><h1>Headline</h1>{p('lead', 150)}{core}{links}{p('ending', 80)}</article>") == [
        "Headline", "lead", *["core"] * 5, "ending"]
    assert words(f"<main><section>{p('core', 300) * 5}</section><section>{p('last', 120)}</section></main>") == [
        *["core"] * 5, "last"]
    assert words(f"<article><header><h1><a href='/'>Headline</a></h1><a href='/me'>me</a></header>loose <a href='/x'>linked words</a>"
                 f"<br>text beside it{core}<div>{links}{p('note', 20)}</div></article>") == ["Headline", "loose", *["core"] * 5, "note"]
    assert words(f"<div>{p('core', 300) * 5}</div><section>{p('beside', 1200)}</section>{p('short', 20)}") == [*["core"] * 5, "beside"]


def test_names_around_the_whole_page_do_not_hide_it():
    # made-up pages
    text = "<h1>Headline</h1>" + "<p>A long paragraph of the article, with many words in it.</p>" * 6
    kept = "\n".join(["Headline"] + ["A long paragraph of the article, with many words in it."] * 6)
    beside = '<div class="sidebar"><p>Not this one</p></div><form><p>Your name</p></form>'
    for start, end in (('<div class="layout has-sidebar">', "</div>"), ('<div id="page-with-menu"><article>', "</article></div>"),
                       ("<form action='/'>", "</form>"), ('<div class="no-comments">', "</div>")):
        assert page_text(f"<body>{start}{text}{beside}{end}<footer>end</footer></body>") == kept
    comments = "<div class='comments'>" + "<p>I disagree with all of it, and at length.</p>" * 40 + "</div>"
    assert page_text(f"<article>{text}</article>{comments}") == kept
    assert page_text(f'<article>{text}<p title="a hidden valley, class=ad">Seen</p></article>') == kept + "\nSeen"
    assert page_text("<article>" + text.replace("<h1>Headline</h1>", "<h2><a href='/x'>Headline</a></h2>") + "</article>") == kept


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>é</p>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert sorted(extract_text(pages).collect()) == [(1, "é", 1), (2, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0


def test_archives_read_back_what_was_written(spark):
    same, work = "<p>" + "x" * 200, Workspace(spark, "test")
    rows = [(5, "http://a/5", same), (2, None, same), (9, "http://a/ 9\n", same), (1, "u", "short"), (3, "u", "short"), (4, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = work.table(warc.write_warc(pages, work.folder("archive"), roll_bytes=300), "manifest")
    found = {r.record_key: r for r in warc.read_warc(manifest).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("response", None), 4: ("response", None),
        5: ("revisit", 2), 9: ("revisit", 2)}
    assert all(found[k].payload_bytes == len(html or "") for k, _, html in rows)
    assert bytes(found[2].payload).decode() == same and found[9].target_uri == "http://a/%209%0A"
    again = warc.write_warc(pages.repartition(3), work.folder("again"), roll_bytes=300)
    assert sorted(r[1:] for r in again.collect()) == sorted(r[1:] for r in manifest.collect())
    assert warc.read_warc(warc.write_warc(pages.limit(0), work.folder("none"))).count() == 0


def test_pairs_share_one_prompt(spark):
    schema = "pair_id int, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, None, None)], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (1, 1, "assistant", "no"), (3, 0, "user", "x")], schema)
    found = {r.pair_id: r for r in format_pairs(chosen, rejected).collect()}
    assert (found[1].prompt, found[1].prompt_turns) == ("<|user|>\nhi<|end|>\n", 1)
    assert [tuple(s) for s in found[1].rejected] == [("<|assistant|>\n", False), ("no<|end|>\n", True)]
    assert found[2].prompt == found[3].prompt == "" and found[2].rejected == found[3].chosen == []


def test_pairs_keep_tied_and_unnumbered_turns(spark):
    # made-up turns, out of order; the repeated row counts once
    turns = [(1, 1, "user", "b"), (1, None, "user", "z"), (1, None, "system", "y"), (1, 1, "user", "a"), (1, 1, "assistant", "c"), (1, 1, "user", "a")]
    df = spark.createDataFrame(turns, "pair_id int, turn int, role string, text string")
    row = format_pairs(df, df).first()
    assert [part.split("|>\n")[1] for part in row.prompt.split("<|end|>\n")[:-1]] == ["y", "z", "c", "a", "b"] and row.prompt_turns == 5
    assert format_pairs(df.limit(0), df.limit(0)).count() == 0


def counts_by_hand(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = collections.Counter(windows)
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}))


def labelled(n: int) -> list[tuple]:
    """Made-up prose (label 1) and texts of one repeated word (label 0)."""
    rng = random.Random(n)
    words = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(300)]
    return [(i, " ".join(rng.choices(words, k=120)) if i % 4 else " ".join([rng.choice(words)] * 30 + ["|"] * 30), int(i % 4 > 0))
            for i in range(n)]


def test_rules_count_whole_texts_and_keep_good_ones(spark):
    rows = [*labelled(200), *((1000 + i, t, None) for i, t in enumerate(TEXTS + ["a\na\n\n a\na", "x x x x"]))]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_rules.fit(df.select("doc_id", "text"), df.select("doc_id", "quality"))
    found = {r.doc_id: r for r in quality_rules.judge(df, model).collect()}
    assert {d: tuple(found[d][c] for c in quality_rules.COUNTS) for d in found} == {d: counts_by_hand(t) for d, t, _ in rows}
    assert all(found[d].kept == (label == 1) for d, _, label in rows if label is not None)


def test_classifier_tells_held_out_texts(spark):
    df = spark.createDataFrame(labelled(300), "doc_id long, text string, quality int")
    model = text_classifier.fit(df.select("doc_id", "text"), df.filter("doc_id < 200").select("doc_id", "quality"), "quality")
    scores = {r.doc_id: (r.quality, r.score) for r in text_classifier.score(df, model).collect()}
    assert np.mean([(s >= 0.5) == q for d, (q, s) in scores.items() if d >= 200]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 < r.score < 1 for r in text_classifier.score(odd, model).collect())
    nothing = text_classifier.fit(odd, df.limit(0).select("doc_id", "quality"), "quality")
    assert text_classifier.score(odd.limit(0), nothing).count() == 0


@pytest.fixture()
def token_rows(spark):
    return spark.createDataFrame([(i * 3, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int").repartition(4)


def ids_by_hand(name: str, end: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i * 3: tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for i, t in enumerate(TEXTS)}


def test_stored_ids_are_found_by_key(spark, token_rows):
    work = Workspace(spark, "test")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = work.table(token_store.write_store(token_rows, work.folder("store"), path, end_id=2, roll_ids=100), "manifest")
    want, start = ids_by_hand("byte_bpe_50k.json", 2), 0
    for row in sorted(token_store.read_store(manifest).collect()):
        ids = want.pop(row.doc_id)
        assert tuple(row[1:]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not want
    first = manifest.orderBy("shard").first()
    store, folder = open_folder(first.file.rpartition("/")[0])
    with store.open_input_file(f"{folder}/{first.file.rpartition('/')[2]}") as stream:
        shard = token_store.Shard(stream)
        assert shard.ids(0).tolist() == [2] and shard.ids(1) is None


def test_perfect_hash_fills_every_slot():
    for n in (1, 2, 5, 1000, 20000):
        hashes = token_store.key_hashes(np.arange(n) * 11)
        moves = token_store.perfect_hash(hashes)
        slots = token_store._slot(hashes, moves[((hashes >> np.uint64(20)) % np.uint64(len(moves))).astype(int)], n)
        assert sorted(slots) == list(range(n))


def test_pieces_fill_sequences_without_gaps(spark, token_rows):
    work, size = Workspace(spark, "test"), 64
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = work.table(packing.token_pieces(token_rows, path, end_id=1, size=size), "pieces")
    rows = packing.pack(pieces, size).collect()
    want = ids_by_hand("word_bpe_49k.json", 1)
    assert all(r.ids_crc32 == zlib.crc32(np.array(want[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()) for r in rows)
    assert sum(r.length for r in rows) == sum(map(len, want.values()))
    by_sequence = collections.defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= size
    assert packing.pack(pieces.limit(0), size).count() == 0


def test_passages_are_found_with_replaced_words(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    item, short = [word() for _ in range(30)], [word() for _ in range(9)]
    changed = [word() if i % 7 == 3 else w for i, w in enumerate(item)]
    other = [word() if i % 2 else w for i, w in enumerate(item)]
    noise = lambda: [word() for _ in range(20)]
    docs = {1: noise() + item + noise(), 2: noise() + changed, 3: noise() + other + noise(), 4: None, 5: "",
            6: [w.upper() + "!!" for w in item[8:26]], 7: short + noise(), 8: noise()}
    rows = [(d, " ".join(t) if isinstance(t, list) else t) for d, t in docs.items()]
    df = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "too short")], "item_id long, text string")
    found = decontamination.find_passages(df, items).collect()
    assert sorted((r.doc_id, r.item_id, r.doc_word) for r in found) == [(1, 1, 20), (2, 1, 20), (6, 1, -8), (7, 2, 0)]
    assert decontamination.find_passages(df, items.limit(0)).count() == 0


def test_masks_hit_every_stretch_with_permitted_replacements():
    for length in range(decontamination.MIN_SEEDED_WORDS, decontamination.STRETCH + 1):
        seeds = [{at + p for p in mask} for mask in decontamination.MASKS for at in range(length - max(mask))]
        replaced = length * decontamination.MISMATCHES // decontamination.STRETCH
        assert all(any(seed.isdisjoint(places) for seed in seeds) for places in itertools.combinations(range(length), replaced))


def test_a_repeated_word_is_found_at_every_place(spark):
    docs = spark.createDataFrame([(1, "buy " * 3000), (2, "sell " * 3000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "buy " * 20)], "item_id long, text string")
    found = {r.doc_word: r.matched_words for r in decontamination.find_passages(docs, items).collect()}
    # at least 13 of 16 aligned words are equal, also where the item sticks out by up to 7
    assert found == {at: min(20, 20 + at, 3000 - at) for at in range(-7, 3000 - 13 + 1)}


def test_short_and_unspaced_passages_are_found(spark):
    docs = [(1, "He said: what is the capital of Peru? Lima."), (2, "What is the capital of Chile"), (3, "老师说今天天气很好我们走吧"),
            (4, "the capital"), (5, "因为昨天晚上下了大雪所以学校今天不上课"), (6, None), (1, "He said: what is the capital of Peru? Lima.")]
    items = [(1, "What is the capital of Peru?"), (2, "今天天气很好"), (3, "Lima"), (4, "昨天晚上下了大雨所以学校今天不上课"), (5, "?"),
             (6, "the capital of")]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 6, 6), (1, 3, 8, 1, 1), (1, 6, 4, 3, 3), (2, 6, 2, 3, 3), (3, 2, 3, 6, 6),
                                         (5, 4, 2, 16, 17)]
