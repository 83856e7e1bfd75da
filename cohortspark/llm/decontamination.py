"""Find benchmark passages in documents by spaced-seed hashing.

A seed is the hash of five words at fixed places in a short window; the words
between them are ignored, so a replaced word spoils only the seeds that look at
it. Documents and benchmark items that share a seed are aligned there, and the
words around the hit decide: a passage is found when, in some stretch of 16
aligned words (or the whole item, if shorter), at most three in sixteen differ.
The two masks together hit every such stretch. Items too short for that are found
where a document has exactly their words.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places that each mask looks at, from the start of its window.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
#: Aligned words that are compared, and how many of them may differ.
STRETCH, MISMATCHES = 16, 3
#: Items with fewer words say too little to allow for replaced ones.
MIN_SEEDED_WORDS = 8
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: written without
#: spaces, so each counts as a word.
UNSPACED = (r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF"
            r"\x{20000}-\x{3FFFF}]")
#: Words of 64 bits in the filter of benchmark seeds; its size is fixed.
FILTER_BITS = 16


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row."""
    return F.transform(F.array(value), use)[0]


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits in lower case,
    and single characters of scripts without spaces."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    words = F.split(F.lower(F.coalesce(spaced, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, hashes: Column, key: str) -> DataFrame:
    """A row per word: ``key``, its place ``at`` and one seed per mask."""
    def seeds(words: Column) -> Column:
        return F.transform(words, lambda _, i: F.struct(*(
            F.xxhash64(F.lit(m), *(F.get(words, i + p) for p in mask)).alias(f"seed{m}") for m, mask in enumerate(MASKS))))

    return (rows.select(key, F.posexplode(_let(hashes, seeds)).alias("at", "seeds"))
            .select(key, "at", *(f"seeds.seed{m}" for m in range(len(MASKS)))))


def _single(rows: DataFrame, key: str) -> DataFrame:
    """A row per seed instead of a row per word."""
    return rows.select(key, "at", F.explode(F.array(*(f"seed{m}" for m in range(len(MASKS))))).alias("seed"))


def _filter(seeds: DataFrame) -> Callable[[Column], Column]:
    """A test that all of ``seeds`` pass and few others do."""
    filled = (seeds.groupBy(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("id"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))")).alias("bits")))
    known = (seeds.sparkSession.range(1 << FILTER_BITS).join(filled, "id", "left")
             .agg(F.array_sort(F.array_agg(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all"))
             .select(F.col("all.bits"))).scalar()

    def maybe(seed: Column) -> Column:
        word = F.get(known, F.shiftrightunsigned(seed, 64 - FILTER_BITS).cast("int"))
        return F.getbit(word, seed.bitwiseAND(63).cast("int")) == 1

    return maybe


def _exact_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents have all words of an item, in order. Documents are only
    split into words when there are items."""
    wanted = items.select("item_id", F.size("item").alias("item_words"), F.xxhash64("item").alias("seed"))
    lengths = wanted.agg(F.collect_set("item_words")).scalar()
    windows = (docs.withColumn("lengths", lengths).filter(F.size("lengths") > 0)
               .select("doc_id", "lengths", word_hashes(F.col("text")).alias("words"))
               .select("doc_id", "words", F.explode("lengths").alias("item_words"))
               .select("doc_id", "item_words", F.posexplode(F.transform(
                   "words", lambda _, i: F.xxhash64(F.slice("words", i + 1, F.col("item_words"))))).alias("doc_word", "seed")))
    return (windows.filter(_filter(wanted)(F.col("seed"))).join(wanted, ["item_words", "seed"])
            .select("doc_id", "item_id", "doc_word", F.col("item_words").alias("matched_words"), "item_words").distinct())


def find_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The benchmark passages in documents: a row per document, item and alignment.

    Columns: ``doc_id``, ``item_id``, ``doc_word`` (where the item's first word
    falls in the document, negative if it is cut off), ``matched_words`` (equal
    aligned words of the whole item) and ``item_words``.

    Null and empty texts match nothing; repeated rows of a document or an item
    count once; other columns are ignored.
    """
    docs = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = (benchmark.select(F.col(item).cast("long").alias("item_id"), word_hashes(F.col(item_text)).alias("item"))
             .filter(F.size("item") > 0).distinct())
    exact = _exact_passages(docs, items.filter(F.size("item") < MIN_SEEDED_WORDS))
    items = items.filter(F.size("item") >= MIN_SEEDED_WORDS)
    item_seeds = _single(_seeds(items, F.col("item"), "item_id"), "item_id")

    maybe, doc_seeds = _filter(item_seeds), _seeds(docs, word_hashes(F.col("text")), "doc_id")
    possible = maybe(F.col("seed0"))
    for m in range(1, len(MASKS)):
        possible = possible | maybe(F.col(f"seed{m}"))
    hits = (_single(doc_seeds.filter(possible), "doc_id")
            .join(item_seeds.withColumnRenamed("at", "item_at"), "seed")
            .groupBy("doc_id", "item_id").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("places")))

    def aligned(words: Column) -> Column:
        return F.transform("places", lambda place: F.struct(place.alias("doc_word"), F.transform(
            "item", lambda w, i: F.when(F.get(words, place + i) == w, 1).otherwise(0)).alias("equal")))

    # a text is split into words once for all places of an item, of which there are at most as many as words
    found = (hits.join(docs, "doc_id").join(items, "item_id")
             .select("doc_id", "item_id", F.size("item").alias("item_words"), F.least(F.size("item"), F.lit(STRETCH)).alias("length"),
                     F.inline(_let(word_hashes(F.col("text")), aligned))))

    def best(equal: Column) -> Column:
        return F.array_max(F.transform(
            F.sequence(F.lit(1), F.size(equal) - F.col("length") + 1),
            lambda i: F.aggregate(F.slice(equal, i, F.col("length")), F.lit(0), lambda a, x: a + x)))

    return (found.filter(_let(F.col("equal"), best) >= F.col("length") - F.floor(F.col("length") * MISMATCHES / STRETCH))
            .select("doc_id", "item_id", "doc_word",
                    F.aggregate("equal", F.lit(0), lambda a, x: a + x).alias("matched_words"), "item_words").distinct()
            .unionByName(exact))
