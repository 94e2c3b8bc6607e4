"""Benchmark passages inside training documents, through a positional inverted index.

Every benchmark item is cut into windows of consecutive words.  The corpus is
counted for the benchmark's words, each window is filed under its rarest one, and
the index stores the postings of just those words: document, position and the
words around.  A window is then looked up by its rarest word, moved by that
word's offset, and compared with the words around the posting.  Common words
are never posted, so the index stays near the size of what is found.

Everything is DataFrame operations; nothing leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.tables import corpus_table, looked_up
from tidewire.tables import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words; digits, letters and everything beyond ASCII make up words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Stands for the end of a document; no word is empty.
_END = ""


def words(text: Column) -> Column:
    """Words of a text in order, as written; null has none.  Splitting is several times faster than matching words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), _END)


def lowered(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all else as it is."""
    return F.translate(text, _UPPER, _LOWER)


def term_key(word: Column) -> Column:
    """Number under which the index files a word.

    Words that differ in capitals beyond A-Z share a key, which saves rewriting
    every text; exact matches are told apart when the words around are compared.
    """
    return F.xxhash64(F.lower(word))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id, phrase, length`` for each run of ``size`` words, or for a whole shorter item."""
    cut = items.select("item_id", words(lowered(F.col("text"))).alias("words")).where("size(words) > 0 and item_id is not null")
    last = F.greatest(F.size("words") - size, F.lit(0))
    return (
        cut.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
        .select("item_id", F.slice("words", F.col("start") + 1, F.lit(size)).alias("phrase"))
        .select("item_id", F.array_join("phrase", " ").alias("phrase"), F.size("phrase").alias("length"))
        .distinct()
    )


def _tokens(documents: DataFrame) -> DataFrame:
    """``doc_id, words, position, term`` for every word, and one row for the end of each document."""
    cut = documents.select("doc_id", words(F.col("text")).alias("words"))
    ended = F.concat("words", F.array(F.lit(_END)))
    return cut.select("doc_id", "words", F.posexplode_outer(ended).alias("position", "word")).select(
        "doc_id", "words", "position", term_key(F.col("word")).alias("term")
    )


def filed_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Each distinct window with the one of its words that is rarest in the documents, and its offset.

    Counts may be low by a few: texts are lower-cased whole for speed, and a Greek sigma
    then depends on the word after it.  So a count of nothing doesn't drop a window.
    """
    parts = windows.select("phrase", "length").distinct().select(
        "phrase", "length", F.posexplode(F.split("phrase", " ")).alias("offset", "word")
    ).withColumn("term", term_key(F.col("word")))
    every = documents.select(F.explode_outer(words(F.lower("text"))).alias("word")).select(
        F.xxhash64("word").alias("term")
    )
    counted = looked_up(every, stored(parts.select("term").distinct(), "terms"), "term")
    frequency = counted.groupBy("term").count()
    return (
        parts.join(frequency, "term", "left")
        .groupBy("phrase", "length")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "offset", "term")).alias("rarest"))
        .select("phrase", "length", "rarest.offset", "rarest.term")
    )


def _is_end() -> Column:
    return F.col("term") == term_key(F.lit(_END))


def postings(documents: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """``term, doc_id, position, around, before``: where the terms occur, with up to ``reach`` words each side.

    ``before`` is how many of the words ``around`` come before the posting.  The
    empty word posts the end of every document, at its number of words.
    """
    before = F.least("position", F.lit(reach))
    around = F.slice("words", F.col("position") - before + 1, before + reach + 1)
    return looked_up(_tokens(documents), terms, "term").select(
        "term", "doc_id", "position", F.when(~_is_end(), around).alias("around"), before.alias("before")
    )


def window_matches(index: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, phrase, start, length, exact`` for windows found through their filed words.

    ``exact`` is true where the window stands word for word at ``start``.  It is
    false for a proximity match: all its words stand around the posting, in
    another order or with others between them.
    """
    first = F.col("before") - F.col("offset")
    standing = F.array_join(F.slice("around", F.greatest(first, F.lit(0)) + 1, F.col("length")), " ")
    there = (first >= 0) & (lowered(standing) == F.col("phrase"))
    lacking = F.array_except(F.split("phrase", " "), F.split(lowered(F.array_join("around", " ")), " "))
    start = F.col("position") - F.col("offset")
    return (
        index.join(windows, "term")
        .select("doc_id", "phrase", start.alias("start"), "length", there.alias("exact"), (F.size(lacking) == 0).alias("near"))
        .where("exact or near")
        .drop("near")
    )


def _covered(spans: str) -> Column:
    """Number of positions inside any of the ``start, end`` spans of a document."""
    step = """(seen, span) -> named_struct(
        'n', seen.n + greatest(0, span.end - greatest(seen.reach, span.start)),
        'reach', greatest(seen.reach, span.end))"""
    return F.expr(f"aggregate(array_sort({spans}), named_struct('n', 0, 'reach', 0), {step}, seen -> seen.n)")


def benchmark_overlap(documents: DataFrame, items: DataFrame, size: int = 13) -> DataFrame:
    """How much of each document is benchmark text.

    ``documents`` has ``doc_id, text``; ``items`` has ``item_id, text``.  Returns per
    document ``n_words``, ``n_hit`` (words inside any exact window of ``size`` words),
    ``item_ids`` (sorted texts of the items found) and ``n_near`` (distinct windows
    found by proximity only).  Null and empty texts have no words; items without
    words or id are left out.  Repeated rows of a document count once.
    """
    windows = stored(item_windows(items, size), "windows")
    filed = stored(filed_windows(documents, windows), "filed")
    ends = documents.sparkSession.range(1).select(term_key(F.lit(_END)).alias("term"))
    index = stored(postings(documents, filed.select("term").distinct().unionByName(ends), size - 1), "postings")
    found = stored(window_matches(index.where(~_is_end()), filed), "matches")

    none = {"n_words": "int", "span": "struct<start:int,end:int>", "item": "string", "near": "string"}

    def fact(rows: DataFrame, **columns: Column) -> DataFrame:
        return rows.select("doc_id", *(columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in none.items()))

    exact = found.where("exact")
    facts = [
        fact(index.where(_is_end()), n_words=F.col("position")),
        fact(exact, span=F.struct("start", (F.col("start") + F.col("length")).alias("end"))),
        fact(exact.select("doc_id", "phrase").distinct().join(windows, "phrase"), item=F.col("item_id")),
        fact(found.groupBy("doc_id", "phrase").agg(F.max("exact").alias("exact")).where("not exact"), near=F.col("phrase")),
    ]
    return (
        reduce(DataFrame.unionByName, facts)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.collect_set("span").alias("spans"),
            F.array_sort(F.collect_set("item")).alias("item_ids"),
            F.count_distinct("near").alias("n_near"),
        )
        .select("doc_id", "n_words", _covered("spans").cast("long").alias("n_hit"), "item_ids", "n_near")
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of all documents; contaminated from a twentieth of the words on."""
    found = benchmark_overlap(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "n_near",
    )


def is_contaminated() -> Column:
    """Whether at least one word in twenty, and at least one, is benchmark text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
