"""Articles on one event: titles that share most of their words within two days.

Two titles that share half of their words share one of the rarer half, so an article
is only filed under those.  Articles with one set of words and one band of time, as
long as the allowed distance, always belong together; they are filed once, with their
first and last publish time, which decide about links to the bands beside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.operators.components import components
from tidewire.tables import stored

WORD = r"[\p{L}\p{M}\p{N}]+"
BAND_US = 48 * 3600 * 1_000_000
#: A word is common when more than this share of all words are that word; so there are few such words.
COMMON = 1e-4


def title_words(title: Column) -> Column:
    """The distinct words of a title in small letters; a word is a run of letters, marks and numbers."""
    return F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(WORD), F.lit(0)))


def link_rule(one: str, other: str) -> Column:
    """Whether two word sets share at least half of all their words."""
    shared = F.size(F.array_intersect(one, other))
    return 2 * shared >= F.size(one) + F.size(other) - shared


def filed(articles: DataFrame) -> DataFrame:
    """``node, words, band, first, last, filed_under``: articles with equal words in one band of time, as one row.

    ``articles`` has ``article_id, title, published``.  ``filed_under`` are the words of
    which any similar title has one: the rarest, as far as common words are known.
    """
    time = F.unix_micros("published")
    nodes = stored(
        articles.select("article_id", F.array_sort(title_words(F.col("title"))).alias("words"), time.alias("time"))
        .where("time is not null and size(words) > 0")
        .groupBy("words", F.floor(F.col("time") / BAND_US).alias("band"))
        .agg(F.min("article_id").alias("node"), F.min("time").alias("first"), F.max("time").alias("last")),
        "titles",
    )
    each = nodes.select("node", "band", F.explode("words").alias("word"))
    least = COMMON * (nodes.agg(F.sum(F.size("words"))).first()[0] or 0)
    common = stored(each.groupBy("word").agg(F.count("*").alias("uses")).where(F.col("uses") > least), "common-words")
    ranked = (
        each.join(F.broadcast(common), "word", "left")
        .groupBy("node", "band")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word"))).alias("ranked"))
    )
    kept = F.floor(F.size("ranked") / 2).cast("int") + 1
    return nodes.join(ranked, ["node", "band"]).select(
        "node", "words", "band", "first", "last", F.transform(F.slice("ranked", F.lit(1), kept), lambda r: r.word).alias("filed_under"))


def story_links(articles: DataFrame) -> DataFrame:
    """``a, b``: articles that link others together; every link of the rule joins articles these links join."""
    nodes = stored(filed(articles), "filed")
    one = nodes.select(F.col("node").alias("a"), F.col("words").alias("wa"), F.col("band").alias("ba"), F.col("last").alias("la"),
                       F.explode("filed_under").alias("word"), "band")
    # Each node also stands in the band before its own, where earlier titles look for it.
    other = nodes.select(F.col("node").alias("b"), F.col("words").alias("wb"), F.col("band").alias("bb"), F.col("first").alias("fb"),
                         F.explode("filed_under").alias("word"), F.explode(F.array("band", F.col("band") - 1)).alias("band"))
    near = (F.col("ba") == F.col("bb")) | (F.col("fb") - F.col("la") <= BAND_US)
    alike = (2 * F.size("wa") >= F.size("wb")) & (2 * F.size("wb") >= F.size("wa"))
    pairs = one.join(other, ["word", "band"]).where((F.col("a") != F.col("b")) & near & alike & link_rule("wa", "wb"))
    same = _members(articles, nodes)
    return pairs.select("a", "b").unionByName(same).distinct()


def _members(articles: DataFrame, nodes: DataFrame) -> DataFrame:
    """A link from every article to the node that stands for it."""
    keyed = articles.where("published is not null").select(
        F.col("article_id").alias("a"), F.array_sort(title_words(F.col("title"))).alias("words"),
        F.floor(F.unix_micros("published") / BAND_US).alias("band"))
    return keyed.join(nodes.select("words", "band", F.col("node").alias("b")), ["words", "band"]).where("a <> b").select("a", "b")


def story_groups(articles: DataFrame) -> DataFrame:
    """``article_id, story_id, articles, sources`` for every row of ``articles`` (also with ``source``).

    A story is named by its smallest article id.  An article without a publish time or
    without title words is a story of its own.
    """
    told = components(story_links(articles)).withColumnRenamed("node", "article_id")
    placed = articles.select("article_id", "source").join(told, "article_id", "left").select(
        "article_id", "source", F.coalesce("component", "article_id").alias("story_id"))
    sizes = placed.groupBy("story_id").agg(F.count("*").alias("articles"), F.count_distinct("source").alias("sources"))
    return placed.drop("source").join(sizes, "story_id").select("article_id", "story_id", "articles", "sources")
