"""A training corpus from raw documents, stage by stage.

Each stage takes the documents its predecessor kept, as a written table, and
returns those it keeps with the same columns; the last returns their pieces.
Documents without an id, or with one that others have too, are documents like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.benchmark_overlap import benchmark_overlap, is_contaminated
from tidewire.llm.language import UNKNOWN, identify_languages
from tidewire.llm.near_copies import near_copy_groups
from tidewire.llm.personal_data import masked
from tidewire.llm.sampled_pieces import sampled_segmentations, vocabulary_bytes
from tidewire.llm.tables import by_ids, corpus_table, numbered
from tidewire.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language; set ``lang`` of the others to the language found."""
    rows = docs.select(F.struct([name for name in docs.columns if name != "text"]).alias("id"), "text")
    found = identify_languages(rows, docs, with_text=True).where(F.col("lang_pred") != UNKNOWN)
    of = {"text": F.col("text"), "lang": F.col("lang_pred")}
    return found.select([of.get(name, F.col("id")[name]).alias(name) for name in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    rows = numbered(docs)
    groups = near_copy_groups(rows.select(F.col("row_id").alias("id"), "row.text")).withColumnRenamed("id", "row_id")
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", F.xxhash64("row.text").alias("mark"), "row_id")
    places = rows.select("row_id", order.alias("place"))
    first = groups.join(places, "row_id").groupBy("component_id").agg(F.min("place").alias("place")).select("place.row_id")
    return by_ids(rows, stored(first, "firsts"), "left_semi", "row_id").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    rows = numbered(docs)
    found = benchmark_overlap(rows.select(F.col("row_id").alias("doc_id"), "row.text"), corpus_table(spark, sf_dir, "benchmark"))
    found = found.where(is_contaminated()).select(F.col("doc_id").alias("row_id"))
    return by_ids(rows, stored(found, "contaminated"), "left_anti", "row_id").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    clean = masked(numbered(docs).select(F.col("row_id").alias("id"), "row.text", F.col("row").dropFields("text").alias("row")))
    return clean.select(
        [
            F.col("text") if name == "text" else F.length("text").cast("long").alias(name) if name == "n_chars" else F.col("row")[name].alias(name)
            for name in docs.columns
        ]
    )


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    found = sampled_segmentations(docs.select(F.col("doc_id").alias("id"), "text"), vocabulary_bytes())
    return found.withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
