"""Toxicity learned from confirmed toxic texts and unlabelled ones.

What nobody marked as toxic isn't therefore clean, so unlabelled text can't stand
for the negative class.  With the share of toxic texts known, its risk is that of
all unlabelled text less the part that toxic text adds to it.  That difference can
turn negative when the model fits too closely; the non-negative estimator then
steps back instead of going on.

Features are the words of a text and their first letters, so inflected and
compounded forms of a known word count as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.labels import training_rows
from tidewire.llm.quality import Features, joined, probability
from tidewire.llm.tables import corpus_table, id_remainder
from tidewire.llm.wordhash import Chunk, byte_class, text_chunks, words_of
from tidewire.session import ship_package

#: Bytes of a word's beginning that make a feature of their own.
BEGINNINGS = (4, 5, 6)
_LETTERS = byte_class((48, 57), (65, 90), (97, 122), (128, 255))


def _row_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and word beginning of a chunk."""
    words = words_of(chunk, _LETTERS)
    kinds = [words.hashes(), *(words.hashes(n) + np.uint64(n) for n in BEGINNINGS)]
    return np.tile(np.repeat(np.arange(chunk.rows), words.counts), len(kinds)), np.concatenate(kinds)


def extract(chunk: Chunk, known: np.ndarray) -> Features:
    """Which of the ``known`` hashes (in rising order) each text has, scaled to unit length.

    Slot 0 is in every text; the hash at place i has slot i + 1.
    """
    owner, hashes = _row_hashes(chunk)
    place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    hit = np.flatnonzero(known[place] == hashes) if len(known) else place[:0]
    width = len(known) + 1
    keys = np.unique(np.concatenate([owner[hit] * width + place[hit] + 1, np.arange(chunk.rows) * width]))
    offsets = np.searchsorted(keys, np.arange(chunk.rows + 1) * width)
    size = np.diff(offsets)
    return Features(offsets, keys % width, np.repeat(1 / np.sqrt(size), size))


def telling_hashes(toxic: list[Chunk], unlabelled: list[Chunk], lift: float = 2.0) -> np.ndarray:
    """Hashes that toxic texts have ``lift`` times as often as others, and more often than by chance."""
    pairs = []
    for chunk in toxic:
        owner, hashes = _row_hashes(chunk)
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        pairs.append(hashes[np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]])
    known, times = np.unique(np.concatenate(pairs), return_counts=True)
    known, times = known[times >= 3], times[times >= 3]
    among = np.zeros(len(known) + 1)
    for chunk in unlabelled:
        among += np.bincount(extract(chunk, known).slots, minlength=len(known) + 1)
    expected = (among[1:] + 0.5) / sum(c.rows for c in unlabelled) * sum(c.rows for c in toxic)
    return known[(times >= lift * expected) & (times >= expected + 3 * np.sqrt(expected))]


@dataclass
class Linear:
    known: np.ndarray
    bias: float
    weights: np.ndarray

    def margins(self, rows: Features) -> np.ndarray:
        return self.bias + np.add.reduceat(self.weights[rows.slots] * rows.values, rows.offsets[:-1])


def _slice(rows: Features, pick: np.ndarray) -> Features:
    lengths = np.diff(rows.offsets)[pick]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(rows.offsets[pick] - offsets[:-1], lengths) + np.arange(offsets[-1])
    return Features(offsets, rows.slots[at], rows.values[at])


def fit(
    toxic: list[Chunk], unlabelled: list[Chunk], prior: float, steps: int = 2000, batch: int = 128, rate: float = 0.3, seed: int = 3
) -> Linear:
    """Minimise the non-negative risk with the logistic loss, by Adagrad.

    The risk is ``prior * toxic as toxic + max(0, unlabelled as clean - prior * toxic as clean)``.
    """
    known = telling_hashes(toxic, unlabelled)
    positive, other = (joined([extract(chunk, known) for chunk in part]) for part in (toxic, unlabelled))
    rng = np.random.default_rng(seed)
    model = Linear(known, float(np.log(prior / (1 - prior))), np.zeros(len(known) + 1))
    seen, seen_bias = np.full(len(known) + 1, 1e-4), 1.0
    for _ in range(steps):
        p = _slice(positive, rng.integers(0, len(positive.offsets) - 1, batch))
        u = _slice(other, rng.integers(0, len(other.offsets) - 1, batch))
        mp, mu = model.margins(p), model.margins(u)
        clean = np.logaddexp(0, mu).mean() - prior * np.logaddexp(0, mp).mean()
        if clean >= 0:
            ep, eu = -prior * (probability(-mp) + probability(mp)) / batch, probability(mu) / batch
        else:
            ep, eu = prior * probability(mp) / batch, -probability(mu) / batch
        slots = np.concatenate([p.slots, u.slots])
        pull = np.concatenate([np.repeat(ep, np.diff(p.offsets)) * p.values, np.repeat(eu, np.diff(u.offsets)) * u.values])
        slots, place = np.unique(slots, return_inverse=True)
        slope = np.bincount(place, pull) + 1e-6 * model.weights[slots]
        seen[slots] += slope**2
        model.weights[slots] -= rate * slope / np.sqrt(seen[slots])
        shift = ep.sum() + eu.sum()
        seen_bias += shift**2
        model.bias -= rate * shift / np.sqrt(seen_bias)
    return model


def _scorer(model: Linear | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [probability(model.margins(extract(chunk, model.known))) for chunk in text_chunks(batch.column("text"))] if model else []
            scores = np.concatenate(found) if found else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    return score


def _chunks(rows: DataFrame) -> list[Chunk]:
    return [chunk for column in rows.select("text").toArrow().column("text").chunks for chunk in text_chunks(column)]


def toxicity_scores(texts: DataFrame, toxic: DataFrame, unlabelled: DataFrame, prior: float) -> DataFrame:
    """``id, score`` for every row of ``texts`` (columns ``id``, ``text``): the chance that it is toxic.

    Fits on the column ``text`` of ``toxic`` and ``unlabelled``, which must be bounded;
    ``prior`` is the share of toxic texts among the unlabelled.  Null texts are
    scored as empty ones.  With nothing to learn from every score is 0.
    """
    ship_package(texts.sparkSession)
    p, u = _chunks(toxic), _chunks(unlabelled)
    model = fit(p, u, prior) if p and u else None
    kind = texts.select("id").schema[0].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(_scorer(model), f"id {kind}, score double")


def document_toxicity(spark: SparkSession, root: str, per_class: int = 4000, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; ``held_out`` marks the rest.

    Only the toxic labels are used as labels.  All labels together give the share of
    toxic texts, and a sample of all other rows of that part is the unlabelled text.
    """
    texts = corpus_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = corpus_table(spark, root, "labels").withColumnRenamed("doc_id", "id").where(id_remainder("id", 4) != 2)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = training_rows(texts, labels, F.when(F.col("toxic") == 1, 1), per_class)
    unlabelled = training_rows(texts, texts.where(id_remainder("id", 4) != 2), F.lit(0), 2 * per_class)
    found = toxicity_scores(texts, toxic, unlabelled, min(max(prior, 0.001), 0.999)).withColumnRenamed("id", "doc_id")
    held_out = id_remainder("doc_id", 4) == 2
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
