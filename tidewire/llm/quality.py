"""Text quality by a factorisation machine.

Features are hashed words, weighted by their share of the text, and binned
measures of its structure: capitals, symbols, digits, repetition, word and line
lengths, size.  The machine adds a weight per feature and an interaction per pair
of features, the inner product of two short vectors.  The sum over all pairs
equals half the squared sum of the vectors less the sum of their squares, so a
text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.labels import training_rows
from tidewire.llm.tables import corpus_table, id_remainder
from tidewire.llm.wordhash import Chunk, byte_class, text_chunks, words_of
from tidewire.session import ship_package

WORD_SLOTS = 1 << 14
BINS = 12
RANK = 4

_CLASSES = {
    "capitals": byte_class((65, 90)),
    "symbols": byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
    "digits": byte_class((48, 57)),
    "lines": byte_class((10, 10)),
    "spaces": byte_class((32, 32)),
}
_MEASURES = len(_CLASSES) + 5
FEATURES = WORD_SLOTS + _MEASURES * BINS


@dataclass
class Features:
    """Sparse rows: the features of row i are ``slots[offsets[i]:offsets[i + 1]]`` with ``values``."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def _per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between offsets; zero for an empty row."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def extract(chunk: Chunk) -> Features:
    """Word and structure features of every text of a chunk."""
    rows, size = chunk.rows, np.maximum(np.diff(chunk.offsets), 1)
    words = words_of(chunk)
    hashes, counts = words.hashes(), np.maximum(words.counts, 1)
    owner = np.repeat(np.arange(rows), words.counts)
    slots = (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
    keys, times = np.unique(owner * WORD_SLOTS + slots, return_counts=True)
    word_row = keys // WORD_SLOTS

    repeated = np.zeros(len(hashes))
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    shares = [_per_row(kind[chunk.data], chunk.offsets) / size for kind in _CLASSES.values()]
    shares += [
        np.bincount(word_row, minlength=rows) / counts,
        _per_row(repeated, words.offsets) / counts,
        np.bincount(word_row, times.astype(np.float64) ** 2, minlength=rows) / counts**2,
    ]
    scaled = [np.sqrt(np.clip(x, 0, 1)) * BINS for x in shares]
    scaled += [np.log2(size / counts), np.log2(size) / 2]
    bins = np.clip(np.stack(scaled, 1).astype(np.int64), 0, BINS - 1)
    measures = WORD_SLOTS + np.arange(_MEASURES) * BINS + bins

    every_row = np.concatenate([word_row, np.repeat(np.arange(rows), _MEASURES)])
    order = np.argsort(every_row, kind="stable")
    slots = np.concatenate([keys % WORD_SLOTS, measures.ravel()])[order]
    values = np.concatenate([times / counts[word_row], np.full(measures.size, 1 / np.sqrt(_MEASURES))])[order]
    return Features(np.searchsorted(every_row[order], np.arange(rows + 1)), slots, values)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, rows: Features) -> np.ndarray:
        """Log-odds of every row, by the sum-of-squares identity."""
        x, begin = rows.values, rows.offsets[:-1]
        vectors = self.vectors[rows.slots] * x[:, None]
        total = np.add.reduceat(vectors, begin, axis=0)
        squares = np.add.reduceat((vectors * vectors).sum(1), begin)
        return self.bias + np.add.reduceat(self.weights[rows.slots] * x, begin) + 0.5 * ((total * total).sum(1) - squares)


def probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fit(rows: Features, labels: np.ndarray, passes: int = 12, batch: int = 64, rate: float = 0.1, seed: int = 5) -> FactorisationMachine:
    """Logistic loss, Adagrad steps over shuffled batches."""
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, RANK)))
    seen_bias, seen_weights, seen_vectors = 1e-6, np.full(FEATURES, 1e-6), np.full((FEATURES, RANK), 1e-3)
    lengths = np.diff(rows.offsets)
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for i in range(0, len(order), batch):
            pick = order[i : i + batch]
            offsets = np.concatenate([[0], np.cumsum(lengths[pick])])
            at = np.repeat(rows.offsets[pick] - offsets[:-1], lengths[pick]) + np.arange(offsets[-1])
            part = Features(offsets, rows.slots[at], rows.values[at])
            error = (probability(model.margins(part)) - labels[pick]) / len(pick)
            own, x = np.repeat(error, lengths[pick]), part.values
            vectors = model.vectors[part.slots]
            total = np.repeat(np.add.reduceat(vectors * x[:, None], offsets[:-1], axis=0), lengths[pick], axis=0)
            slots, place = np.unique(part.slots, return_inverse=True)
            slope = np.bincount(place, own * x) + 1e-5 * model.weights[slots]
            steep = (own * x)[:, None] * (total - vectors * x[:, None])
            steep = np.stack([np.bincount(place, steep[:, f]) for f in range(RANK)], 1) + 1e-5 * model.vectors[slots]
            seen_bias += error.sum() ** 2
            seen_weights[slots] += slope**2
            seen_vectors[slots] += steep**2
            model.bias -= rate * error.sum() / np.sqrt(seen_bias)
            model.weights[slots] -= rate * slope / np.sqrt(seen_weights[slots])
            model.vectors[slots] -= rate * steep / np.sqrt(seen_vectors[slots])
    return model


def joined(parts: list[Features]) -> Features:
    ends = np.cumsum([0] + [len(p.slots) for p in parts])
    offsets = [p.offsets[:-1] + end for p, end in zip(parts, ends, strict=False)]
    return Features(
        np.concatenate([*offsets, ends[-1:]]), np.concatenate([p.slots for p in parts]), np.concatenate([p.values for p in parts])
    )


def _scorer(model: FactorisationMachine | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [probability(model.margins(extract(chunk))) for chunk in text_chunks(batch.column("text"))] if model else []
            scores = np.concatenate(found) if found else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    return score


def quality_scores(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """``id, score`` for every row of ``texts`` (columns ``id``, ``text``): the chance that its label is 1.

    Fits on ``labelled`` (``text``, ``label`` 0 or 1), which must be bounded, as
    ``training_rows`` makes it.  Null texts are scored as empty ones.  With no
    labelled row every score is 0.5.
    """
    ship_package(texts.sparkSession)
    rows = labelled.select("label", "text").toArrow()
    parts = [extract(chunk) for column in rows.column("text").chunks for chunk in text_chunks(column)]
    model = fit(joined(parts), np.asarray(rows.column("label"), np.float64)) if parts else None
    kind = texts.select("id").schema[0].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(_scorer(model), f"id {kind}, score double")


def document_quality(spark: SparkSession, root: str, per_class: int = 3000, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    texts = corpus_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = corpus_table(spark, root, "labels").withColumnRenamed("doc_id", "id").where(id_remainder("id", 5) != 0)
    found = quality_scores(texts, training_rows(texts, labels, F.col("quality"), per_class)).withColumnRenamed("id", "doc_id")
    held_out = id_remainder("doc_id", 5) == 0
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
