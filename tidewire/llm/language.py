"""Language identification with a small convolutional network over raw bytes.

Filters of several widths slide over windows of a fixed number of bytes, each
keeps its strongest match, and a softmax turns those into language
probabilities.  The network is trained with numpy on labelled windows and then
reads every window of every text.  A text's probabilities are those of its
windows, averaged by the bytes they cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewire.llm.labels import some_of_each
from tidewire.llm.tables import corpus_table, id_remainder
from tidewire.llm.wordhash import text_chunks
from tidewire.session import ship_package

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Windows scored at once, few enough for the activations to stay in cache.
_BLOCK = 64
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``filters[w][j]`` holds what byte value b at offset j adds to each filter of width w."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _folded() -> np.ndarray:
    """Byte values with A-Z read as a-z, so that capitals don't hide a language."""
    values = np.arange(256, dtype=np.uint8)
    values[65:91] += 32
    return values


_FOLDED = _folded()
#: Zero bytes after each window, so that every filter also meets its last bytes.
_TAIL = max(WIDTHS) - 1


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, zero-padded; the text and the real bytes of each."""
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // WINDOW))
    owner = np.repeat(np.arange(len(lengths)), counts)
    within = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    real = np.clip(lengths[owner] - within, 0, WINDOW)
    padded = np.concatenate([_FOLDED[data], np.zeros(WINDOW, np.uint8)])
    at = (offsets[owner] + within)[:, None] + np.arange(WINDOW)
    windows = np.zeros((len(owner), WINDOW + _TAIL), np.uint8)
    windows[:, :WINDOW] = np.where(np.arange(WINDOW) < real[:, None], padded[np.minimum(at, len(padded) - 1)], 0)
    return windows, owner, real


def _responses(filters: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Response of every filter of one width at every position of every window."""
    total = filters[0][windows[:, :WINDOW]]
    for j in range(1, len(filters)):
        total += filters[j][windows[:, j : j + WINDOW]]
    return total


def _pair_tables(filters: dict[int, np.ndarray]) -> list[np.ndarray]:
    """What each pair of neighbouring bytes adds at offsets 0, 2, ... to the filters that reach there.

    Filters are in order of width, so those that reach an offset are the last
    columns.  Looking up pairs halves the work of looking up single bytes.
    """
    tables = []
    for j in range(0, max(filters), 2):
        parts = []
        for width in sorted(w for w in filters if w > j):
            second = filters[width][j + 1] if width > j + 1 else np.zeros_like(filters[width][j])
            parts.append((filters[width][j][:, None] + second[None]).reshape(65536, -1))
        tables.append(np.ascontiguousarray(np.concatenate(parts, 1)))
    return tables


def _strongest(tables: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Strongest response of every filter in every window, by pair tables."""
    wide = np.concatenate([windows, np.zeros((len(windows), 1), np.uint8)], 1).astype(np.intp)
    pairs = wide[:, :-1] * 256 + wide[:, 1:]
    total = np.take(tables[0], pairs[:, :WINDOW], axis=0, mode="clip")
    for j, table in enumerate(tables[1:], 1):
        total[:, :, -table.shape[1] :] += np.take(table, pairs[:, 2 * j : 2 * j + WINDOW], axis=0, mode="clip")
    return total.max(1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(windows: np.ndarray, labels: list[str], steps: int = 800, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled windows by stochastic gradient descent with Adagrad."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    filters = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    size = FILTERS * len(WIDTHS)
    shift = np.zeros(size, np.float32)
    weights = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    seen = {id(p): np.full_like(p, 1e-3) for p in (*filters.values(), shift, weights, bias)}

    def descend(p: np.ndarray, slope: np.ndarray, rate: float) -> None:
        seen[id(p)] += slope * slope
        p -= rate * slope / np.sqrt(seen[id(p)])

    for _ in range(steps):
        pick = rng.integers(0, len(windows), batch)
        x = windows[pick]
        best, where = [], []
        for w in WIDTHS:
            response = _responses(filters[w], x)
            at = response.argmax(1)
            where.append(at)
            best.append(np.take_along_axis(response, at[:, None, :], 1)[:, 0])
        raw = np.concatenate(best, 1) + shift
        active = np.maximum(raw, 0)
        error = _softmax(active @ weights + bias)
        error[np.arange(batch), target[pick]] -= 1
        error /= batch
        back = (error @ weights.T) * (raw > 0)
        descend(weights, active.T @ error + 1e-4 * weights, 0.05)
        descend(bias, error.sum(0), 0.05)
        descend(shift, back.sum(0), 0.05)
        for i, w in enumerate(WIDTHS):
            part, slope = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(filters[w])
            for j in range(w):
                byte = x[np.arange(batch)[:, None], where[i] + j]
                np.add.at(slope[j], (byte, np.arange(FILTERS)), part)
            descend(filters[w], slope, 0.1)
    return ByteNetwork(languages, filters, shift, weights, bias)


def probabilities(
    model: ByteNetwork, data: np.ndarray, offsets: np.ndarray, tables: list[np.ndarray] | None = None
) -> np.ndarray:
    """Language probabilities of each text of a byte buffer."""
    windows, owner, real = _windows(data, offsets)
    found = np.empty((len(windows), len(model.languages)), np.float64)
    tables = _pair_tables(model.filters) if tables is None else tables
    for i in range(0, len(windows), _BLOCK):
        block = windows[i : i + _BLOCK]
        active = np.maximum(_strongest(tables, block) + model.shift, 0)
        found[i : i + _BLOCK] = _softmax(active @ model.weights + model.bias)
    weight = np.maximum(real, 1)[:, None]
    first = np.searchsorted(owner, np.arange(len(offsets) - 1))
    return np.add.reduceat(found * weight, first) / np.add.reduceat(weight, first)


def labelled_windows(texts: DataFrame, per_language: int) -> tuple[np.ndarray, list[str]]:
    """One window from each of at most ``per_language`` texts of every language.

    The texts and the places of their windows follow a hash of the text, so the
    choice is the same in every run.
    """
    mark = F.xxhash64("text")
    place = F.pmod("mark", F.greatest(F.col("n") - WINDOW, F.lit(0)) + 1).cast("int") + 1
    windows = (
        texts.where("lang is not null and length(text) > 0")
        .select("lang", mark.alias("mark"), F.encode("text", "UTF-8").alias("bytes"))
        .select("lang", "mark", F.octet_length("bytes").alias("n"), "bytes")
        .select("lang", "mark", F.substring("bytes", place, F.lit(WINDOW)).alias("bytes"))
    )
    picked = some_of_each(windows, "lang", ["mark", "bytes"], per_language).select("lang", "bytes")
    picked = picked.toPandas().sort_values(["lang", "bytes"])
    offsets = np.concatenate([[0], np.cumsum([len(value) for value in picked["bytes"]])]).astype(np.int64)
    windows, _, _ = _windows(np.frombuffer(b"".join(picked["bytes"]), np.uint8), offsets)
    return windows, picked["lang"].tolist()


#: Texts held as Python strings at once.
_STRINGS = 500


def _readable(texts: pa.Array) -> np.ndarray:
    """Which texts have a letter."""
    parts = (texts.slice(i, _STRINGS).to_pylist() for i in range(0, len(texts), _STRINGS))
    return np.array([x is not None and any(map(str.isalpha, x)) for part in parts for x in part], bool)


def _scorer(model: ByteNetwork | None, kept: list[str]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _pair_tables(model.filters) if model else None
        for batch in batches:
            texts = batch.column("text")
            readable = _readable(texts)
            names = np.full(len(texts), UNKNOWN, object)
            scores = np.zeros(len(texts))
            for chunk in text_chunks(texts) if model else ():
                p = probabilities(model, chunk.data, chunk.offsets, tables)
                rows = slice(chunk.first, chunk.first + chunk.rows)
                names[rows], scores[rows] = np.array(model.languages, object)[p.argmax(1)], p.max(1)
            names[~readable], scores[~readable] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(names, pa.string()), pa.array(np.minimum(scores, 1.0))],
                [*kept, "lang_pred", "score"],
            )

    return score


def identify_languages(texts: DataFrame, labelled: DataFrame, per_language: int = 1500, with_text: bool = False) -> DataFrame:
    """``id, lang_pred, score`` for every row of ``texts`` (columns ``id`` of any type, ``text``).

    Trains on ``labelled`` (``text``, ``lang``; null labels are left out), on at most
    ``per_language`` texts of each language.  ``score`` is the probability of the
    predicted language.  Null texts and texts without a letter, and every text
    when nothing is labelled, are ``und`` with score 0.  ``with_text`` returns ``text`` too,
    behind ``id``, so that callers who need it don't send it along a second time.
    """
    ship_package(texts.sparkSession)
    windows, labels = labelled_windows(labelled, per_language)
    model = train(windows, labels) if labels else None
    kept = ["id", "text"] if with_text else ["id"]
    kind = StructType([texts.schema[name] for name in kept]).add("lang_pred", "string").add("score", "double")
    return texts.select("id", "text").mapInArrow(_scorer(model, kept), kind)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    documents = corpus_table(spark, root, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    found = identify_languages(documents.select(F.col("doc_id").alias("id"), "text"), documents.where(~held_out))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
