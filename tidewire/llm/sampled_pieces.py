"""SentencePiece segmentations sampled without replacement, and their decoding.

The pieces of a vocabulary make a lattice over each text: every path is one
segmentation, likelier the more common its pieces are.  Subword regularisation
wants several different paths of one text.  Gumbel top-k gives them: add Gumbel
noise to the log-probability of every path and take the k highest.  A best-first
search finds those without listing the paths.  The noise of a whole region of
paths is drawn at once, its best path is drawn piece by piece, and what remains
of the region (the same first pieces, then another one) waits with a lower bound
of its own.

Noise depends on the row's key and the place in the text alone, so a row gets the
same segmentations in every run and on every cluster.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.tables import corpus_table
from tidewire.llm.wordhash import Chunk, Words, mix64, text_chunks, words_of
from tidewire.session import ship_package

_SPACE = 0x20
_MARK = "▁"
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_bytes(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the byte-fallback one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@dataclass
class Pieces:
    """A vocabulary as bytes, with a space for the word mark.

    ``keys`` are the hashes of the ordinary pieces in rising order and ``ids`` and
    ``scores`` their ids and log-probabilities.  ``single`` are the pieces that
    stand for one byte each, and ``texts`` the bytes of every id.  Keys that begin with
    the same 16 bits start at their place in ``first``, and are ``crowd`` at most.
    """

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    crowd: int
    single: np.ndarray
    single_score: float
    texts: list[bytes]


def _hashes(parts: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    found = words_of(Chunk(0, data, np.array([0, len(data)])), np.ones(256, bool), lower=False)
    return Words(np.concatenate([[0], ends[:-1]]), ends, np.array([0, len(parts)]), found.sums).hashes()


def read_pieces(model: bytes) -> Pieces:
    """Pieces of a model whose vocabulary is ordered by merge rank.

    Such models rank their pieces but give no probabilities; Zipf's law turns the
    rank into one.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    single = np.full(256, -1, np.int32)
    texts: list[bytes] = [b""] * size
    ordinary = []
    for i in range(size):
        if processor.is_byte(i):
            value = int(processor.id_to_piece(i)[3:5], 16)
            single[value], texts[i] = i, bytes([value])
        elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
            texts[i] = processor.id_to_piece(i).replace(_MARK, " ").encode()
            if b" " not in texts[i][1:]:
                ordinary.append(i)
    rank = np.argsort(np.argsort([-processor.get_score(i) for i in ordinary], kind="stable"))
    scores = -np.log(rank + 3.0)
    scores -= np.log(np.exp(scores).sum())
    keys = _hashes([texts[i] for i in ordinary])
    order = np.argsort(keys)
    first = np.searchsorted(keys[order], np.arange(1 << 16, dtype=np.uint64) << np.uint64(48))
    crowd = int(np.diff(first, append=len(keys)).max())
    return Pieces(
        keys=np.concatenate([keys[order], np.full(crowd, 2**64 - 1, np.uint64)]),
        ids=np.concatenate([np.array(ordinary, np.int32)[order], np.full(crowd, -1, np.int32)]),
        scores=np.concatenate([scores[order], np.full(crowd, -np.inf)]),
        sizes=np.unique([len(texts[i]) for i in ordinary]),
        first=first,
        crowd=crowd,
        single=single,
        single_score=float(scores.min()) - 1,
        texts=texts,
    )


def _look_up(pieces: Pieces, keys: np.ndarray) -> np.ndarray:
    """Place of each key among the pieces, or -1."""
    at = pieces.first[(keys >> np.uint64(48)).astype(np.intp)]
    found = np.where(pieces.keys[at] == keys, at, -1)
    for _ in range(pieces.crowd - 1):
        at = at + 1
        np.copyto(found, at, where=pieces.keys[at] == keys)
    return found


@dataclass
class Lattice:
    """Paths of a set of distinct words; a node is a byte position of one of them.

    The ``many[n]`` ways on from node n begin at ``first[n]``, longest piece first:
    the piece's id, the node it leads to, the log-probability of taking it, and the
    running sum of probabilities within the node.  ``roots`` are the words'
    first nodes; a node that ends a word has no way on.
    """

    roots: np.ndarray
    first: np.ndarray
    many: np.ndarray
    ids: np.ndarray
    onward: np.ndarray
    steps: np.ndarray
    sums: np.ndarray


def build_lattice(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Lattice:
    """The lattice of the words ``data[start:end]``."""
    lengths = ends - starts
    roots = np.concatenate([[0], np.cumsum(lengths + 1)])
    total, roots = int(roots[-1]), roots[:-1]
    within = np.arange(total) - np.repeat(roots, lengths + 1)
    left = np.repeat(lengths, lengths + 1) - within
    text = data[np.minimum(np.repeat(starts, lengths + 1) + within, len(data) - 1)]
    width = 1 + (text >= 0xC0) + (text >= 0xE0) + (text >= 0xF0).astype(np.int64)
    begins = ((text & 0xC0) != 0x80) & (left > 0)
    sums = words_of(Chunk(0, text, np.array([0, total])), np.ones(256, bool), lower=False).sums

    ways, covered = [], np.zeros(total, bool)
    at = np.flatnonzero(begins)
    for size in pieces.sizes.tolist():
        at = at[left[at] >= size]
        if not len(at):
            break
        found = _look_up(pieces, Words(at, at + size, at[:0], sums).hashes())
        hit = np.flatnonzero(found >= 0)
        if len(hit):
            found, own = found[hit], at[hit]
            ways.append((own, np.full(len(own), size), pieces.ids[found], pieces.scores[found]))
            covered[own[width[own] == size]] = True
    alone = np.flatnonzero(begins & ~covered)
    for i in range(4):
        own = alone[(width[alone] > i) & (left[alone] > i)] + i
        ways.append((own, np.ones(len(own), np.int64), pieces.single[text[own]], np.full(len(own), pieces.single_score)))

    node, size, ids, scores = (np.concatenate(part) for part in zip(*reversed(ways), strict=True))
    order = np.argsort(left[node] * total + node, kind="stable")
    node, size, ids, scores = node[order], size[order], ids[order], scores[order]
    onward = node + size
    heads = np.flatnonzero(np.append(True, node[1:] != node[:-1]) if len(node) else node)
    owners, counts = node[heads], np.diff(np.append(heads, len(node)))
    reach = np.where(left > 0, -np.inf, 0.0)
    levels = np.flatnonzero(np.append(True, np.diff(left[owners]) != 0))
    for i, j in zip(levels.tolist(), np.append(levels[1:], len(owners)).tolist(), strict=True):
        begin, end = heads[i], heads[j] if j < len(heads) else len(node)
        through = scores[begin:end] + reach[onward[begin:end]]
        reach[owners[i:j]] = np.logaddexp.reduceat(through, heads[i:j] - begin)
    steps = scores + reach[onward] - np.repeat(reach[owners], counts)
    steps[np.repeat(counts, counts) == 1] = 0.0
    running = np.cumsum(np.exp(steps))
    running -= np.repeat(running[heads] - np.exp(steps[heads]), counts)
    running[np.append(heads[1:], len(node)) - 1] = np.inf
    first = np.zeros(total, np.int64)
    first[owners] = heads
    many = np.zeros(total, np.int64)
    many[owners] = counts
    return Lattice(roots, first, many, ids, onward, steps, running)


def _uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, neither included, from seeds."""
    return ((mix64(seed) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _draw(lattice: Lattice, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Walk from every node to the end of its word: the ways taken, in order, and how many by each walk."""
    counts = np.zeros(len(nodes), np.int64)
    walking = np.flatnonzero(lattice.many[nodes] > 0)
    now, trail, step = nodes[walking], [], 0
    while len(walking):
        way = lattice.first[now]
        chance = _uniform(seeds[walking] + np.uint64(step))
        on = np.flatnonzero(chance >= lattice.sums[way])
        while len(on):
            way[on] += 1
            on = on[chance[on] >= lattice.sums[way[on]]]
        trail.append((walking, way))
        counts[walking] += 1
        now = lattice.onward[way]
        on = np.flatnonzero(lattice.many[now] > 0)
        walking, now, step = walking[on], now[on], step + 1
    first = np.cumsum(counts) - counts
    taken = np.empty(int(counts.sum()), np.int64)
    for i, (who, way) in enumerate(trail):
        taken[first[who] + i] = way
    return taken, counts


def _below(bound: float, mass: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Gumbel noise of regions with the given log-masses, given that it lies below ``bound``."""
    return -np.logaddexp(-bound, np.log(-np.log(uniform)) - mass)


#: Noise from 53-bit numbers spans less than this, so a region so far below another never comes before it.
_SPAN = 45.0


@dataclass
class _Path:
    """One sampled segmentation: its ways and their words, and the regions that wait beside its first pieces."""

    ways: np.ndarray
    words: np.ndarray
    before: np.ndarray
    waiting: np.ndarray
    barred: dict[int, list[int]]


def _ways_on(lattice: Lattice, way: int) -> np.ndarray:
    """All ways on from the node that a way leaves."""
    start = way
    while start > 0 and lattice.sums[start - 1] != np.inf:
        start -= 1
    end = way
    while lattice.sums[end] != np.inf:
        end += 1
    return np.arange(start, end + 1)


def _place(lattice: Lattice, ways: np.ndarray, words: np.ndarray, noise: float, own: int, seed: np.uint64, samples: int) -> _Path:
    """A path whose first ``own`` pieces stand beside regions that belong to another path."""
    part = 64
    while True:
        steps = lattice.steps[ways[:part]]
        before = np.cumsum(steps) - steps
        aside = np.full(len(steps), -np.inf)
        open_ = np.flatnonzero(steps < 0)
        aside[open_] = before[open_] + np.log(-np.expm1(steps[open_]))
        aside[:own] = -np.inf
        if part >= len(ways) or (part > own and before[-1] < aside.max() - _SPAN * samples):
            break
        part *= 4
    waiting = np.full(len(steps), -np.inf)
    open_ = np.flatnonzero(aside > -np.inf)
    waiting[open_] = _below(noise, aside[open_], _uniform(seed + open_.astype(np.uint64)))
    return _Path(ways, words, before, waiting, {})


def _fork(lattice: Lattice, path: _Path, at: int, seed: np.uint64) -> int:
    """Take another way beside piece ``at`` of a path; what is left of that region waits on."""
    noise, own = float(path.waiting[at]), int(path.ways[at])
    barred = path.barred.setdefault(at, [own])
    ways = np.setdiff1d(_ways_on(lattice, own), barred)
    total = np.cumsum(np.exp(lattice.steps[ways]))
    pick = int((_uniform(seed) * total[-1] >= total[:-1]).sum())
    barred.append(int(ways[pick]))
    rest = np.delete(lattice.steps[ways], pick)
    path.waiting[at] = -np.inf
    if len(rest):
        path.waiting[at] = _below(noise, path.before[at] + np.logaddexp.reduce(rest), _uniform(seed + np.uint64(1)))
    return int(ways[pick])


def sample_chunk(pieces: Pieces, chunk: Chunk, keys: np.ndarray, samples: int) -> list[tuple[int, int, np.ndarray, float, float]]:
    """``row, sample, piece ids, log-probability, log-inclusion`` of every text of a chunk."""
    rows = chunk.rows
    data = np.insert(chunk.data, chunk.offsets[:-1], _SPACE)
    offsets = chunk.offsets + np.arange(rows + 1)
    starts = np.flatnonzero(data == _SPACE)
    ends = np.append(starts[1:], len(data))
    first = np.searchsorted(starts, offsets)
    sums = words_of(Chunk(0, data, np.array([0, len(data)])), np.ones(256, bool), lower=False).sums
    _, example, kind = np.unique(Words(starts, ends, first, sums).hashes(), return_index=True, return_inverse=True)
    lattice = build_lattice(pieces, data, starts[example], ends[example])
    roots = lattice.roots[kind]

    per_row = np.diff(first)
    place = np.arange(len(starts), dtype=np.uint64) - np.repeat(first[:-1], per_row).astype(np.uint64)
    seeds = mix64(np.repeat(keys, per_row) + place * _GOLD)
    turns = mix64(keys[:, None] + np.arange(1, samples + 1, dtype=np.uint64) * _GOLD)
    full = np.flatnonzero(np.diff(chunk.offsets) > 0).tolist()

    ways, counts = _draw(lattice, roots, seeds)
    words = np.repeat(np.arange(len(starts)), counts)
    edge = np.searchsorted(words, first)
    tops = -np.log(-np.log(_uniform(keys ^ _GOLD)))
    paths: dict[int, list[_Path]] = {}
    for row in full:
        part = slice(edge[row], edge[row + 1])
        paths[row] = [_place(lattice, ways[part], words[part], float(tops[row]), 0, turns[row, 0], samples)]

    for turn in range(1, samples):
        forks, begins, places = [], [], []
        for row in full:
            best = max(paths[row], key=lambda p: p.waiting.max())
            at = int(best.waiting.argmax())
            noise = float(best.waiting[at])
            if noise == -np.inf:
                continue
            way, word = _fork(lattice, best, at, turns[row, turn]), int(best.words[at])
            forks.append((row, best, at, way, noise))
            begins += [lattice.onward[way : way + 1], roots[word + 1 : first[row + 1]]]
            places.append(np.arange(word, first[row + 1]))
        if not forks:
            break
        place = np.concatenate(places)
        ways, counts = _draw(lattice, np.concatenate(begins), mix64(seeds[place] + np.full(1, turn, np.uint64)))
        words = np.repeat(place, counts)
        done = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, places)])]
        for i, (row, best, at, way, noise) in enumerate(forks):
            part = slice(done[i], done[i + 1])
            ahead = np.concatenate([best.ways[:at], [way], ways[part]])
            own = np.concatenate([best.words[: at + 1], words[part]])
            paths[row].append(_place(lattice, ahead, own, noise, at + 1, turns[row, turn] + np.full(1, 2, np.uint64), samples))

    found = []
    for row in range(rows):
        if row not in paths:
            found.append((chunk.first + row, 1, np.zeros(0, np.int32), 0.0, 0.0))
            continue
        cut = max(p.waiting.max() for p in paths[row])
        for i, path in enumerate(paths[row], 1):
            chance = float(lattice.steps[path.ways].sum())
            over = min(chance - cut, 700.0)
            included = over if over < -30 else float(np.log(-np.expm1(-np.exp(over))))
            found.append((chunk.first + row, i, lattice.ids[path.ways], chance, included))
    return found


def decode(pieces: Pieces, ids: np.ndarray) -> bytes:
    """The text of a segmentation, without the space put before its first word."""
    return b"".join(map(pieces.texts.__getitem__, ids.tolist()))[1:]


def _sampler(model: bytes, samples: int, chunk_bytes: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = read_pieces(model)
        for batch in batches:
            keys = mix64(np.asarray(batch.column("key")).astype(np.int64).view(np.uint64))
            for chunk in text_chunks(batch.column("text"), chunk_bytes):
                found = sample_chunk(pieces, chunk, keys[chunk.first : chunk.first + chunk.rows], samples)
                rows, places, ids, chances, included = zip(*found, strict=True)
                exact = [
                    decode(pieces, own) == chunk.data[chunk.offsets[row - chunk.first] : chunk.offsets[row - chunk.first + 1]].tobytes()
                    for row, own in zip(rows, ids, strict=True)
                ]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(rows)),
                        pa.array(places, pa.int32()),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32())),
                        pa.array(chances, pa.float64()),
                        pa.array(included, pa.float64()),
                        pa.array(exact),
                    ],
                    ["id", "sample", "piece_ids", "log_probability", "log_inclusion", "decodes"],
                )

    return sample


def sampled_segmentations(texts: DataFrame, model: bytes, samples: int = 2, chunk_bytes: int = 1 << 18) -> DataFrame:
    """Up to ``samples`` different segmentations of every row of ``texts`` (columns ``id``, ``text``).

    Returns ``id, sample`` (from 1, in the order found), ``piece_ids``,
    ``log_probability`` of the segmentation, ``log_inclusion`` (log of its chance to
    be among the samples, for importance weights) and ``decodes``, whether the
    pieces give back the text byte for byte.  A text with fewer segmentations
    returns all it has.  Null and empty texts have one, without pieces.  Rows that
    are equal in id and text get equal segmentations.
    """
    ship_package(texts.sparkSession)
    kind = texts.select("id").schema[0].dataType.simpleString()
    keyed = texts.select("id", "text", F.xxhash64(F.col("id").cast("string")).alias("key"))
    return keyed.mapInArrow(
        _sampler(model, samples, chunk_bytes),
        f"id {kind}, sample int, piece_ids array<int>, log_probability double, log_inclusion double, decodes boolean",
    )


def document_segmentations(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Two different segmentations of every whole document."""
    texts = corpus_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return sampled_segmentations(texts, vocabulary_bytes(model_path)).withColumnRenamed("id", "doc_id")
