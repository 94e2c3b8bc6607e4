"""Passages that repeat themselves: stretches of words with a period.

Suffixes of a text are sorted, and neighbours in that order are joined by falling
length of what they share, as Kruskal's algorithm joins edges.  Each class keeps its
positions in order.  When joining makes two positions neighbours that lie no farther
apart than the words they share, a period begins there, and no shorter one does.
Every run shows itself at its first word, so nothing is extended afterwards.

A run of ``least`` words shares at least half as many with itself one period on, so
only positions whose next ``least / 2`` words recur in the text are looked at.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewire.llm.wordhash import Chunk, Words, text_chunks, words_of
from tidewire.session import ship_package


def _numbers(chunk: Chunk, words: Words) -> np.ndarray:
    """Equal numbers for equal words of one text, and a number of its own after each text."""
    spans = np.stack([words.starts, words.ends], 1).ravel()
    borders = np.append(spans, len(chunk.data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(spans), pa.py_buffer(borders), pa.py_buffer(chunk.data))
    own = np.asarray(pieces.take(pa.array(np.arange(0, len(spans), 2))).dictionary_encode().indices).astype(np.int64)
    row = np.repeat(np.arange(chunk.rows), words.counts)
    own += row * (len(own) + 1)
    return np.insert(own, words.offsets[1:], np.arange(1, chunk.rows + 1) * (len(own) + 1) - 1)


def _ranked(order: np.ndarray, first: np.ndarray, second: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the suffixes of ``order`` by two keys; their order, the rank of each, and who shares it.

    ``places`` are where they stand among all suffixes; a rank is the place of the first that has it.
    """
    moved = np.lexsort((second, first))
    order, first, second = order[moved], first[moved], second[moved]
    new = np.ones(len(order), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(order)))
    return order, np.repeat(places[starts], sizes), np.repeat(sizes > 1, sizes)


def sorted_suffixes(numbers: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that have their first ``shared`` words in common with another, in order.

    The second array is true where such a group begins.
    """
    n = len(numbers)
    places, known, groups = np.arange(n), 1, None
    whole, rank_of, alike = _ranked(places, numbers, np.zeros(n, np.int64), places)
    order, rank = whole.copy(), np.empty(n, np.int64)
    rank[order] = rank_of
    while True:
        order, places = order[alike], places[alike]
        if groups is None and known == shared:
            groups = (places, rank[order])
        if not len(order):
            break
        step = known if known >= shared else min(known, shared - known)
        after = rank[np.minimum(order + step, n - 1)]
        order, rank_of, alike = _ranked(order, rank[order], after, places)
        rank[order] = rank_of
        whole[places] = order
        known += step
    if groups is None:
        return order, np.zeros(0, bool)
    places, group = groups
    begins = np.ones(len(group), bool)
    begins[1:] = group[1:] != group[:-1]
    return whole[places], begins


def shared_words(numbers: np.ndarray, order: np.ndarray, begins: np.ndarray, least: int) -> np.ndarray:
    """How many words each suffix of ``order`` shares with the one before it; 0 where a group begins.

    Taken in text order, what two neighbours share ends no earlier than for the position
    before, so each word is compared about once.
    """
    before = np.full(len(order), -1)
    before[1:] = order[:-1]
    before[begins] = -1
    in_text = np.argsort(order)
    found, reach, text = [], 0, numbers.tolist()
    for at, other in zip(order[in_text].tolist(), before[in_text].tolist(), strict=True):
        if other < 0:
            found.append(0)
            continue
        length = max(least, reach - at)
        while text[at + length] == text[other + length]:
            length += 1
        reach = at + length
        found.append(length)
    shared = np.empty(len(order), np.int64)
    shared[in_text] = found
    return shared


def new_neighbours(order: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """``first, second, shared`` of positions that become neighbours no farther apart than what they share."""
    falling = np.argsort(-shared[1:], kind="stable") + 1
    falling = falling[shared[falling] > 0]
    classes: dict[int, list[int]] = {}
    found = []
    for a, b, length in zip(order[falling - 1].tolist(), order[falling].tolist(), shared[falling].tolist(), strict=True):
        small, large = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(small) > len(large):
            small, large = large, small
        gaps = [bisect_left(large, position) for position in small]
        for i, (gap, position) in enumerate(zip(gaps, small, strict=True)):
            if gap and (i == 0 or gaps[i - 1] < gap) and position - large[gap - 1] <= length:
                found.append((large[gap - 1], position, length))
            if gap < len(large) and (i + 1 == len(small) or gap < gaps[i + 1]) and large[gap] - position <= length:
                found.append((position, large[gap], length))
        for gap, position in zip(reversed(gaps), reversed(small), strict=True):
            large.insert(gap, position)
            classes[position] = large
    return np.array(found, np.int64).reshape(-1, 3)


def runs_of(numbers: np.ndarray, least: int) -> np.ndarray:
    """``start, length, period`` of all runs of at least ``least`` words, by start and period."""
    half = -(-least // 2)
    order, begins = sorted_suffixes(numbers, half)
    if not len(order):
        return np.zeros((0, 3), np.int64)
    seeds = new_neighbours(order, shared_words(numbers, order, begins, half))
    start, period, end = seeds[:, 0], seeds[:, 1] - seeds[:, 0], seeds[:, 1] + seeds[:, 2]
    by_run = np.lexsort((start, end, period))
    start, period, end = start[by_run], period[by_run], end[by_run]
    first = np.ones(len(start), bool)
    first[1:] = (period[1:] != period[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([start, end - start, period], 1)[first]
    runs = runs[runs[:, 1] >= least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(chunk: Chunk, words: Words, kept: np.ndarray) -> pa.StringArray:
    """The kept words of each text with one space between them."""
    n = len(chunk.data)
    row = np.repeat(np.arange(chunk.rows), words.counts)[kept]
    starts, ends = words.starts[kept], words.ends[kept].copy()
    between = np.ones(len(row), bool)
    between[-1:] = False
    between[:-1] = row[1:] == row[:-1]
    data = chunk.data.copy()
    data[ends[between]] = 0x20
    ends[between] += 1
    marks = np.zeros(n + 1, np.int8)
    marks[starts] += 1
    marks[ends] -= 1
    inside = np.cumsum(marks[:n], dtype=np.int8).astype(bool)
    borders = np.concatenate([[0], np.cumsum(inside)])[chunk.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(chunk.rows, pa.py_buffer(borders), pa.py_buffer(data[inside]))


def _detector(least: int):
    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                words = words_of(chunk, lower=False)
                runs = runs_of(_numbers(chunk, words), least) if len(words.starts) else np.zeros((0, 3), np.int64)
                # Texts are one word longer in the numbers than they are.
                row = np.searchsorted(words.offsets[1:] + np.arange(1, chunk.rows + 1), runs[:, 0], side="right")
                runs[:, 0] -= row
                repeats = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
                collapsed = _joined(chunk, words, np.flatnonzero(np.cumsum(repeats[:-1]) == 0))
                runs[:, 0] -= words.offsets[row]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(chunk.rows + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(column) for column in runs.T], ["start", "length", "period"]),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(chunk.first, chunk.rows), lists, collapsed], ["id", "runs", "collapsed"]
                )

    return detect


def periodic_runs(texts: DataFrame, least: int = 12) -> DataFrame:
    """``id, runs, collapsed`` for every row of ``texts`` (columns ``id``, ``text``).

    Words stand between white space and are told apart by every letter.  A run is a
    stretch of at least ``least`` words and two periods, as long as its smallest period
    goes on: ``start`` (from 0), ``length`` and ``period`` in words, by start and period.
    ``collapsed`` keeps the first period of each run and every word outside runs, with
    single spaces.  Null and empty texts have no runs and an empty ``collapsed``.
    """
    ship_package(texts.sparkSession)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(
        _detector(least), f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )
