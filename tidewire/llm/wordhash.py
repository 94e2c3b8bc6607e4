"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A batch of texts is one byte buffer.  Word borders come from comparing each
byte's class with its neighbour's, and a word's hash is the difference of two
prefix sums of a polynomial over the bytes, so no step loops over words or
documents in Python.  Hashes depend only on the bytes: the same on every
worker and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    with np.errstate(over="ignore"):
        x = x ^ (x >> np.uint64(30))
        x = x * np.uint64(0xBF58476D1CE4E5B9)
        x = x ^ (x >> np.uint64(27))
        x = x * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


_LOWERED, _EXACT = _byte_values(True), _byte_values(False)


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers[name][:n]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true inside the given inclusive byte ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))


@dataclass
class Chunk:
    """Some texts of a batch: rows ``first`` to ``first + len(offsets) - 1``, as one byte buffer."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow string column in chunks of whole rows; null reads as empty."""
    array = column.cast(pa.large_string()).fill_null("")
    if not len(array):
        return
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(array):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(array))
        yield Chunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a chunk: byte spans, and for each row where its words begin in the arrays."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first bytes only."""
        ends = self.ends if first_bytes is None else np.minimum(self.ends, self.starts + first_bytes)
        down = _power_table("down", pow(_BASE, -1, 1 << 64), len(self.sums))
        return mix64((self.sums[ends] - self.sums[self.starts]) * down[self.starts])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def words_of(chunk: Chunk, inside: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Maximal runs of bytes of the class ``inside``; ``lower`` reads A-Z as a-z."""
    data, n = chunk.data, len(chunk.data)
    member = inside[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = member[:-1], member[1:]
    borders = chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < n)]
    before[borders] = False
    after[borders - 1] = False
    starts = np.flatnonzero(member & ~before)
    ends = np.flatnonzero(member & ~after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWERED if lower else _EXACT)[data] * _power_table("up", _BASE, n), out=sums[1:])
    return Words(starts, ends, np.searchsorted(starts, chunk.offsets), sums)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence when it is shorter."""
    size = min(size, len(words))
    if not size:
        return words[:0]
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return mix64(total)
