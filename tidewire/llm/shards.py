"""A reproducible shuffle of rows into shards, with a place anyone can compute.

Rows are numbered in the order of their key.  A Feistel network then permutes the
numbers: it swaps halves of the bits while mixing one into the other, which is a
permutation whatever the mixing function.  It works on a power of four, so a number
that lands beyond the last row walks on through the permutation until it lands on
one.  Dealing the permuted numbers round the shards leaves shard sizes at most one
row apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.tables import corpus_table
from tidewire.llm.wordhash import mix64
from tidewire.session import ship_package
from tidewire.tables import stored

ROUNDS = 4


def _network(numbers: np.ndarray, half: int, seed: int) -> np.ndarray:
    mask, bits = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = numbers >> bits, numbers & mask
    for i in range(ROUNDS):
        key = mix64(np.full(1, seed * ROUNDS + i + 1, np.uint64))
        left, right = right, left ^ (mix64(right ^ key) & mask)
    return (left << bits) | right


def permuted(numbers: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """Where each row number below ``rows`` goes in the permutation of that size chosen by ``seed``."""
    half = max(1, -(-max(rows - 1, 1).bit_length() // 2))
    found = _network(numbers.astype(np.uint64), half, seed)
    while len(beyond := np.flatnonzero(found >= rows)):
        found[beyond] = _network(found[beyond], half, seed)
    return found.astype(np.int64)


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``row_number`` from 0 without gaps, in the order of ``key``.

    Rows with one key follow the hash of all their columns.  Ranges of the key are
    sorted apart and then moved by the rows before them, so no task sees all rows.
    Equal rows are told apart by where they were read, which spreads a very
    frequent row over several ranges.
    """
    # Rows travel as structs, so their columns may have any names.
    told = rows.select(
        F.struct(*rows.columns).alias("row"), F.col(key).alias("key"), F.xxhash64(*rows.columns).alias("hash"), F.monotonically_increasing_id().alias("read"))
    order = ["key", "hash", "read"]
    placed = stored(
        told.repartitionByRange(*order).sortWithinPartitions(*order).select("row", F.monotonically_increasing_id().alias("_place")), "numbered")
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    before = np.cumsum([0, *(r["count"] for r in sizes)])[:-1]
    starts = rows.sparkSession.createDataFrame(
        [(r["_part"], int(n)) for r, n in zip(sizes, before, strict=True)], "_part long, _before long"
    )
    within = F.col("_place").bitwiseAND((1 << 33) - 1)
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .select("row.*", (F.col("_before") + within).alias("row_number"))
    )


def _dealer(total: int, shards: int, seed: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = permuted(np.asarray(batch.column("row_number")), total, seed)
            kept = [n for n in batch.schema.names if n != "row_number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array((place % shards).astype(np.int32)), pa.array(place // shards)],
                [*kept, "shard", "slot"],
            )

    return deal


def sharded(rows: DataFrame, key: str, shards: int, seed: int = 1) -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot`` within it (from 0, without gaps).

    The place depends on the seed, the number of rows and the row's rank by ``key``
    alone.  Rows with null keys come first in that rank.  Repeated rows get places of
    their own.  No column of ``rows`` may be called ``row_number``, ``shard`` or ``slot``.
    """
    ship_package(rows.sparkSession)
    placed = numbered(rows, key)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return placed.select(*rows.columns, "row_number").mapInArrow(
        _dealer(rows.count(), shards, seed), f"{kinds}, shard int, slot long"
    )


def write_shards(rows: DataFrame, key: str, shards: int, path: str, seed: int = 1) -> None:
    """Write ``rows`` to ``path``, a folder per shard, each file in the order of its slots."""
    placed = sharded(rows, key, shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with the size of its text and a checksum."""
    text = F.coalesce("text", F.lit(""))
    light = corpus_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharded(light, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
