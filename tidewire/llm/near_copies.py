"""Exact set-similarity join on word shingles with one signature per partition of the hash domain.

Two sets whose Jaccard similarity reaches the threshold differ in at most ``k``
elements, and ``k`` follows from their sizes.  Cut the hash domain into more
than ``k`` ranges: at least one range then holds the same elements in both sets.
Each set is signed once per range with the hash of what it holds there, so every
similar pair shares a signature and no threshold guess is involved.

Signatures are made per band of sizes.  A set signs in its own band and in the
next one, where the larger of its possible partners sign too.  A set also leaves
out its few emptiest ranges, which would match by chance; the domain is cut into
twice as many more ranges, so that a shared one always remains.

Texts that share a long passage share signatures without being similar.  Each set
therefore carries the parities of its elements in ``PARITIES`` slots.  An element
that only one of two sets has flips one slot, so the slots that differ never
outnumber the elements that do, and a pair with too many is dropped unread.  The
slots are too few to tell long texts apart, so pairs that pass are held against
parities in at least as many slots as the set has elements.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.llm.tables import by_ids, corpus_table, numbered
from tidewire.llm.wordhash import mix64, shingle_hashes, text_chunks, words_of
from tidewire.operators.components import components
from tidewire.session import ship_package
from tidewire.tables import stored

_DIGESTS = "id long, n_shingles long, digest_a long, digest_b long"
_SIGNED = "id long, signatures array<long>"
_MARKS = "id long, n long, parities array<long>, fine array<long>"
_SETS = "id long, shingles array<long>"
PARITIES = 1024
#: Shingles that one broadcast may hold, about 32 MB; more sets are joined by shuffles.
BROADCAST_SHINGLES = 1 << 22
#: Marks that one broadcast may hold, about 40 MB.
BROADCAST_MARKS = 1 << 18


def size_band(n: int, percent: int) -> tuple[int, int]:
    """Number and largest size of the band holding sets of ``n`` elements."""
    band, top = 0, 1
    while top < n:
        band, top = band + 1, (top + 1) * 100 // percent
    return band, top


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set, given its distinct hashes in rising order."""
    band, top = size_band(len(shingles), percent)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(shingles + np.uint64(1)), dtype=np.uint64)])
    found = []
    for step in (0, 1):
        if step:
            band, top = band + 1, (top + 1) * 100 // percent
        differ = 2 * top * (100 - percent) // (100 + percent)
        if not differ:
            continue
        spare = 1 + differ // 16
        ranges = differ + 1 + 2 * spare
        width = (1 << 64) // ranges
        cuts = np.arange(1, ranges, dtype=np.uint64) * np.uint64(width)
        at = np.concatenate([[0], np.searchsorted(shingles, cuts), [len(shingles)]])
        kept = np.sort(np.argsort(np.diff(at), kind="stable")[spare:])
        place = kept.astype(np.uint64) + np.uint64(band << 32)
        found.append(mix64((sums[at[kept + 1]] - sums[at[kept]]) ^ mix64(place)))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text of a batch."""
    for chunk in text_chunks(batch.column("text")):
        found = words_of(chunk)
        hashes = found.hashes()
        for row in range(chunk.rows):
            own = hashes[found.offsets[row] : found.offsets[row + 1]]
            yield chunk.first + row, np.unique(shingle_hashes(own, words))


def parities(shingles: np.ndarray, slots: int = PARITIES) -> np.ndarray:
    """Whether each slot holds an odd number of the set's elements, 64 slots to a number."""
    odd = np.bincount((shingles % np.uint64(slots)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def fine_parities(shingles: np.ndarray) -> np.ndarray:
    """Parities in the next power of two of slots that is no less than the set's size."""
    return parities(shingles, max(PARITIES, 1 << (len(shingles) - 1).bit_length()))


def _marked(marks: DataFrame, x: str) -> DataFrame:
    return marks.select(F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("parities").alias(f"p{x}"))


def _may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can reach the threshold by their sizes and parities ``pa`` and ``pb``."""
    differ = sum((F.bit_count(F.col("pa")[i].bitwiseXOR(F.col("pb")[i])) for i in range(PARITIES // 64)), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (F.col("na") + F.col("nb"))


def _may_link_finely(percent: int) -> Column:
    """The same by the fine parities ``fa`` and ``fb``; the longer of two is folded to the other's slots."""

    def folded(own: str, other: str) -> Column:
        half = F.size(other)
        halves = F.slice(own, F.lit(1), half), F.slice(own, half + 1, half)
        return F.when(F.size(own) > half, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(own))

    apart = F.zip_with(folded("fa", "fb"), folded("fb", "fa"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(apart, F.lit(0), lambda total, x: total + x)
    near = percent * F.greatest("na", "nb") <= 100 * F.least("na", "nb")
    return near & ((100 + percent) * differ <= (100 - percent) * (F.col("na") + F.col("nb")))


def _lists(arrays: Sequence[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays])
    flat = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _digester(words: int):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second = [], [], []
            for _, shingles in _shingle_sets(batch, words):
                sizes.append(len(shingles))
                first.append(int(mix64(shingles).sum(dtype=np.uint64)))
                second.append(int(mix64(~shingles).sum(dtype=np.uint64)))
            digests = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), *digests], ["id", "n_shingles", "digest_a", "digest_b"]
            )

    return digest


def _signer(words: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [signatures(shingles, percent) if len(shingles) else shingles for _, shingles in _shingle_sets(batch, words)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(signed)], ["id", "signatures"])

    return sign


def _set_maker(words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [shingles for _, shingles in _shingle_sets(batch, words)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(made)], ["id", "shingles"])

    return make


def _marker(words: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [(len(own), parities(own), fine_parities(own)) for _, own in _shingle_sets(batch, words)]
            sizes, coarse, fine = zip(*made, strict=True) if made else ((), (), ())
            columns = [batch.column("id"), pa.array(sizes, pa.int64()), _lists(coarse), _lists(fine)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "parities", "fine"])

    return mark


def _similar(pairs: DataFrame, marks: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the threshold, compared element by element.

    Only texts in a pair that its fine parities leave open are cut into shingles again.
    """
    for x in "ab":
        pairs = pairs.join(marks.select(F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("fine").alias(f"f{x}")), x)
    pairs = stored(pairs.where(_may_link_finely(percent)).select("a", "b"), "pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired")
    sets = stored(by_ids(texts, ids, "left_semi").mapInArrow(_set_maker(words), _SETS), "sets")
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    if (sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= BROADCAST_SHINGLES:
        left, right = F.broadcast(left), F.broadcast(right)
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both))
        .select("a", "b")
    )


def near_copy_groups(texts: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``texts`` (columns ``id`` long, ``text``).

    Words are runs without white space, A-Z lower-cased; a text's set holds its
    distinct runs of ``words`` words, or its whole sequence when it is shorter.
    Two texts are linked when 100 times the common shingles is at least
    ``percent`` times those of both; ``component_id`` is the smallest id that
    links reach.  Null and empty texts and texts without words have no shingles
    and stand alone.  Equal texts under one id give equal rows.

    Equal sets are one candidate.  Of the sets that share a signature, the one that
    shares the most in all is its centre.  Each set is first compared with the centre
    it meets most often, which joins up a large group of copies in linear work.  Then all pairs still apart are compared.
    """
    spark = texts.sparkSession
    ship_package(spark)
    texts = texts.select(F.col("id").cast("long"), "text").where("id is not null")
    digests = stored(texts.mapInArrow(_digester(words), _DIGESTS), "digests")
    digest = ["digest_a", "digest_b", "n_shingles"]
    firsts = stored(digests.where("n_shingles > 0").groupBy(*digest).agg(F.min("id").alias("first_id")), "firsts")

    copies = stored(digests.join(firsts, digest).where("id <> first_id").select("id").distinct(), "copies")
    signed = by_ids(texts, copies, "left_anti").mapInArrow(_signer(words, percent), _SIGNED)
    once = signed.select("id", F.explode("signatures").alias("signature"))
    together = Window.partitionBy("signature")
    shared = stored(
        once.withColumn("members", F.count("*").over(together)).where("members > 1"), "shared"
    )
    weight = stored(shared.groupBy("id").agg(F.sum("members").alias("weight")), "weights")
    marks = stored(by_ids(texts, weight.select("id"), "left_semi").mapInArrow(_marker(words), _MARKS), "marks")
    centres = (
        shared.join(weight, "id")
        .groupBy("signature")
        .agg(F.max(F.struct("weight", (-F.col("id")).alias("least"))).alias("top"))
        .select("signature", (-F.col("top.least")).alias("b"))
    )
    spokes = shared.select("signature", F.col("id").alias("a")).join(centres, "signature")
    spokes = spokes.where("a <> b").groupBy("a", "b").count().groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    for x in "ab":
        spokes = spokes.join(_marked(marks, x), x)
    links = stored(_similar(spokes.where(_may_link(percent)).select("a", "b"), marks, texts, words, percent), "links")

    # Few marks are brought to the rows after these are dealt by signature, so they are never shuffled with them.
    few = marks.count() <= BROADCAST_MARKS
    joined = components(links)
    placed = shared.select("signature", "id").join(joined.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.select("signature", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("signature").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    apart = stored(placed.join(split.where("lo < hi").select("signature"), "signature"), "apart")
    a, b = (
        apart.select("signature", F.col("id").alias(x), F.col("component").alias(f"c{x}"))
        .repartition("signature")
        .join(F.broadcast(_marked(marks, x)) if few else _marked(marks, x), x)
        for x in "ab"
    )
    rest = a.join(b, "signature").where((F.col("ca") < F.col("cb")) & _may_link(percent)).select("a", "b").distinct()
    every = links.unionByName(_similar(rest, marks, texts, words, percent))

    final = components(every).select(F.col("node").alias("first_id"), "component")
    named = firsts.join(final, "first_id", "left").select(*digest, F.coalesce("component", "first_id").alias("named"))
    return (
        digests.select("id", *digest)
        .join(named, digest, "left")
        .select("id", "n_shingles", F.coalesce("named", "id").alias("component_id"))
    )


def document_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups of all documents: three-word shingles, at least 90 percent in common.

    A group is named by its smallest ``doc_id``; one whose documents all lack an id has no name.
    """
    rows = numbered(corpus_table(spark, root, "documents").select("doc_id", "text"))
    groups = near_copy_groups(rows.select(F.col("row_id").alias("id"), "row.text"), words=3, percent=90)
    groups = stored(groups.withColumnRenamed("id", "row_id").join(rows.select("row_id", "row.doc_id"), "row_id"), "groups")
    names = groups.groupBy("component_id").agg(F.min("doc_id").alias("name"))
    return groups.join(names, "component_id").select("doc_id", "n_shingles", F.col("name").alias("component_id"))
