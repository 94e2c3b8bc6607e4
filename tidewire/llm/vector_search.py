"""Exact search for the largest inner products with two trees of balls.

Queries and data are both indexed: a node covers its vectors with a ball, and its
children are balls around centres that lie far apart.  For a pair of nodes, the
centres and covering radii bound every product between them.  When the bound is
below the worst k-th score in the query node, all those pairs are skipped at once.

On the cluster, data and queries are cut into blocks of bounded size around common
centres.  A first pass compares each query with one near block, which gives it a
k-th score to beat; then only pairs of blocks whose bound beats that are compared.
For that, few queries share one block, so that no vector is sent once per centre;
within a pair of blocks the trees tell near queries from far ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.llm.tables import corpus_table
from tidewire.session import ship_package
from tidewire.tables import stored

LEAF = 64
FAN = 8
#: Vectors in one block, and centres that blocks are made around.
BLOCK = 4096
CENTRES = 32
SAMPLE = 2048
#: Query blocks whose balls are broadcast at once.
BALLS = 4096


@dataclass
class Ball:
    """A node of a cover tree: the places of its vectors, its centre and its covering radius."""

    places: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Places of up to ``count`` vectors, each the farthest from those before it."""
    picked, near = [0], ((vectors - vectors[0]) ** 2).sum(1)
    while len(picked) < count and near.max() > 0:
        picked.append(int(near.argmax()))
        near = np.minimum(near, ((vectors - vectors[picked[-1]]) ** 2).sum(1))
    return np.array(picked)


def in_a_chain(centres: np.ndarray) -> np.ndarray:
    """The centres in an order in which each is the nearest one left to the one before it."""
    left, chain = list(range(1, len(centres))), [0]
    while left:
        gaps = ((centres[left] - centres[chain[-1]]) ** 2).sum(1)
        chain.append(left.pop(int(gaps.argmin())))
    return centres[chain]


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)


def cover_tree(vectors: np.ndarray, places: np.ndarray | None = None) -> Ball:
    """A tree over the rows of ``vectors``; equal vectors may fill a leaf of any size."""
    places = np.arange(len(vectors)) if places is None else places
    own = vectors[places]
    centre = own.mean(0)
    ball = Ball(places, centre, float(np.sqrt(((own - centre) ** 2).sum(1).max())))
    if len(places) > LEAF and ball.radius > 0:
        centres = own[far_apart(own, FAN)]
        child = nearest(own, centres)
        if len(centres) > 1:
            ball.children = [cover_tree(vectors, places[child == i]) for i in np.unique(child)]
    return ball


def product_bound(a: np.ndarray, ra: float, b: np.ndarray, rb: float) -> float:
    """No vector within ``ra`` of ``a`` has a larger inner product with one within ``rb`` of ``b``."""
    bound = a @ b + np.sqrt(a @ a) * rb + np.sqrt(b @ b) * ra + ra * rb
    return float(bound) + 1e-6 * (1 + abs(float(bound)))


class _Best:
    """The best k scores of every query so far, ties to the smaller id."""

    def __init__(self, floors: np.ndarray, k: int):
        self.k, self.floors = k, floors.astype(np.float64)
        self.scores = [np.zeros(0)] * len(floors)
        self.ids = [np.zeros(0, np.int64)] * len(floors)

    def add(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        hit = (scores >= self.floors[queries][:, None]) & (own[queries][:, None] != ids)
        for row in np.flatnonzero(hit.any(1)):
            query, at = queries[row], np.flatnonzero(hit[row])
            all_scores = np.concatenate([self.scores[query], scores[row, at]])
            all_ids = np.concatenate([self.ids[query], ids[at]])
            best = np.lexsort((all_ids, -all_scores))[: self.k]
            self.scores[query], self.ids[query] = all_scores[best], all_ids[best]
            if len(best) == self.k:
                self.floors[query] = max(self.floors[query], all_scores[best[-1]])


def search(queries: np.ndarray, own: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> _Best:
    """Compare all queries with all vectors, skipping pairs of nodes that can't reach the floors."""
    best = _Best(floors, k)
    waiting = [(cover_tree(queries), cover_tree(vectors))]
    while waiting:
        q, d = waiting.pop()
        if product_bound(q.centre, q.radius, d.centre, d.radius) < best.floors[q.places].min():
            continue
        if not q.children and not d.children:
            best.add(q.places, own, ids[d.places], queries[q.places] @ vectors[d.places].T)
        elif q.children and (not d.children or q.radius >= d.radius):
            waiting += [(child, d) for child in q.children]
        else:
            order = sorted(d.children, key=lambda child: float(q.centre @ child.centre))
            waiting += [(q, child) for child in order]
    return best


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null when any is null or not finite."""
    number = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(vector.isNotNull() & fine & (F.size(vector) > 0), F.transform(number, lambda x: F.floor(x * scale)))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _assigner(centres: np.ndarray):
    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                frame["cell"] = nearest(_matrix(frame["vector"]), centres)
                yield frame

    return assign


def _blocks(rows: DataFrame) -> DataFrame:
    """Cells cut into blocks of about ``BLOCK`` rows by a hash of the id."""
    parts = rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("id", F.lit(1)), "parts")
    return rows.join(F.broadcast(parts), "cell").withColumn("block", F.concat_ws(":", "cell", part)).drop("parts")


def _filled(rows: DataFrame) -> DataFrame:
    """The rows in blocks of about ``BLOCK`` rows, each from one cell or from a few that lie beside each other."""
    cells = rows.groupBy("cell").agg(F.count("*").alias("own"))
    # One row per cell, of which there are at most CENTRES.
    earlier = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("own").over(earlier), F.lit(0)))
    place = F.col("before") + F.pmod(F.xxhash64("id", F.lit(2)), "own")
    return rows.join(F.broadcast(cells), "cell").withColumn("block", F.floor(place / BLOCK).cast("string")).drop("own", "before")


def _ball(frame: pd.DataFrame) -> pd.DataFrame:
    vectors = _matrix(frame["vector"])
    centre = vectors.mean(0)
    radius = float(np.sqrt(((vectors - centre) ** 2).sum(1).max()))
    return pd.DataFrame({"block": [frame["block"].iloc[0]], "centre": [centre.tolist()], "radius": [radius], "floor": [float(frame["floor"].min())]})


def _finder(k: int):
    def find(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(data):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        own = queries["id"].to_numpy()
        best = search(_matrix(queries["vector"]), own, queries["floor"].to_numpy(), _matrix(data["vector"]), data["id"].to_numpy(), k)
        counts = [len(found) for found in best.ids]
        return pd.DataFrame(
            {
                "query_id": np.repeat(own, counts),
                "vec_id": np.concatenate(best.ids).astype(np.int64),
                "score": np.concatenate(best.scores).astype(np.int64),
            }
        )

    return find


def _compared(pairs: DataFrame, queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The best scores within each pair of a query block and a data block."""
    left = queries.withColumnRenamed("block", "query_block").join(pairs, "query_block")
    right = data.withColumnRenamed("block", "data_block").join(pairs, "data_block")
    keys = ["query_block", "data_block"]
    return (
        left.select(*keys, "id", "vector", "floor")
        .groupBy(*keys)
        .cogroup(right.select(*keys, "id", "vector").groupBy(*keys))
        .applyInPandas(_finder(k), "query_id long, vec_id long, score long")
    )


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row the ``k`` rows with the largest products.

    ``vectors`` has ``id`` long, unique, and ``vector``, an array of whole numbers of one
    length.  A row is never its own result.  Ties go to the smaller id, and with fewer
    than ``k`` other rows a query returns all.  Rows with a null id or vector take no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.where("id is not null and vector is not null").select("id", "vector", is_query.alias("asks"))
    sample = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centres = _matrix(sample["vector"])
    centres = in_a_chain(centres[far_apart(centres, CENTRES)])
    kind = vectors.schema["vector"].dataType.simpleString()
    placed = stored(vectors.mapInPandas(_assigner(centres), f"id long, vector {kind}, asks boolean, cell int"), "vectors")

    data = stored(_blocks(placed), "blocks").withColumn("floor", F.lit(0.0))
    queries = stored(_blocks(placed.where("asks")), "queries").withColumn("floor", F.lit(float("-inf")))
    near = data.groupBy("cell").agg(F.min("block").alias("data_block"))
    first = queries.select("cell", F.col("block").alias("query_block")).distinct().join(near, "cell").drop("cell")
    floors = (
        _top(_compared(first, queries, data, k), k).groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
        .where(F.col("n") == k).select(F.col("query_id").alias("id"), F.col("least").cast("double"))
    )
    known = queries.drop("floor").join(floors, "id", "left").withColumn("floor", F.coalesce("least", F.lit(float("-inf")))).drop("least")
    raised = stored(_filled(known), "floors")

    shape = "block string, centre array<double>, radius double, floor double"
    q = stored(raised.groupBy("block").applyInPandas(_ball, shape), "query-balls")
    d = stored(data.groupBy("block").applyInPandas(_ball, shape), "data-balls")
    pairs = stored(_reaching(q, d), "pairs")
    return _top(_compared(pairs, raised, data, k), k).select("query_id", "rank", "vec_id", "score")


def _reaching(q: DataFrame, d: DataFrame) -> DataFrame:
    """Pairs of blocks whose bound reaches the query block's floor.

    There is one row per block on either side.  Query blocks are broadcast
    ``BALLS`` at a time and compared with the data blocks where these are read.
    """
    passes = 1 + q.count() // BALLS
    part = F.pmod(F.xxhash64("block"), F.lit(passes))
    data = d.select(F.struct("*").alias("d"))

    def dot(a: str, b: str) -> str:
        return f"aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (s, x) -> s + x)"

    size = {s: f"sqrt({dot(f'{s}.centre', f'{s}.centre')})" for s in "qd"}
    bound = f"{dot('q.centre', 'd.centre')} + {size['q']} * d.radius + {size['d']} * q.radius + q.radius * d.radius"
    reach = F.expr(f"({bound}) * (1 + sign({bound}) * 1e-6) + 1e-3 >= q.floor")
    found = [data.join(F.broadcast(q.where(part == i).select(F.struct("*").alias("q"))), reach) for i in range(passes)]
    return reduce(DataFrame.unionByName, found).select(F.col("q.block").alias("query_block"), F.col("d.block").alias("data_block"))


def embedding_neighbours(spark: SparkSession, root: str, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` largest products of every twentieth embedding with all others, on components scaled by 64."""
    rows = corpus_table(spark, root, "embeddings")
    vectors = rows.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), 64).alias("vector"))
    return largest_products(vectors, F.col("id") % every == 0, k)
