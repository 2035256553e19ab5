"""Approximate nearest neighbours with a forest of random-projection trees.

Trees are fitted on a bounded sample of the vectors and every vector is indexed in every tree. A
query searches all trees through one priority queue, nearest cells first, and the vectors of the
cells it reaches are ranked by their exact distance.

Vectors that are null or zero, that hold a null or non-finite component, or that have another
length than most of the sample take no part. Equal vectors are indexed at most ``k + 1`` times,
with their smallest ids: no answer can hold more of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
TREES = 4
DEPTH = 6
#: Share of all cells that a query searches. Vectors without any structure need this much.
SEARCHED = 0.3
CELL_ROWS = 50_000


@dataclass
class Tree:
    """A complete binary tree: the node ``i`` splits at ``normals[i] . v = cuts[i]``, with nodes 2i+1 and 2i+2 below."""

    normals: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, random: np.random.Generator) -> Tree:
        """Splits the sample at the median along the line between two of its vectors, again and again."""
        tree = cls(np.zeros((2 ** depth - 1, sample.shape[1])), np.zeros(2 ** depth - 1))
        rows = {0: np.arange(len(sample))}
        for node in range(2 ** depth - 1):
            own = rows.pop(node)
            normal = random.standard_normal(sample.shape[1])
            if len(own) > 1:
                one, two = sample[random.choice(own, 2, replace=False)]
                normal = one - two if (one != two).any() else normal
            tree.normals[node] = normal / np.linalg.norm(normal)
            along = sample[own] @ tree.normals[node]
            tree.cuts[node] = np.median(along) if len(own) else 0.0
            rows[2 * node + 1], rows[2 * node + 2] = own[along < tree.cuts[node]], own[along >= tree.cuts[node]]
        return tree

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector, from 0."""
        node = np.zeros(len(vectors), np.int64)
        while node.size and node[0] < len(self.cuts):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, self.normals[node]) >= self.cuts[node])
        return node - len(self.cuts)


def nearest_cells(forest: list[Tree], query: np.ndarray, count: int) -> list[int]:
    """The ``count`` cells of all trees nearest to a query, numbered tree by tree."""
    splits = len(forest[0].cuts)
    along = [tree.normals @ query - tree.cuts for tree in forest]
    queue = [(0.0, t, 0) for t in range(len(forest))]
    found = []
    while queue and len(found) < count:
        far, t, node = heapq.heappop(queue)
        while node < splits:
            right = along[t][node] >= 0
            heapq.heappush(queue, (far + along[t][node] ** 2, t, 2 * node + 2 - right))
            node = 2 * node + 1 + right
        found.append(t * (splits + 1) + int(node) - splits)
    return found


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = TREES, depth: int = DEPTH,
            searched: float = SEARCHED, seed: int = 7) -> DataFrame:
    """The ``k`` nearest vectors found for each query, its own id left out.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the Euclidean distance; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.select("vec_id", "embedding").where(usable(F.col("embedding"))) for x in (vectors, queries))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"]
    schema = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], schema)
    sizes = np.array([len(x) for x in sample])
    length = int(np.bincount(sizes).argmax())
    sample = matrix(sample.filter(pa.array(sizes == length)))
    random = np.random.default_rng(seed)
    forest = [Tree.fit(sample, depth, random) for _ in range(trees)]
    vectors, queries = (x.where(F.size("embedding") == length) for x in (vectors, queries))
    parts = 1 + vectors.count() // (CELL_ROWS * 2 ** depth)
    probes = max(trees, round(searched * trees * 2 ** depth))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("embedding"))
            part = batch.column("vec_id").to_numpy() % parts
            for t, tree in enumerate(forest):
                cell = (tree.cells(rows) + t * 2 ** depth) * parts + part
                yield pa.RecordBatch.from_pydict({"cell": cell, **{n: batch.column(n) for n in ("vec_id", "embedding")}})

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [nearest_cells(forest, row, probes) for row in matrix(batch.column("embedding"))]
            row = np.repeat(np.arange(batch.num_rows), [len(x) * parts for x in cells])
            cell = [c * parts + p for x in cells for c in x for p in range(parts)]
            yield pa.RecordBatch.from_pydict({"cell": np.array(cell, np.int64), **{
                n: batch.column(n).take(pa.array(row)) for n in ("query", "embedding")}})

    def rank(found: pa.Table, asked: pa.Table) -> pa.Table:
        ids, rows = found["vec_id"].to_numpy(), matrix(found["embedding"])
        query, near, score = [], [], []
        if len(ids):
            for q, row in zip(asked["query"].to_pylist(), matrix(asked["embedding"])):
                apart = np.sqrt(np.square(rows - row).sum(axis=1))
                best = np.lexsort((ids, apart))[:k + 1]
                query.append(np.full(len(best), q))
                near.append(ids[best])
                score.append(apart[best])
        join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
        return pa.table({"query": join(query, np.int64), "vec_id": join(near, np.int64), "score": join(score, float)})

    # Equal queries are searched once.
    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    found = (vectors.mapInArrow(index, "cell long, vec_id long, embedding array<float>").groupBy("cell")
             .cogroup(asked.mapInArrow(probe, "cell long, query long, embedding array<float>").groupBy("cell"))
             .applyInArrow(rank, "query long, vec_id long, score double")
             .groupBy("query", "vec_id").agg(F.min("score").alias("score")))
    nearness = Window.partitionBy("query").orderBy("score", "vec_id")
    found = found.withColumn("place", F.row_number().over(nearness)).where(F.col("place") <= k + 1)
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (queries.join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "query")
            .join(found, "query").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches ``embeddings`` for the neighbours of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
