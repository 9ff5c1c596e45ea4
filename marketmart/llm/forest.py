"""Random-projection trees over vectors, and nearest neighbours by inner product.

One more coordinate makes all vectors equally long, so the largest inner product is also the smallest
angle. Each tree halves the vectors again and again by the median of their projection on a random
direction. The trees are grown on a bounded sample, then every vector is filed in one leaf of each tree. A
search keeps the branches it has not taken in one priority queue for all trees and always goes on with the
one whose boundary is closest to the query, until it has met a fixed number of leaves. All vectors of those
leaves are then ranked by their exact inner product. Where that finds too few of the true neighbours, the
trees are cut back, which makes their leaves larger, and a query still meets as many.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.llm.near_duplicates import single_groups

LEAF_ROWS = 200_000     # rows of one leaf that are ranked together; larger leaves are dealt out
BUFFERED = 500_000
VISITS = 32             # leaves that a query meets, over all trees


@dataclass
class Tree:
    """Inner nodes 1 .. 2**depth - 1 in heap order; leaves are 2**depth .. 2**(depth + 1) - 1."""
    directions: np.ndarray
    medians: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        sides = vectors @ self.directions.T > self.medians
        node = np.ones(len(vectors), np.int64)
        rows = np.arange(len(vectors))
        while len(node) and node[0] < len(self.medians):
            node = 2 * node + sides[rows, node]
        return node

    def cut(self, depth: int) -> Tree:
        """The tree without the nodes below `depth`."""
        return Tree(self.directions[:1 << depth], self.medians[:1 << depth])


def lifted(points: np.ndarray, longest: float, asks: bool = False) -> np.ndarray:
    """Vectors with one more coordinate that makes them `longest` long; queries are scaled instead, with a zero there."""
    length = np.linalg.norm(points, axis=1, keepdims=True)
    if asks:
        return np.hstack([points * (longest / length), np.zeros_like(length)])
    return np.hstack([points, np.sqrt(np.maximum(longest ** 2 - length ** 2, 0))])


def grow(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """A tree whose inner nodes split their share of the sample in halves."""
    nodes = 1 << depth
    tree = Tree(rng.standard_normal((nodes, sample.shape[1])), np.zeros(nodes))
    tree.directions /= np.linalg.norm(tree.directions, axis=1, keepdims=True)
    parts = {1: sample}
    for node in range(1, nodes):
        part = parts.pop(node)
        along = part @ tree.directions[node]
        tree.medians[node] = np.median(along) if len(along) else 0.0
        parts[2 * node], parts[2 * node + 1] = part[along <= tree.medians[node]], part[along > tree.medians[node]]
    return tree


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, has only finite components and is not zero; the vector as doubles."""
    wide = F.col(column).cast("array<double>")
    return vectors.withColumn(column, wide).filter(
        F.col(column).isNotNull() & F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        & F.exists(column, lambda x: x != 0))


def matrix(column) -> np.ndarray:
    """An Arrow list column as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def plant(vectors: DataFrame, trees: int, leaf_rows: int, sample: int, seed: int = 1, longest: float | None = None) -> list[Tree]:
    """Grow trees on about `sample` of the vectors, picked by a hash of vec_id, for leaves of about `leaf_rows` rows.

    With `longest`, the vectors are first made as long as that by one more coordinate.
    """
    n = vectors.count()
    share = min(1.0, sample / max(n, 1))
    picked = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding").toArrow()
    if not len(picked):
        return []
    points = matrix(picked.column(0))
    if longest:
        points = lifted(points, longest)
    depth = max(0, min(int(np.ceil(np.log2(max(n / leaf_rows, 1)))), int(np.log2(max(len(points), 1)))))
    rng = np.random.default_rng(seed)
    return [grow(points, depth, rng) for _ in range(trees)]


def leaf_queue(trees: list[Tree], query: np.ndarray, visits: int = VISITS) -> list[tuple[int, int]]:
    """The first `visits` leaves (tree, leaf) in the order of the shared queue."""
    margins = [t.directions @ query - t.medians for t in trees]
    queue = [(0.0, i, 1) for i in range(len(trees))]
    found = []
    while queue and len(found) < visits:
        bound, i, node = heapq.heappop(queue)
        while node < len(trees[i].medians):
            margin = margins[i][node]
            near = 2 * node + int(margin > 0)
            heapq.heappush(queue, (max(bound, abs(margin)), i, near ^ 1))
            node = near
        found.append((i, node))
    return found


def search(vectors: DataFrame, queries: DataFrame, trees: list[Tree], longest: float, k: int) -> DataFrame:
    """(query_id, vec_id, score, rank): the k best of each query's candidates, itself left out.

    vectors, queries: vec_id, embedding. A query's candidates are the vectors in the leaves it meets.
    """
    sizes = leaf_sizes(vectors, trees, longest)
    widest = max(len(s) for s in sizes)
    chunks = {i * widest + leaf: int(-(-n // LEAF_ROWS)) for i, s in enumerate(sizes) for leaf, n in enumerate(s) if n > LEAF_ROWS}

    def file(batches):
        for batch in batches:
            points = matrix(batch.column(1))
            ids = batch.column(0).to_numpy()
            for i, tree in enumerate(trees):
                leaf = i * widest + tree.leaves(lifted(points, longest))
                chunk = ids % np.array([chunks.get(x, 1) for x in leaf.tolist()])
                yield pa.RecordBatch.from_arrays([pa.array((leaf << 20) + chunk), pa.array(np.zeros(len(ids), bool)), *batch.columns[:2]], names)

    def ask(batches):
        for batch in batches:
            points = lifted(matrix(batch.column(1)), longest, asks=True)
            met = [(row, i * widest + leaf) for row, q in enumerate(points) for i, leaf in leaf_queue(trees, q)]
            rows = [(row, (leaf << 20) + c) for row, leaf in met for c in range(chunks.get(leaf, 1))]
            for at in range(0, len(rows), 20_000):
                row, leaf = np.array(rows[at:at + 20_000]).T
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(np.ones(len(row), bool)), *(c.take(pa.array(row)) for c in batch.columns[:2])], names)

    def best(parts):
        query, vec, score = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((vec, query))   # a vector found in several trees counts once
        order = order[(np.diff(query[order], prepend=query[order[:1]] - 1) != 0) | (np.diff(vec[order], prepend=vec[order[:1]]) != 0)]
        query, vec, score = query[order], vec[order], score[order]
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        heads = np.flatnonzero(np.diff(query, prepend=query[:1] - 1))
        keep = np.arange(len(query)) - np.repeat(heads, np.diff(np.append(heads, len(query)))) < 2 * k
        return query[keep], vec[keep], score[keep]

    def rank(batches):
        parts, n = [], 0
        for table in single_groups(batches):
            asks = table.column("asks").to_numpy()
            ids, points = table.column("vec_id").to_numpy(), matrix(table.column("embedding"))
            own, mine = ids[~asks], points[~asks]
            if not len(own) or not asks.any():
                continue
            for at in range(int((~asks).sum()), len(ids), 256):
                query = ids[at:at + 256]
                scores = points[at:at + 256] @ mine.T
                scores[query[:, None] == own] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                row = np.repeat(np.arange(len(query)), top.shape[1])
                score = scores[row, top.ravel()]
                real = score > -np.inf
                parts.append((query[row][real], own[top.ravel()][real], score[real]))
                n += int(real.sum())
            if n > BUFFERED:
                parts = [best(parts)]
                n = 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best(parts)], ["query_id", "vec_id", "score"])

    names = ["leaf", "asks", "vec_id", "embedding"]
    schema = "leaf long, asks boolean, vec_id long, embedding array<double>"
    filed = vectors.select("vec_id", "embedding").mapInArrow(file, schema)
    asked = queries.select("vec_id", "embedding").mapInArrow(ask, schema)
    found = (filed.unionByName(asked).repartition("leaf").sortWithinPartitions("leaf", "asks", "vec_id")
             .mapInArrow(rank, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def leaf_sizes(vectors: DataFrame, trees: list[Tree], longest: float) -> list[np.ndarray]:
    """Rows in each leaf of each tree; one count per leaf returns to the driver."""
    def count(batches):
        sizes = [np.zeros(2 * len(t.medians), np.int64) for t in trees]
        for batch in batches:
            points = lifted(matrix(batch.column(0)), longest)
            for tree, size in zip(trees, sizes):
                size += np.bincount(tree.leaves(points), minlength=len(size))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(trees)), pa.int32()), pa.array(sizes, pa.list_(pa.int64()))], ["tree", "sizes"])

    parts = (vectors.select("embedding").mapInArrow(count, "tree int, sizes array<long>")
             .select("tree", F.posexplode("sizes").alias("leaf", "n")).groupBy("tree", "leaf").agg(F.sum("n").alias("n")).filter("n > 0").collect())
    sizes = [np.zeros(2 * len(t.medians), np.int64) for t in trees]
    for r in parts:
        sizes[r.tree][r.leaf] = r.n
    return sizes


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, trees: int = 4,
            leaf_rows: int = 256, sample: int = 50_000, audited: int = 100) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors found with the largest inner product.

    vectors, queries: vec_id, embedding (arrays of one length). A query doesn't find its own vec_id;
    ties go to the smaller vec_id. Vectors that are null, zero or hold null or non-finite components
    take no part. About `audited` queries are also compared with all vectors; the trees are cut back until
    these queries find `recall` of their true neighbours.
    """
    vectors, queries = usable(vectors.select("vec_id", "embedding")), usable(queries.select("vec_id", "embedding"))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    longest = vectors.agg(F.max(length)).first()[0]
    planted = plant(vectors, trees, leaf_rows, sample, longest=longest) if longest else []
    if not planted:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    few = queries.filter(F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(1 << 20)) < min(1.0, audited / max(queries.count(), 1)) * (1 << 20))
    truth = search(vectors, few, [planted[0].cut(0)], longest, k).select("query_id", "vec_id").checkpoint()
    wanted, depth = truth.count(), len(planted[0].medians).bit_length() - 1
    while trees << depth > VISITS:
        met = search(vectors, few, [t.cut(depth) for t in planted], longest, k).join(truth, ["query_id", "vec_id"], "left_semi").count()
        if met >= recall * wanted:
            break
        depth -= 1
    return search(vectors, queries, [t.cut(depth) for t in planted], longest, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
