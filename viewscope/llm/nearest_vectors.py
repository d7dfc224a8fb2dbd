"""Exact top-k search by inner product with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it. Sorted by that key, the
table falls into annuli around the pivots, stored as blocks of bounded size. A query first looks
into the block of its own row, which gives it k scores to beat and so a radius. By the triangle
inequality, better vectors lie only in annuli that the ball of that radius touches; the other
blocks are never compared. Queries travel in blocks too, so a comparison of two blocks is one
product of matrices.

An inner product is no distance. One more component, which gives all stored vectors the length of
the longest, makes the order by distance from a query the order by inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
#: Vectors from which the pivots are chosen; every vector is indexed.
PIVOT_SAMPLE = 2000
#: Vectors, or queries, in one block.
BLOCK = 1024

_BLOCKS = "block long, pivot int, low double, high double, ids binary, vectors binary"
_QUERIES = "row long, query_id long, vector binary, threshold double"
_RINGS = "pivot int, from double, to double, rows binary, query_ids binary, queries binary, thresholds binary"
_FOUND = "row long, query_id long, vec_id long, score double"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, with zeros where one is shorter."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Adds the component that makes each vector as long as the longest (given squared)."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, longest - (vectors**2).sum(1)))])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(0, squared))


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to n distinct points, each as far as possible from those before it."""
    chosen = [0]
    nearest = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < n and nearest.max() > 1e-3:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > 4 * k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def _batch(columns: list, schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def pivot_index(vectors: DataFrame, pivots: np.ndarray, longest: float, width: int) -> DataFrame:
    """Blocks of vectors next to each other in order of nearest pivot and distance from it."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1), width)
            far = _distances(_lifted(points, longest), pivots)
            nearest = far.argmin(1)
            yield _batch([batch.column(0), nearest, far[np.arange(len(far)), nearest], [p.tobytes() for p in points]], "vec_id long, pivot int, distance double, vector binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []

        def close() -> pa.RecordBatch:
            nonlocal number
            ids, pivot, distance, data = zip(*waiting)
            waiting.clear()
            number += 1
            return _batch([[number], [pivot[0]], [distance[0]], [distance[-1]], [np.array(ids, np.int64).tobytes()], [b"".join(data)]], _BLOCKS)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and (len(waiting) == BLOCK or waiting[0][1] != row[1]):
                    yield close()
                waiting.append(row)
        if waiting:
            yield close()

    keyed = vectors.mapInArrow(assign, "vec_id long, pivot int, distance double, vector binary")
    order = ["pivot", "distance", "vec_id"]  # with the id, a vector that many rows share is dealt out too
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, _BLOCKS)


def top_inner_products(table: DataFrame, every: int, k: int = 5, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """For each row whose id is divisible by ``every``, the k other rows with the highest inner product.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id, and fewer than k
    other rows all come back. Sums of products are exact for whole numbers while below 2^53. Rows
    without an id or vector, or with a null, infinite or NaN component, take no part. Shorter vectors
    count as filled up with zeros. Of rows with the same id, each is a query and a candidate of its own.
    Other columns are ignored; an empty table gives no rows.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    vectors = vectors.where("vec_id is not null and vector is not null").where(usable)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, longest = vectors.agg(F.max(F.size("vector")), F.max(squares)).first()
    if width is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(PIVOT_SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    pivots = choose_pivots(_lifted(_matrix(sample, width), longest), PIVOTS)
    blocks = pivot_index(vectors, pivots, longest, width).checkpoint()
    slack = 1e-6 * (1 + np.sqrt(longest))

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, data in zip(*(batch.column(i).to_pylist() for i in (0, 4, 5))):
                ids, points = np.frombuffer(ids, np.int64), np.frombuffer(data).reshape(-1, width)
                at = np.flatnonzero(ids % every == 0)
                scores = points[at] @ points.T
                scores[np.arange(len(at)), at] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(at), -np.inf)
                yield _batch([block * BLOCK + at, ids[at], [p.tobytes() for p in points[at]], least], _QUERIES)

    queries = blocks.mapInArrow(seed, _QUERIES).checkpoint()
    n_groups = queries.count() // BLOCK + 1

    def rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def around(rows: list[tuple]) -> pa.RecordBatch:
            row, ids, data, least = zip(*rows)
            points, least = np.frombuffer(b"".join(data)).reshape(-1, width), np.array(least)
            far = _distances(np.column_stack([points, np.zeros(len(points))]), pivots)
            radius = np.sqrt(np.maximum(0, (points**2).sum(1) + longest - 2 * least)) + slack
            n = len(pivots)
            shared = [[x.tobytes()] * n for x in (np.array(row, np.int64), np.array(ids, np.int64), points, least)]
            return _batch([np.arange(n), (far - radius[:, None]).min(0), (far + radius[:, None]).max(0), *shared], _RINGS)

        waiting: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.append(row)
                if len(waiting) == BLOCK:
                    yield around(waiting)
                    waiting = []
        if waiting:
            yield around(waiting)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for block, pivot, low, high, ids, data, rows, query_ids, asked, least in zip(*(c.to_pylist() for c in batch.columns)):
                ids, rows, query_ids = (np.frombuffer(x, np.int64) for x in (ids, rows, query_ids))
                points, asked = (np.frombuffer(x).reshape(-1, width) for x in (data, asked))
                least = np.frombuffer(least)
                far = _distances(np.column_stack([asked, np.zeros(len(asked))]), pivots[pivot : pivot + 1])[:, 0]
                radius = np.sqrt(np.maximum(0, (asked**2).sum(1) + longest - 2 * least)) + slack
                near = np.flatnonzero((far - radius <= high) & (far + radius >= low))
                scores = asked[near] @ points.T
                own = rows[near] - block * BLOCK
                inside = np.flatnonzero((own >= 0) & (own < len(ids)))
                scores[inside, own[inside]] = -np.inf
                for i in np.flatnonzero((scores >= least[near][:, None]).any(1)):
                    at = np.flatnonzero((scores[i] >= least[near[i]]) & (scores[i] > -np.inf))
                    for j in at[_best(scores[i][at], ids[at], k)]:
                        out.append((rows[near[i]], query_ids[near[i]], ids[j], scores[i, j]))
            if out:
                yield _batch(list(zip(*out)), _FOUND)

    reach = queries.coalesce(n_groups).mapInArrow(rings, _RINGS)
    pairs = blocks.join(reach, "pivot").where("low <= to and high >= from")
    pairs = pairs.select("block", "pivot", "low", "high", "ids", "vectors", "rows", "query_ids", "queries", "thresholds")
    found = pairs.mapInArrow(compare, _FOUND)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
