"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks by hash.  Within a block every dimension has a list of its
vectors in order of that component.  A query walks down all lists at once, from the end
that favours it, and scores in full each vector it meets.  What it has not met can score no
more than the sum of the products at the current depth; once that bound is below the k-th
best score, the block is done.  Depth grows in doubling steps.

Queries are dealt into blocks too, and each pair of blocks is one task of bounded size, so
neither side has to fit on one machine.  The best of all blocks are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.tables import read_table, staged

SCALE = 256
VECTORS = 4096
"""Vectors, and queries, in a block."""
FIRST_DEPTH = 8


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = [np.asarray(row, np.int64) for row in column.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _search(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int,
            lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors of a block for one query."""
    rising = lists[0]
    up, down = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
    n, depth, step = len(ids), 0, FIRST_DEPTH
    met = ids == query_id  # a query does not find itself
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    while depth < n:
        upto = min(depth + step, n)
        fresh = np.zeros(n, bool)
        fresh[rising[depth:upto, up]] = True
        fresh[rising[n - upto:n - depth, down]] = True
        if not len(up) + len(down):
            fresh[:] = True
        fresh &= ~met
        met |= fresh
        new = np.flatnonzero(fresh)
        scores = (vectors[new] @ query).astype(np.int64)
        if len(best) == k:
            new, scores = new[scores >= best[-1]], scores[scores >= best[-1]]
        best_ids, best = np.append(best_ids, ids[new]), np.append(best, scores)
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
        bound = query[up] @ lists[1][upto - 1, up] + query[down] @ lists[1][n - upto, down]
        if len(best) == k and best[-1] > bound:  # at equality a smaller id may follow
            break
        depth, step = upto, step * 2
    return best_ids, best


def _search_block(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids, asked = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        rows = [(np.empty(0, np.int64),) * 3]
        if len(ids) and len(asked):
            left, right = _matrix(vectors["vector"]), _matrix(queries["vector"])
            width = max(left.shape[1], right.shape[1])
            left = np.pad(left, ((0, 0), (0, width - left.shape[1])))
            right = np.pad(right, ((0, 0), (0, width - right.shape[1])))
            if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width < 2 ** 53:
                left, right = left.astype(float), right.astype(float)  # exact, and faster to multiply
            order = np.argsort(left, axis=0, kind="stable")
            lists = order, np.take_along_axis(left, order, 0)
            for query_id, query in zip(asked, right, strict=True):
                found, scores = _search(ids, left, query_id, query, k, lists)
                rows.append((np.full(len(found), query_id), found, scores))
        return pa.table({name: pa.array(np.concatenate([row[i] for row in rows]), pa.int64())
                         for i, name in enumerate(("query_id", "vec_id", "score"))})
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long).  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a
    query does not find its own id.  Shorter vectors count as if filled up with zeros.
    Fewer than ``k`` candidates are all returned; empty tables give an empty result.
    """
    blocks, asked = (max(1, -(-t.count() // VECTORS)) for t in (vectors, queries))

    def dealt(own: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")

    def every(other: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(other - 1)))

    left = vectors.select(dealt(blocks).alias("block"), every(asked).alias("part"), "vec_id", "vector")
    right = queries.select(every(blocks).alias("block"), dealt(asked).alias("part"),
                           F.col("vec_id").alias("query_id"), "vector")
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        _search_block(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Components as ``floor(scale * x)``; vectors that are null or hold a null, NaN or infinity go."""
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(x.isNotNull() & usable).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches among all embeddings for every fiftieth one."""
    vectors = staged(whole_vectors(read_table(spark, data_dir, "embeddings")), "vectors")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
