"""Exact search for the highest inner products, with a pivot table that eliminates candidates.

The distance from every vector to a few pivots is known.  By the triangle
inequality no vector is nearer to a query than their distances to any one pivot
differ, and the largest of these bounds caps the inner product.  Candidates are
scored in order of that cap, best first, until no cap left reaches the last
score kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masteraudit.llm.shared import written
from masteraudit.llm.vectors import matrices, one_per_id

PIVOTS = 32
# Queries and candidates that one task compares at a time.
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192
# Candidates scored for a query before the caps are first looked at again; then twice as many each time.
STEP = 256


def whole_components(vectors: DataFrame, vec_id: str, column: str, scale: float) -> DataFrame:
    """``id``, ``length`` and ``vector`` (bytes of whole doubles): every component times ``scale``, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column(column)):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(vec_id).take(pa.array(rows)).cast(pa.int64()),
                        pa.array(np.full(len(rows), matrix.shape[1]), pa.int32()),
                        pa.array([v.tobytes() for v in np.floor(matrix * scale)], pa.binary()),
                    ],
                    ["id", "length", "vector"],
                )

    return vectors.select(vec_id, column).mapInArrow(run, "id long, length int, vector binary")


def best_of_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """``(query, id, score)`` of the ``k`` best vectors of one block for each query, ties to the smaller id."""

    def distances(x: np.ndarray) -> np.ndarray:
        squares = (x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T
        return np.sqrt(np.maximum(squares, 0))

    to_pivots = distances(vectors)
    squares = (vectors**2).sum(axis=1)
    for query, query_id, near in zip(queries, query_ids, distances(queries)):
        bound = np.abs(to_pivots - near).max(axis=1)
        # One more than the cap, against rounding in the square roots.
        cap = (squares + query @ query - bound**2) / 2 + 1
        cap[ids == query_id] = -np.inf
        scores = np.full(len(ids), -np.inf)
        waiting = np.flatnonzero(cap > -np.inf)
        last, step = -np.inf, STEP
        while len(waiting):
            if len(waiting) > step:
                split = np.argpartition(-cap[waiting], step)
                now, waiting = waiting[split[:step]], waiting[split[step:]]
                step *= 2
            else:
                now, waiting = waiting, waiting[:0]
            scores[now] = vectors[now] @ query
            scored = scores[scores > -np.inf]
            if len(scored) >= k:
                last = np.partition(scored, len(scored) - k)[len(scored) - k]
                waiting = waiting[cap[waiting] >= last]
        kept = np.flatnonzero((scores >= last) & (scores > -np.inf))
        for i in kept[np.lexsort((ids[kept], -scores[kept]))][:k]:
            yield int(query_id), int(ids[i]), int(scores[i])


def highest_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, vec_id: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """The ``k`` highest scores of each query among all other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` tells from ``vec_id`` which vectors are queries.  The score is
    the inner product of the components times ``scale``, rounded down.  Ties go
    to the smaller id, and a query with fewer than ``k`` others gets all.
    Vectors that are null or hold null or non-finite components take no part,
    nor do rows without an id.  Vectors only meet others of their own length.
    Repeated ids count as one vector.
    """
    rows = written(whole_components(one_per_id(vectors, vec_id, column), vec_id, column, scale), "whole-vectors")
    queries = F.col("query")
    rows = rows.withColumnRenamed("id", vec_id).withColumn("query", is_query).withColumnRenamed(vec_id, "id")
    sizes = rows.agg(F.count("*"), F.count_if(queries)).first()
    vector_blocks, query_blocks = (max(1, -(-n // size)) for n, size in zip(sizes, (VECTOR_BLOCK, QUERY_BLOCK)))
    by_length: dict[int, list[np.ndarray]] = {}
    for row in rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect():
        by_length.setdefault(row.length, []).append(np.frombuffer(row.vector))

    def blocks(count: int) -> Column:
        return F.sequence(F.lit(0), F.lit(count - 1))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    # Every block of queries meets every block of vectors in a group of its own.
    asked = rows.where(queries).select("*", block(query_blocks).alias("q"), F.explode(blocks(vector_blocks)).alias("v"))
    others = rows.withColumn("query", F.lit(False)).select(
        "*", F.explode(blocks(query_blocks)).alias("q"), block(vector_blocks).alias("v")
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        length = int(group["length"].iloc[0])
        matrix = np.frombuffer(b"".join(group["vector"])).reshape(-1, length)
        ids, query = group["id"].to_numpy(), group["query"].to_numpy(bool)
        pivots = np.stack([np.zeros(length), *by_length.get(length, [])])
        found = best_of_block(matrix[query], ids[query], matrix[~query], ids[~query], pivots, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = asked.unionByName(others).groupBy("length", "q", "v").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
