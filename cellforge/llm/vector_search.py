"""Exact nearest vectors by inner product, with bounds from segment means and deviations.

A vector is cut into segments, and each segment is summed up by its mean and its deviation. Two
segments' inner product is at most ``length * (mean * mean' + deviation * deviation')``, so short
summaries bound the score of a pair from above, as they bound its distance from below. Every block
of queries goes over its candidates from coarse segments to fine ones, drops those that no query
can have among its best, and computes exact scores for the survivors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries and candidates meet in blocks of about these sizes, each in one task.
QUERIES_PER_BLOCK = 2048
CANDIDATES_PER_BLOCK = 8192
SEGMENTS = (1, 4, 16)


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, each times the root of the length: their products add up to the bound."""
    starts = np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int)
    length = np.diff(starts, append=vectors.shape[1])
    mean = np.add.reduceat(vectors, starts, axis=1) / length
    deviation = np.sqrt(np.maximum(np.add.reduceat(vectors * vectors, starts, axis=1) / length - mean * mean, 0))
    return np.concatenate([mean, deviation], axis=1) * np.sqrt(np.tile(length, 2))


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact whole-number inner products; beyond 64 bits they stop at the largest or smallest number."""
    if np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1] < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    whole = [np.vectorize(int, otypes=[object])(x) for x in (queries, candidates)]
    return np.clip(whole[0] @ whole[1].T, -(2**63) + 1, 2**63 - 1).astype(np.int64)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, candidate and score of each query's ``k`` best in the block, ties to the smaller candidate id."""
    order = np.argsort(ids, kind="stable")
    ids, candidates = ids[order], candidates[order]
    reach = np.linalg.norm(queries, axis=1)[:, None]
    for segments in SEGMENTS:
        if len(ids) <= k + 1 or segments > queries.shape[1] or not np.isfinite(reach).all():
            break
        bound = _summary(queries, segments) @ _summary(candidates, segments).T
        likely = np.argpartition(-bound, k, axis=1)[:, : k + 1]  # one more, as a query may find itself
        known = np.einsum("qd,qkd->qk", queries, candidates[likely])
        known[ids[likely] == query_ids[:, None]] = -np.inf
        least = np.partition(known, 1, axis=1)[:, 1:2]
        slack = 1e-9 * reach * np.linalg.norm(candidates, axis=1).max()
        alive = (bound >= least - slack).any(axis=0)
        ids, candidates = ids[alive], candidates[alive]
    scores = _scores(queries, candidates)
    found = []
    for i, own in enumerate(scores):
        others = np.flatnonzero(ids != query_ids[i])
        if len(others) > k:
            least = np.partition(own[others], len(others) - k)[len(others) - k]
            others = others[own[others] >= least]
        best = others[np.argsort(-own[others], kind="stable")][:k]
        found.append((np.full(len(best), query_ids[i]), ids[best], own[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_k(vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: float = 1024.0) -> DataFrame:
    """The ``k`` rows with the highest score for each row that meets the SQL condition ``is_query``.

    Components count as ``floor(scale * x)``; the score is their inner product. Returns
    ``query_id, rank`` (from 1), ``vec_id, score``, ties to the smaller id, fewer than ``k`` rows if
    there are no more. A row is never its own result. Vectors that are null, empty or hold null or
    non-finite components take no part, and vectors of different length don't meet.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = (vectors.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v"),
                            F.expr(is_query).alias("is_query"))
             .where(F.col("v").isNotNull() & (F.size("v") > 0)).where(usable))
    n, n_queries = given.agg(F.count("*"), F.count_if("is_query")).first()
    columns, rows = -(-n // CANDIDATES_PER_BLOCK) or 1, -(-n_queries // QUERIES_PER_BLOCK) or 1
    place = F.xxhash64("id", "v")

    def spread(df: DataFrame, as_query: bool) -> DataFrame:
        every, own = (columns, rows) if as_query else (rows, columns)
        return df.select("id", "v", F.lit(as_query).alias("as_query"), F.size("v").alias("length"),
                         F.pmod(place, F.lit(own)).alias("row" if as_query else "column"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(every - 1).cast("bigint"))).alias("column" if as_query else "row"))

    def search(group: pa.Table) -> pa.Table:
        ids, as_query = group.column("id").to_numpy(), np.array(group.column("as_query").to_pylist(), bool)
        flat = group.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        whole = np.floor(scale * flat)
        found = [np.empty(0, np.int64)] * 3
        if as_query.any() and not as_query.all():
            found = best_of_block(ids[as_query], whole[as_query], ids[~as_query], whole[~as_query], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    meeting = spread(given.where("is_query"), True).unionByName(spread(given, False))
    found = meeting.groupBy("row", "column", "length").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
