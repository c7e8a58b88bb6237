"""Exact top-k search by inner product: columnar branch and bound.

Queries and candidates are dealt into blocks, and every block of queries
meets every block of candidates in a task of bounded size. There the
candidates lie in vertical layout, one row per dimension. Scores grow by one
block of dimensions at a time. What the dimensions still to come can add or
take away is bounded by the mass left in both vectors (Cauchy-Schwarz), so
after each step the candidates whose best case falls short of the k-th worst
case drop out, and the survivors are compacted. No cut is a guess: the result
equals a full search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

DIMENSIONS_AT_ONCE = 8


def scaled(vector: str | Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component in double precision; null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int):
    """Yields (query id, candidate ids, scores) of the ``k`` best others, for integer rows of equal width."""
    order = np.argsort(-(candidates.astype(float) ** 2).sum(0), kind="stable")  # heavy dimensions first
    columns, queries = np.ascontiguousarray(candidates[:, order].T), queries[:, order]
    starts = range(0, len(order), DIMENSIONS_AT_ONCE)

    def mass_after(rows: np.ndarray) -> np.ndarray:
        left = np.cumsum((rows.astype(float) ** 2)[::-1], 0)[::-1]
        return np.sqrt(np.vstack([left, np.zeros((1, rows.shape[1]))]))[[min(s + DIMENSIONS_AT_ONCE, len(order)) for s in starts]]

    candidate_mass, query_mass = mass_after(columns), mass_after(queries.T)
    for n, (query, query_id) in enumerate(zip(queries, query_ids)):
        alive = np.flatnonzero(ids != query_id)
        score = np.zeros(len(alive), np.int64)
        for step, start in enumerate(starts):
            end = start + DIMENSIONS_AT_ONCE
            score = score + query[start:end] @ columns[start:end, alive]
            if len(alive) <= k:
                continue
            slack = query_mass[step, n] * candidate_mass[step, alive] * (1 + 1e-9) + np.abs(score) * 1e-12
            worst = score - slack
            kept = score + slack >= np.partition(worst, len(worst) - k)[len(worst) - k]
            alive, score = alive[kept], score[kept]
        best = np.lexsort((ids[alive], -score))[:k]
        yield query_id, ids[alive[best]], score[best]


def top_scores(
    vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
    scale: int = 256, query_block: int = 1024, candidate_block: int = 8192,
) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every row where ``is_query`` holds.

    Returns query_id, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query is never its own result. Components are
    scaled to integers first. Vectors that are null or hold null or
    non-finite components take no part; shorter ones count as ending in
    zeros. Rows that repeat an id are each a candidate for other queries.
    Scores must fit a 64-bit integer.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), scaled(vector, scale).alias("v"), is_query.alias("asks"))
    rows = rows.where(F.col("v").isNotNull() & F.col("id").isNotNull())
    count = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    wide, deep = count["all"] // candidate_block + 1, count["asking"] // query_block + 1
    spot = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = rows.where("asks").select("id", "v", spot(1, deep).alias("q"), every(wide).alias("c"))
    answering = rows.select("id", "v", spot(2, wide).alias("c"), every(deep).alias("q"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        width = max([0, *map(len, left["v"]), *map(len, right["v"])])
        matrix = lambda v: np.array([np.pad(x, (0, width - len(x))) for x in v], np.int64).reshape(len(v), width)
        found = best_in_block(matrix(left["v"]), left["id"].to_numpy(), matrix(right["v"]), right["id"].to_numpy(), k) if len(left) else ()
        parts = [pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores}) for q, ids, scores in found]
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = asking.groupBy("q", "c").cogroup(answering.groupBy("q", "c")).applyInPandas(search, "query_id long, vec_id long, score long")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
