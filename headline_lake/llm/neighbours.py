"""Exact nearest neighbours by inner product, with 8-bit tiles as a sieve.

Queries and candidates are dealt into blocks of bounded size, and each pair of
blocks is one task's tile. There, products of vectors rounded to 8 bits come
with a bound on their error. Only candidates that can still be among the
nearest by that bound are computed in double precision, and what the chunks of
a tile find is merged by heaps.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_lake.llm.vectors import matrix, usable

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
CHUNK = 2048


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows as 8-bit integers, their scales, their lengths once scaled back, and
    the lengths of what rounding took away."""
    scale = np.maximum(np.abs(x).max(axis=1), 1e-300) / 127
    rounded = np.rint(x / scale[:, None]).astype(np.int8)
    back = rounded * scale[:, None]
    return rounded, scale, np.linalg.norm(back, axis=1), np.linalg.norm(x - back, axis=1)


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """The ``k`` candidates of largest inner product per query, as rows of query,
    candidate and product. A candidate with the query's own id is left out."""
    q, q_scale, q_length, q_lost = quantise(queries)
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    floor = np.full(len(queries), -np.inf)
    for at in range(0, len(ids), CHUNK):
        own_ids, part = ids[at : at + CHUNK], vectors[at : at + CHUNK]
        c, c_scale, c_length, c_lost = quantise(part)
        # Sums of 8-bit products stay whole numbers in single precision up to
        # a thousand dimensions; beyond, double precision keeps them so.
        kind = np.float32 if queries.shape[1] <= 1000 else np.float64
        tile = (q.astype(kind) @ c.astype(kind).T) * q_scale[:, None] * c_scale
        error = np.outer(q_length + q_lost, c_lost) + np.outer(q_lost, c_length)
        error += 1e-6 * np.outer(q_length + q_lost, c_length + c_lost)
        tile[query_ids[:, None] == own_ids] = -np.inf
        if len(own_ids) > k:
            low = np.partition(tile - error, -k, axis=1)[:, -k]
            floor = np.maximum(floor, low)
        for row, column in enumerate(tile + error >= floor[:, None]):
            some = np.flatnonzero(column & (tile[row] > -np.inf))
            if len(some):
                exact = np.einsum("ij,j->i", part[some], queries[row])
                found = sorted(zip(-exact, own_ids[some]))[:k]
                best[row] = list(heapq.merge(best[row], found))[:k]
                if len(best[row]) == k:
                    floor[row] = max(floor[row], -best[row][-1][0])
    return [(q, i, -s) for q, found in zip(query_ids, best) for s, i in found]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other rows of every row that meets ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. Rows with a null id
    and vectors without a direction take no part, and vectors are compared only
    with those of their own length. Of several rows with one id, that with the
    smallest vector counts. Other columns are left out.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("v"), is_query.alias("q"))
    rows = rows.where(F.col("id").isNotNull() & usable("v"))
    counts = rows.agg(F.count("*"), F.count_if("q")).first()
    blocks = [max(1, ceil(n / size)) for n, size in zip(counts, (CANDIDATE_BLOCK, QUERY_BLOCK))]

    def dealt(own: int, other: int) -> tuple[Column, Column]:
        # Both numbers are long: equal numbers of unlike types are shuffled apart.
        others = F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))
        return F.pmod(F.xxhash64("id"), F.lit(own).cast("long")), F.explode(others)

    c, q = dealt(*blocks)
    candidates = rows.select("id", "v", F.size("v").alias("dims"), c.alias("c"), q.alias("g"))
    q, c = dealt(*reversed(blocks))
    queries = rows.where("q").select("id", "v", F.size("v").alias("dims"), q.alias("g"), c.alias("c"))

    def one_each(frame: pd.DataFrame) -> pd.DataFrame:
        if frame["id"].is_unique:
            return frame
        order = frame.assign(v=frame["v"].map(tuple)).sort_values(["id", "v"])
        return order.drop_duplicates("id")

    def tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left, right = one_each(left), one_each(right)
        found = []
        if len(left) and len(right):
            found = nearest_in_tile(
                left["id"].to_numpy(), matrix(left["v"]), right["id"].to_numpy(), matrix(right["v"]), k
            )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["dims", "g", "c"]
    found = (
        queries.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInPandas(tile, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
