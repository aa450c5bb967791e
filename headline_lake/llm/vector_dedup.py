"""Near-duplicate vectors within a label, by an inverted multi-index.

Both halves of a vector have their own small codebook, and the pairs of nearest
centres form a grid of cells. A vector visits cells in the order of their
distance, found by stepping through both halves' sorted distances, and stops
where a near-duplicate would have been met with the wanted probability. That
stop is measured on vectors moved just as far as the threshold allows. Two
vectors are compared if either visits the cell of the other, and only a cosine
computed in double precision makes a link.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_lake.llm.vectors import matrix, usable
from headline_lake.operators.links import connected_components, durable

CENTRES = 16
SAMPLE = 20_000
HOMES = 2048
VISITORS = 8192
SEED = 3


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    found = (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)
    return np.maximum(found, 0)


def codebook(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Centres of the rows by a few rounds of k-means."""
    centres = x[rng.permutation(len(x))[:CENTRES]].copy()
    for _ in range(10):
        nearest = squared_distances(x, centres).argmin(axis=1)
        for number in range(len(centres)):
            if (nearest == number).any():
                centres[number] = x[nearest == number].mean(axis=0)
    return centres


@dataclass
class MultiIndex:
    """``reach`` is how much farther than the nearest cell a vector looks."""

    books: tuple[np.ndarray, np.ndarray]
    width: int
    reach: float = 0.0

    def halves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances to both codebooks; other lengths are cut or filled up."""
        fitted = np.zeros((len(unit), self.width))
        fitted[:, : unit.shape[1]] = unit[:, : self.width]
        middle = self.width // 2
        return (
            squared_distances(fitted[:, :middle], self.books[0]),
            squared_distances(fitted[:, middle:], self.books[1]),
        )

    @classmethod
    def fit(cls, unit: np.ndarray, threshold: float, recall: float) -> MultiIndex:
        rng = np.random.default_rng(SEED)
        middle = unit.shape[1] // 2
        index = cls((codebook(unit[:, :middle], rng), codebook(unit[:, middle:], rng)), unit.shape[1])
        unit = np.repeat(unit, -(-SAMPLE // len(unit)), axis=0)
        aside = rng.normal(size=unit.shape)
        aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        moved = threshold * unit + (1 - threshold**2) ** 0.5 * aside
        (a, b), (c, d) = index.halves(unit), index.halves(moved)
        row = np.arange(len(unit))
        extra = a[row, c.argmin(axis=1)] - a.min(axis=1) + b[row, d.argmin(axis=1)] - b.min(axis=1)
        index.reach = float(np.quantile(extra, recall))
        return index

    def visits(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """The cells in reach, nearest first, from one vector's distances."""
        i, j = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        a, b = first[i].tolist(), second[j].tolist()
        limit = a[0] + b[0] + self.reach
        waiting, found = [(a[0] + b[0], 0, 0)], []
        while waiting and waiting[0][0] <= limit:
            _, p, q = heapq.heappop(waiting)
            found.append(int(i[p]) * CENTRES + int(j[q]))
            if q + 1 < len(b):
                heapq.heappush(waiting, (a[p] + b[q + 1], p, q + 1))
            if q == 0 and p + 1 < len(a):
                heapq.heappush(waiting, (a[p + 1] + b[0], p + 1, 0))
        return found


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compare(visitors: pd.DataFrame, homes: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between visitors of a cell and the vectors at home in it.

    Returns per vector with links how many it has here, copies included, and the
    smallest id it reaches here. A pair whose vectors visit each other's cells is
    seen in both; then each side counts its own link.
    """
    a, b = unit_rows(matrix(visitors["v"])), unit_rows(matrix(homes["v"]))
    a_id, b_id = visitors["id"].to_numpy(), homes["id"].to_numpy()
    linked = (a @ b.T >= threshold) & (a_id[:, None] != b_id)
    going = np.zeros((len(b), CENTRES**2), bool)
    for row, cells in enumerate(homes["visits"]):
        going[row, cells] = True
    one_way = linked & ~going[:, visitors["home"].to_numpy()].T
    a_root, b_root = a_id.copy(), b_id.copy()
    rows, columns = np.nonzero(linked)
    while len(rows):
        before = a_root.sum(dtype=object), b_root.sum(dtype=object)
        np.minimum.at(a_root, rows, b_root[columns])
        np.minimum.at(b_root, columns, a_root[rows])
        if before == (a_root.sum(dtype=object), b_root.sum(dtype=object)):
            break
    found = pd.DataFrame(
        {
            "id": np.concatenate([a_id, b_id]),
            "links": np.concatenate(
                [linked @ homes["copies"].to_numpy(), visitors["copies"].to_numpy() @ one_way]
            ),
            "root": np.concatenate([a_root, b_root]),
        }
    )
    return found[np.concatenate([linked.any(axis=1), linked.any(axis=0)])]


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable) and ``kept`` (whether
    that is its own). ``recall`` is the share of pairs at the very threshold that
    one visit alone finds; nearer pairs and pairs that visit each other are found
    more surely, equal vectors always. Null labels, null ids, vectors without a
    direction and vectors of another length link with nothing. Rows that share
    an id and a vector count as copies of each other. The codebooks are fitted
    on at most 20,000 vectors chosen by a hash; every vector is indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    fit = F.col("id").isNotNull() & F.col("label").isNotNull() & usable("v")
    same = ["label", "h1", "h2"]
    keyed = rows.withColumns({"h1": F.xxhash64("v"), "h2": F.xxhash64(F.lit(1), "v"), "fit": fit})
    distinct = (
        keyed.where("fit").groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
    )
    distinct = durable(distinct)
    sample = distinct.orderBy("h1", "h2").limit(SAMPLE).select("v").toPandas()["v"]
    if not len(sample):
        return rows.select(
            F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
            F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"),
        )
    width = sample.map(len).mode().iloc[0]
    index = MultiIndex.fit(unit_rows(matrix(sample[sample.map(len) == width])), threshold, recall)

    @F.pandas_udf("array<int>")
    def visits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = pd.Series([[]] * len(batch), index=batch.index, dtype=object)
            for _, part in batch.groupby(batch.map(len)):
                first, second = index.halves(unit_rows(matrix(part)))
                for row, a, b in zip(part.index, first, second):
                    found[row] = index.visits(a, b)
            yield found

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = distinct.repartition(tasks).select("id", "label", "copies", "v", F.size("v").alias("dims"), visits("v").alias("visits"))
    placed = durable(placed.withColumn("home", F.col("visits")[0]))
    cell = ["label", "dims", "cell"]
    guests = placed.select("id", "label", "dims", F.explode("visits").alias("cell"))
    sizes = (
        guests.groupBy(*cell).agg(F.count("*").alias("guests"))
        .join(placed.groupBy("label", "dims", F.col("home").alias("cell")).agg(F.count("*").alias("homes")), cell)
        .select(*cell, F.ceil(F.col("guests") / VISITORS).alias("g"), F.ceil(F.col("homes") / HOMES).alias("h"))
    )

    def dealt(parts: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(parts))

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    tile = [*cell, "visitor_block", "home_block"]
    visiting = (
        placed.select("id", "label", "dims", "copies", "v", "home", F.explode("visits").alias("cell"))
        .join(sizes, cell)
        .select("*", dealt("g").alias("visitor_block"), every("h").alias("home_block"))
    )
    at_home = (
        placed.withColumn("cell", F.col("home"))
        .join(sizes, cell)
        .select("*", dealt("h").alias("home_block"), every("g").alias("visitor_block"))
    )
    at_home = at_home.toDF(*at_home.columns)

    def compare_tile(visitors: pd.DataFrame, homes: pd.DataFrame) -> pd.DataFrame:
        if not len(visitors) or not len(homes):
            return pd.DataFrame({"id": [], "links": [], "root": []})
        return compare(visitors, homes, threshold)

    found = durable(
        visiting.groupBy(*tile).cogroup(at_home.groupBy(*tile)).applyInPandas(compare_tile, "id long, links long, root long")
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("root", "id"))
    result = (
        distinct.select(*same, "id", "copies").join(links, "id", "left").join(groups, "id", "left")
        .select(*same, F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    component = F.when(F.col("fit"), F.col("component_id")).otherwise(F.col("id"))
    return (
        keyed.drop("v").withColumns({k: F.when(F.col("fit"), F.col(k)) for k in same})
        .join(result, same, "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
        )
    )
