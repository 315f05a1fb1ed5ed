"""Approximate nearest neighbours by multi-probe hashing with p-stable projections.

A table hashes a vector to the cell of a random grid: ``floor((a . x + b) / w)``
for each of ``PROJECTIONS`` Gaussian directions ``a``.  A near vector may lie in a
neighbouring cell, so a query visits the cells around its own in order of
their estimated chance to hold a near vector, until the visited cells have
the chance ``COVERAGE``.  What ``TABLES`` tables find is merged and ranked by the exact
inner product.

For inner products vectors are scaled by the greatest length and given one
more component that makes all of them equally long, which turns the largest product
into the least distance.

Queries are sent to the tasks in blocks of bounded size; every task scans its
own vectors once per block and returns its nearest ones for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import load_table

TABLES, PROJECTIONS, COVERAGE = 4, 2, 0.6
BLOCK_BYTES = 16 << 20
SAMPLE_ROWS = 4096

_GRID = np.linspace(-6, 6, 4001)
_CHANCE = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in _GRID])


@dataclass
class Grids:
    """Random grids, and the distance at which near vectors are expected."""

    directions: np.ndarray
    shifts: np.ndarray
    width: float
    longest: float
    radius: float

    @staticmethod
    def fitted(sample: np.ndarray, longest: float, neighbours: int) -> Grids:
        """Fit the radius to a sample: how far the ``neighbours``-th nearest of its rows mostly are."""
        random = np.random.default_rng(11)
        directions = random.standard_normal((TABLES, PROJECTIONS, sample.shape[1] + 1))
        grids = Grids(directions, random.random((TABLES, PROJECTIONS)), 1.0, longest, 1.0)
        queries = sample[:256] / np.linalg.norm(sample[:256], axis=1, keepdims=True)
        products = np.sort(queries @ (sample / longest).T, axis=1)[:, ::-1]
        last = products[:, min(neighbours, products.shape[1] - 1)]
        grids.radius = float(np.sqrt(np.quantile(np.maximum(2 - 2 * last, 1e-4), 0.9)))
        grids.width = grids.radius
        return grids

    def places(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Position of each row on every grid line, in cells: (tables, projections, rows)."""
        return (self.directions[:, :, :-1] @ vectors.T + self.directions[:, :, -1:] * last) / self.width + self.shifts[:, :, None]

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.floor(self.places(scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))).astype(np.int64)

    def visited(self, queries: np.ndarray, cells: np.ndarray, table: int) -> np.ndarray:
        """Which of ``cells`` (projections, n) each query visits in one table: (queries, n)."""
        places = self.places(queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries)))[table]
        spread = self.radius / self.width
        chance = np.ones((len(queries), cells.shape[1]))
        for place, cell in zip(places, cells):
            low = (cell[None, :] - place[:, None]) / spread
            chance *= np.interp(low + 1 / spread, _GRID, _CHANCE) - np.interp(low, _GRID, _CHANCE)
        order = np.argsort(-chance, axis=1, kind="stable")
        before = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1) - np.take_along_axis(chance, order, axis=1)
        visited = np.zeros(chance.shape, bool)
        np.put_along_axis(visited, order, before < COVERAGE, axis=1)
        return visited


def _nearest_rows(block, neighbours: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids, query_ids, queries = block.value
        best_ids = np.empty((len(queries), 0), np.int64)
        best_scores = np.empty((len(queries), 0))
        for batch in batches:
            every = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) if len(batch) else np.empty((0, queries.shape[1]))
            for start in range(0, len(batch), 4096):
                vectors, ids = every[start : start + 4096], batch.column("vec_id").to_numpy()[start : start + 4096]
                cells, found = grids.rows(vectors), np.zeros((len(queries), len(vectors)), bool)
                for table in range(TABLES):
                    used, cell = np.unique(cells[table], axis=1, return_inverse=True)
                    found |= grids.visited(queries, used, table)[:, cell.ravel()]
                found &= query_ids[:, None] != ids[None, :]
                new_ids = np.full((len(queries), neighbours), -1, np.int64)
                new_scores = np.full((len(queries), neighbours), -np.inf)
                for query in np.flatnonzero(found.any(axis=1)):
                    near = np.flatnonzero(found[query])
                    scores = vectors[near] @ queries[query]
                    first = np.lexsort((ids[near], -scores))[:neighbours]
                    new_ids[query, : len(first)], new_scores[query, : len(first)] = ids[near][first], scores[first]
                best_ids, best_scores = np.hstack([best_ids, new_ids]), np.hstack([best_scores, new_scores])
                order = np.lexsort((best_ids, -best_scores))[:, :neighbours]
                best_ids, best_scores = np.take_along_axis(best_ids, order, 1), np.take_along_axis(best_scores, order, 1)
        query, place = np.nonzero(np.isfinite(best_scores))
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(best_ids[query, place]), pa.array(best_scores[query, place])], ["query_id", "vec_id", "score"])

    return task


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` rows of ``vectors`` with the largest inner product found for each of ``queries``.

    Both have the columns ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1; ties go to the smaller id), ``vec_id`` and ``score``.  Rows
    without an id and vectors that are NULL, empty, zero or hold NULL or
    non-finite components take no part, nor do those of another length than
    most.  A query never finds rows of its own id.
    """
    spark = vectors.sparkSession
    usable = [_usable(table) for table in (vectors, queries)]
    length = usable[0].groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (table.where(F.size("vector") == length["n"]) for table in usable)
    longest = math.sqrt(rows.agg(F.max(_square())).first()[0])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()
    grids = Grids.fitted(np.array(sample["vector"].tolist()), longest, neighbours)
    blocks = -(-asked.count() * length["n"] * 8 // BLOCK_BYTES)
    found = []
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toPandas()
        if len(block):
            sent = spark.sparkContext.broadcast((grids, block["vec_id"].to_numpy(np.int64), np.array(block["vector"].tolist())))
            found.append(rows.mapInArrow(_nearest_rows(sent, neighbours), "query_id long, vec_id long, score double"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _square() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)


def _usable(table: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    given = table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where("vec_id is not null")
    # a NULL component makes the sum NULL, an infinite one or NaN makes it no smaller than infinity
    return given.where((_square() > 0) & (_square() < float("inf")))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = load_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
