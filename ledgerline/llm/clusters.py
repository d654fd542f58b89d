"""Exact k-means over many vectors with a vector-approximation file.

Vectors are whole numbers: every component times ``SCALE``, rounded down.  Each
dimension is cut into ``CELLS`` cells that hold about equally many values, and
a vector's cells are stored in four bits each.  For a centroid, a table gives
the least and the greatest squared distance that a cell can add, so two sums
of table entries bound the distance to every centroid.  Where one centroid's
upper bound lies below all other lower bounds, the vector is assigned from its
cells alone; full vectors are compared only where the intervals overlap.  The
result equals that of comparing every vector with every centroid.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored

SCALE = 64
CELLS = 16
LARGEST = 1 << 27  # whole components below this keep 64 squares within 63 bits
_ROWS_AT_A_TIME = 2048


def whole_vectors(vectors: DataFrame, id_col: str, vector: str, dimensions: int) -> DataFrame:
    """``id_col`` and ``v``, the whole components of every usable vector.

    Vectors of another length or with a null, NaN or infinite component are
    left out, and so are those whose scaled components reach ``LARGEST``,
    because their distances would not fit a long.
    """
    # A component out of range is null, so that no cast fails wherever the optimizer puts the filter.
    scaled = f"transform(`{vector}`, x -> if(abs({SCALE}D * x) < {LARGEST}D, CAST(floor({SCALE}D * x) AS INT), null))"
    return (vectors.selectExpr(f"`{id_col}`", f"{scaled} AS v")
            .where(f"size(v) = {dimensions} AND forall(v, x -> x IS NOT NULL)"))


def first_centroids(whole: DataFrame, id_col: str, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids hash lowest; all of them where there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    rows = whole.select(order.alias("h"), "v").orderBy(F.asc_nulls_last("h"), "v").limit(k).collect()
    return np.array([r.v for r in rows], dtype=np.int64)


class Cells:
    """Cell borders of every dimension: cell i holds ``low[i]`` to ``high[i]``."""

    def __init__(self, borders: np.ndarray, least: np.ndarray, most: np.ndarray):
        self.borders = borders
        self.low = np.column_stack([least, borders])
        self.high = np.column_stack([borders - 1, most])

    @classmethod
    def measure(cls, whole: DataFrame) -> Cells:
        """Borders at equal shares of all vectors' values, one row a dimension."""
        shares = ", ".join(str(i / CELLS) for i in range(1, CELLS))
        rows = (whole.select(F.posexplode("v").alias("d", "x")).groupBy("d")
                .agg(F.expr(f"percentile_approx(x, array({shares}), 1000)").alias("borders"),
                     F.min("x").alias("least"), F.max("x").alias("most")).orderBy("d").collect())
        return cls(*(np.array([r[name] for r in rows], dtype=np.int64) for name in ("borders", "least", "most")))

    def pack(self, v: np.ndarray) -> np.ndarray:
        """Cells of the rows of ``v``, those of two dimensions in a byte."""
        cells = np.zeros((len(v), v.shape[1] + v.shape[1] % 2), dtype=np.uint8)
        for d, borders in enumerate(self.borders):
            cells[:, d] = np.searchsorted(borders, v[:, d], side="right")
        return cells[:, 0::2] + CELLS * cells[:, 1::2]

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance by packed byte, its value and centroid."""
        gap = centroids.T[:, None, :]
        below, above = self.low[:, :, None] - gap, gap - self.high[:, :, None]
        least = np.maximum(np.maximum(below, above), 0) ** 2
        most = np.maximum(np.abs(below), np.abs(above)) ** 2
        return tuple(self._pairs(t) for t in (least, most))

    @staticmethod
    def _pairs(table: np.ndarray) -> np.ndarray:
        if len(table) % 2:
            table = np.concatenate([table, np.zeros_like(table[:1])])
        both = table[1::2, :, None, :] + table[0::2, None, :, :]
        return both.reshape(len(both), CELLS * CELLS, -1)


def nearest(cells: np.ndarray, v: np.ndarray, centroids: np.ndarray,
            tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, int]:
    """Number of each row's nearest centroid, the smaller one of a tie, and how
    many rows needed their full vector."""
    least = np.zeros((len(cells), len(centroids)), dtype=np.int64)
    most = np.zeros_like(least)
    for byte in range(cells.shape[1]):
        least += tables[0][byte][cells[:, byte]]
        most += tables[1][byte][cells[:, byte]]
    possible = least <= most.min(axis=1)[:, None]
    found = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[open_rows])
    exact = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
    exact[row, centroid] = ((v[open_rows[row]] - centroids[centroid]) ** 2).sum(axis=1)
    found[open_rows] = exact.argmin(axis=1)
    return found, len(open_rows)


def _parts(batches: Iterator[pa.RecordBatch], dimensions: int):
    """Slices of batches with their ``v`` column as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_AT_A_TIME):
            part = batch.slice(at, _ROWS_AT_A_TIME)
            yield part, part.column(1).flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)


def approximate(whole: DataFrame, id_col: str, cells: Cells) -> DataFrame:
    """``whole`` with the packed ``cells`` of each vector."""
    dimensions = len(cells.borders)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, v in _parts(batches, dimensions):
            packed = [row.tobytes() for row in cells.pack(v)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(packed, pa.binary())],
                                             ["id", "v", "cells"])

    kind = whole.schema[id_col].dataType.simpleString()
    return whole.select(id_col, "v").mapInArrow(run, f"id {kind}, v array<int>, cells binary")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, cells: Cells):
    """Slices of stored rows with their vectors and nearest centroids."""
    tables = cells.tables(centroids)
    for part, v in _parts(batches, centroids.shape[1]):
        packed = np.frombuffer(b"".join(part.column(2).to_pylist()), dtype=np.uint8).reshape(len(v), -1)
        yield part, v, nearest(packed, v, centroids, tables)[0]


def moved_centroids(rows: DataFrame, centroids: np.ndarray, cells: Cells) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down.

    Every task sums its own vectors; a centroid without any stays.
    """
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 1), dtype=np.int64)
        for _, v, found in _assigned(batches, centroids, cells):
            np.add.at(sums, found, np.column_stack([v, np.ones(len(v), dtype=np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "sums"])

    totals = np.zeros((k, dimensions + 1), dtype=np.int64)
    for r in (rows.mapInArrow(run, "cluster int, sums array<bigint>").select("cluster", F.posexplode("sums").alias("d", "x"))
              .groupBy("cluster", "d").agg(F.sum("x").alias("x")).collect()):
        totals[r.cluster, r.d] = r.x
    count = totals[:, -1:]
    return np.where(count > 0, totals[:, :-1] // np.maximum(count, 1), centroids)


def cluster(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", dimensions: int = 64,
            k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign every usable vector to one of ``k`` centroids after ``rounds`` moves.

    Returns ``id_col``, ``cluster``, ``distance`` (squared, in whole
    components), ``cluster_inertia`` and ``inertia`` (its sum over the cluster
    and over all) and ``centroid_sha256``.  See ``whole_vectors`` for the rows
    left out.  Equal vectors share a cluster, repeated ids keep all their rows,
    and a table without a usable vector gives no rows.
    """
    whole = whole_vectors(vectors, id_col, vector, dimensions)
    kind = vectors.schema[id_col].dataType.simpleString()
    centroids = first_centroids(whole, id_col, k, seed)
    out = "cluster int, distance bigint"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame(
            [], f"`{id_col}` {kind}, {out}, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    cells = Cells.measure(whole)
    rows = stored(approximate(whole, id_col, cells), "vector-cells")
    for _ in range(rounds):
        centroids = moved_centroids(rows, centroids, cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, v, found in _assigned(batches, centroids, cells):
            distance = ((v - centroids[found]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    final = stored(rows.mapInArrow(run, f"id {kind}, {out}"), "vector-clusters")
    # One row a cluster.
    sums = {r.cluster: r.s for r in final.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = vectors.sparkSession.createDataFrame(
        [(c, s, sum(sums.values()), names[c]) for c, s in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (final.join(F.broadcast(totals), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
