"""Nearest-neighbour join: for every row, the rows closest to it in Euclidean distance.

Pivots, a bounded sample of the points, cut the space into cells: a point belongs
to its nearest pivot. Each point first learns from its own cell and from the
pivots how far its neighbours are at most. By the triangle inequality most other
cells can then hold nothing nearer, and the point is sent to the others only. With
about the square root of all points in a cell, no step compares all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import run_dir

#: Most pivots, which every task receives.
MAX_PIVOTS = 1 << 15
#: Distances computed at once.
DISTANCES = 1 << 21
#: Cells reach a Python worker in batches of about this many bytes.
BATCH_BYTES = 16 << 20


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        total += np.subtract.outer(x, y) ** 2
    return np.sqrt(total)


def _pieces(points: np.ndarray, others: int) -> Iterator[np.ndarray]:
    step = max(1, DISTANCES // max(others, 1))
    return (points[k : k + step] for k in range(0, len(points), step))


def _matrix(points: pa.Array, width: int) -> np.ndarray:
    return points.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _rows(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], pa.array(matrix.ravel()))


def _nth(found: np.ndarray, n: int) -> np.ndarray:
    """The ``n``-th smallest of each row; infinite if a row is shorter."""
    return np.partition(found, n - 1, axis=1)[:, n - 1] if found.shape[1] >= n else np.full(len(found), np.inf)


def _assigned(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``points`` with ``cell``, the number of the nearest pivot, and the distance ``away`` from it."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, away = [np.zeros(0, np.int64)], [np.zeros(0)]
            for piece in _pieces(_matrix(batch.column("x"), pivots.shape[1]), len(pivots)):
                found = distances(piece, pivots)
                cells.append(found.argmin(axis=1))
                away.append(found.min(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("ids"), pa.array(np.concatenate(cells)), pa.array(np.concatenate(away))], ["x", "ids", "cell", "away"]
            )

    return points.mapInArrow(assign, "x array<double>, ids array<string>, cell long, away double")


def _visits(cells: DataFrame, pivots: np.ndarray, radii: np.ndarray, k: int, slack: float) -> DataFrame:
    """For each cell and each other or same ``cell`` that its points must search: these points, and how far (``limit``)."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own, members = batch.column("cell")[row].as_py(), _matrix(batch.column("points").slice(row, 1).flatten(), pivots.shape[1])
                apart = distances(pivots[own : own + 1], pivots)[0]
                apart[own] = 1
                for piece in _pieces(members, max(len(members), len(pivots))):
                    away = distances(piece, pivots)
                    limit = np.minimum(_nth(away, k), _nth(distances(piece, members), k))
                    # Beyond the plane halfway between two pivots, and at least within its radius, lies the other's cell.
                    plane = (away**2 - away[:, own : own + 1] ** 2) / (2 * apart)
                    least = np.maximum(plane, away - radii)
                    least[:, own] = 0
                    met = least <= ((1 - slack + 1e-9) * limit)[:, None]
                    targets = np.flatnonzero(met.any(axis=0))
                    chosen = [np.flatnonzero(met[:, t]) for t in targets]
                    sizes = np.cumsum([0, *map(len, chosen)])
                    order = np.concatenate([np.zeros(0, np.int64), *chosen])
                    lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), x) for x in (_rows(piece[order]), pa.array(limit[order]))]
                    yield pa.RecordBatch.from_arrays([pa.array(targets), *lists], ["cell", "asking", "limits"])

    return cells.select("cell", "points").mapInArrow(visit, "cell long, asking array<array<double>>, limits array<double>")


def _searched(visits: DataFrame, width: int, k: int) -> DataFrame:
    """The ``k`` nearest points of a cell, if within the limit, for every point ``x`` that asks: ``distance`` and ``ids``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                asking, limits, points, ids = (batch.column(c).slice(row, 1).flatten() for c in ("asking", "limits", "points", "ids"))
                members, first = _matrix(points, width), 0
                for piece in _pieces(_matrix(asking, width), len(members)):
                    found = distances(piece, members)
                    limit = np.minimum(limits.to_numpy()[first : first + len(piece)], _nth(found, k))
                    first += len(piece)
                    a, b = np.nonzero(found <= limit[:, None])
                    yield pa.RecordBatch.from_arrays([_rows(piece[a]), pa.array(found[a, b]), ids.take(pa.array(b))], ["x", "distance", "ids"])

    return visits.mapInArrow(search, "x array<double>, distance double, ids array<string>")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def nearest_rows(rows: DataFrame, key: str, columns: Sequence[str], k: int, slack: float = 0.2) -> DataFrame:
    """For every ``key`` the ``k`` other keys closest in ``columns``: ``key``, ``rank`` from 1, ``neighbor``, ``distance``.

    Keys are text and unique; keys and columns are not null or NaN. With fewer than ``k`` others all are
    returned. A cell is searched if it may hold a point nearer than ``1 - slack``
    times the distance within which ``k`` neighbours are known to be. So no
    neighbour returned is farther than ``1 / (1 - slack)`` times the exact one of its
    rank, and with a ``slack`` of 0 the result is exact. Distances are always true.
    """
    spark = rows.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    named = _stored(rows.select(F.col(key).alias("id"), F.array(*(F.col(c).cast("double") for c in columns)).alias("x")), "neighbour-rows")
    # Rows at the same place are one point. A few of their keys are enough to answer for all.
    enough = F.row_number().over(Window.partitionBy("x").orderBy("id")) <= k + 1
    points = _stored(named.withColumn("_enough", enough).where("_enough").groupBy("x").agg(F.collect_list("id").alias("ids")), "neighbour-points")
    count = points.count()
    sample = points.orderBy(F.xxhash64("x"), "x").limit(min(MAX_PIVOTS, math.ceil(2 * math.sqrt(count)))).select("x").collect()
    pivots = np.array([r.x for r in sample]).reshape(-1, len(columns))

    parts = max(spark.sparkContext.defaultParallelism, len(pivots) // 8)
    members = F.collect_list(F.struct("x", "ids"))
    cells = _assigned(points, pivots).repartition(parts, "cell").groupBy("cell").agg(F.max("away").alias("radius"), members.alias("found"))
    cells = _stored(cells.select("cell", "radius", F.col("found.x").alias("points"), F.col("found.ids").alias("ids")), "neighbour-cells")
    radii = np.full(len(pivots), -np.inf)
    for cell, radius in cells.select("cell", "radius").collect():
        radii[cell] = radius

    visits = _visits(cells, pivots, radii, k + 1, slack).repartition(parts)
    near = _searched(visits.join(cells.drop("radius"), "cell"), len(columns), k + 1)
    nearest = F.slice(F.array_sort(F.collect_list(F.struct("distance", "ids"))), 1, k + 1)
    nearest = near.groupBy("x").agg(nearest.alias("near"))
    each = F.flatten(F.transform("near", lambda p: F.transform(p["ids"], lambda i: F.struct(i.alias("neighbor"), p["distance"].alias("distance")))))
    found = named.join(nearest.select("x", each.alias("near")), "x")
    others = F.slice(F.filter("near", lambda n: n["neighbor"] != F.col("id")), 1, k)
    found = found.select("id", F.posexplode(others).alias("_at", "_near"))
    return found.select(F.col("id").alias(key), (F.col("_at") + 1).alias("rank"), "_near.neighbor", "_near.distance")
