"""Feature scaling, principal components and k-means clustering.

All row-level work runs on Spark: the only values brought to the driver are
fixed-size statistics (per-column mean and deviation, the d-by-d covariance
matrix, k cluster centres), never rows. Scaling and projection are plain
column arithmetic, so they run inside whole-stage code generation; k-means is
MLlib's distributed implementation.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_null_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose feature columns are all present (fitting rejects nulls)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column, in one pass.

    The deviation of a column whose least and greatest values are equal is 0
    exactly, whatever rounding leaves in the sums.
    """
    aggs = []
    for c in columns:
        spread = F.when(F.min(c) == F.max(c), F.lit(0.0)).otherwise(F.stddev_pop(c))
        aggs += [F.avg(c).alias(f"m_{c}"), spread.alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standardize(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Z-score ``columns`` (population deviation); a constant column becomes 0."""
    stats = column_stats(df, columns)
    scaled = []
    for c in columns:
        mean, sd = stats[c]
        if sd is None or sd == 0:
            scaled.append(F.lit(0.0).alias(c))
        else:
            scaled.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select(*keep, *scaled)


def covariance_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Population covariance of ``columns``, every pair in one aggregation.

    ``covar_pop`` merges per-task partial moments, so the result is
    numerically stable whatever the scale of the columns.
    """
    d = len(columns)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    row = df.agg(*[F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((d, d))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    return cov


def principal_axes(df: DataFrame, columns: Sequence[str], k: int = 2) -> np.ndarray:
    """The ``k`` principal axes (largest variance first) as columns of a d-by-k matrix.

    Each axis is signed so its largest-magnitude loading is positive.
    """
    values, vectors = np.linalg.eigh(covariance_matrix(df, columns))
    order = np.argsort(values)[::-1][:k]
    axes = vectors[:, order]
    for j in range(axes.shape[1]):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] = -axes[:, j]
    return axes


def project(df: DataFrame, columns: Sequence[str], axes: np.ndarray, names: Sequence[str]) -> list[Column]:
    """Columns holding each row's coordinates on ``axes``."""
    out = []
    for j, name in enumerate(names):
        expr = F.lit(0.0)
        for i, c in enumerate(columns):
            expr = expr + F.col(c) * F.lit(float(axes[i, j]))
        out.append(expr.alias(name))
    return out


# Training rows per partition: iterative fits run one job per iteration, so
# many near-empty partitions cost far more in scheduling than they save.
ROWS_PER_PARTITION = 250_000


def _vectors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="_features").transform(df)


def training_set(df: DataFrame) -> DataFrame:
    """Persist ``df`` with partitions sized to its row count, ready for iterative fitting."""
    rows = df.count()
    wanted = max(1, -(-rows // ROWS_PER_PARTITION))
    if wanted < df.rdd.getNumPartitions():
        df = df.coalesce(wanted)
    data = df.persist()
    data.count()
    return data


def _fit(data: DataFrame, k: int, max_iter: int, seed: int):
    """One k-means fit on persisted vectors."""
    return KMeans(k=k, maxIter=max_iter, seed=seed, tol=0.0, featuresCol="_features", predictionCol="_cluster").fit(data)


def fit_kmeans(
    df: DataFrame, columns: Sequence[str], k: int, max_iter: int = 300, restarts: int = 10, seed: int = 0
):
    """Best of ``restarts`` MLlib k-means fits (lowest training cost).

    Fits run until the centres stop moving (tolerance 0) or ``max_iter``, so a
    converged model's centres are the means of their assigned rows.
    """
    data = training_set(_vectors(df, columns).select("_features"))

    def fit(r: int):
        """One k-means fit with restart number ``r``."""
        return _fit(data, k, max_iter, seed + r)

    try:
        # Restarts are independent distributed jobs; submitting them together
        # lets the scheduler interleave their small per-iteration stages.
        if restarts == 1:
            models = [fit(0)]
        else:
            with ThreadPoolExecutor(max_workers=min(restarts, 8)) as pool:
                models = list(pool.map(fit, range(restarts)))
        return min(models, key=lambda m: m.summary.trainingCost)
    finally:
        data.unpersist()


def assign_clusters(model, df: DataFrame, columns: Sequence[str], id_col: str, out: str = "cluster") -> DataFrame:
    """Each row's cluster, renumbered 0, 1, ... in order of each cluster's smallest id."""
    predicted = model.transform(_vectors(df, columns)).drop("_features")
    firsts = predicted.groupBy("_cluster").agg(F.min(id_col).alias("_first"))
    # One row per cluster: the relabelling table is bounded by k.
    labels = firsts.select("_cluster", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias(out))
    return predicted.join(F.broadcast(labels), "_cluster").drop("_cluster")


def clustering_cost(clustered: DataFrame, columns: Sequence[str], cluster_col: str = "cluster") -> float:
    """Sum of squared distances from each row to the mean of its cluster."""
    # Per cluster: sum over columns of (sum of squares - n * mean^2).
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        aggs += [F.sum(F.col(c)).alias(f"s_{c}"), F.sum(F.col(c) * F.col(c)).alias(f"q_{c}")]
    per_cluster = clustered.groupBy(cluster_col).agg(*aggs)
    cost = F.lit(0.0)
    for c in columns:
        cost = cost + F.col(f"q_{c}") - F.col(f"s_{c}") * F.col(f"s_{c}") / F.col("n")
    return per_cluster.agg(F.sum(cost)).first()[0]


def kmeans_elbow(
    df: DataFrame, columns: Sequence[str], ks: Sequence[int], id_col: str, seed: int = 0
) -> list[tuple[int, float]]:
    """Clustering cost for each candidate ``k``: the sum of squared distances
    from each row to the mean of its cluster.

    For ``k = 1`` the single cluster is every row and the cost is computed
    directly. For larger ``k`` one fit runs to convergence (tolerance 0), where
    the centres are the means of their rows, so the fit's training cost is
    that sum.
    """
    data = training_set(_vectors(df, columns).select(*columns, "_features"))

    def cost(k: int) -> tuple[int, float]:
        """Clustering cost for ``k`` clusters."""
        if k == 1:
            value = clustering_cost(data.withColumn("cluster", F.lit(0)), columns)
        else:
            value = _fit(data, k, 300, seed).summary.trainingCost
        # Twelve significant digits: summation order leaves noise only beyond them.
        return k, float(f"{value:.12g}")

    try:
        # Candidate fits are independent; running a few at once overlaps their
        # many small per-iteration jobs.
        with ThreadPoolExecutor(max_workers=8) as pool:
            return list(pool.map(cost, ks))
    finally:
        data.unpersist()
