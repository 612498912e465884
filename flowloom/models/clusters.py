"""Clustering of flows by behaviour, such as quick exits, smooth completions and error-prone attempts.

Uses deterministic k-means: the initial centroids come from a sample selected by flow id hash, and floating-point sums
are rounded before they are compared. The result therefore depends only on the data, not on its partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.models.common import SCORE_DECIMALS
from flowloom.scratch import checkpoint_eagerly
from flowloom.sources.files import HadoopFolder
from flowloom.sources.tables import write_table

_SKEWED_FEATURES = ("n_actions", "duration_s", "active_s", "total_errors")
FEATURES = tuple(f"z_{name}" for name in ("max_step", *_SKEWED_FEATURES))

INIT_SAMPLE_SIZE = 2048

_MAX_ITERATIONS = 20
_CONVERGENCE_TOLERANCE = 0.01


def standardise_features(flows: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns: z-scores of ``max_step`` and the log-transformed action count, durations and errors."""
    log_features = {
        f"z_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in _SKEWED_FEATURES
    }
    flow_features = checkpoint_eagerly(
        flows.select(
            "flusso_id",
            "max_step",
            "n_actions",
            "completed",
            *alias_columns(**log_features),
        )
    )
    flow_features = flow_features.withColumn(
        "z_max_step", F.col("max_step").cast("double")
    )

    moments = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in FEATURES
    ]
    return flow_features.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(
                FEATURES, flow_features.agg(*moments).first(), strict=True
            )
        }
    )


def _init_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Greedily pick the centroids that minimise k-means cost over the ``INIT_SAMPLE_SIZE`` flows with the lowest hashes."""
    sample_rows = (
        points.orderBy(F.xxhash64("flusso_id"), "flusso_id")
        .limit(INIT_SAMPLE_SIZE)
        .select(*FEATURES)
        .collect()
    )
    sample = np.round(np.array(sample_rows or [[0.0] * len(FEATURES)]), SCORE_DECIMALS)
    distances = sum((values[:, None] - values) ** 2 for values in sample.T)
    centroid_idx = []
    costs = np.full(len(sample), np.inf)
    while len(centroid_idx) < num_clusters and costs.any():
        centroid_idx.append(np.minimum(distances, costs).sum(axis=1).argmin())
        costs = np.minimum(distances[centroid_idx[-1]], costs)
    return sample[centroid_idx]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {coord}D, 2)" for name, coord in zip(FEATURES, centroid)
        )
        for centroid in centroids
    )
    distances = F.array(
        *[F.rint(F.expr(expr) * 10**SCORE_DECIMALS) for expr in distance_exprs]
    )
    return (
        (F.array_position(distances, F.array_min(distances)) - 1)
        .cast("int")
        .alias("cluster_no")
    )


def cluster_flows(
    flows: DataFrame, output_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Run k-means over all flows and return each flow's ``cluster_no`` and ``distance`` to its centroid.

    Each cluster's centroid, size and completion rate are written to ``output_dir``.
    """
    points = standardise_features(flows)
    centroids = _init_centroids(points, num_clusters)
    means = [F.avg(name).alias(name) for name in FEATURES]
    for _ in range(_MAX_ITERATIONS):
        prev_centroids = centroids.copy()
        for cluster_no, *mean in (
            points.groupBy(_nearest_centroid(centroids)).agg(*means).collect()
        ):
            centroids[cluster_no] = np.round(mean, SCORE_DECIMALS)
        if np.abs(centroids - prev_centroids).max() < _CONVERGENCE_TOLERANCE:
            break
    clustered_points = points.select("*", _nearest_centroid(centroids))
    summary = clustered_points.groupBy("cluster_no").agg(
        *alias_columns(
            centre=F.struct(*means),
            n_flussi=F.count("*"),
            completion_rate=F.avg(F.col("completed").cast("int")),
        )
    )
    broadcast_summary = F.broadcast(
        write_table(summary, HadoopFolder(flows.sparkSession, output_dir) / "clusters")
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col("centre")[name]) ** 2 for name in FEATURES)
    )
    return clustered_points.join(broadcast_summary, "cluster_no").select(
        "flusso_id", "max_step", "n_actions", "cluster_no", distance.alias("distance")
    )
