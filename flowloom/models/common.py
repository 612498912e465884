"""Shared helpers for model training and metrics reporting."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from flowloom.sources.files import HadoopFolder

log = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of user or action key cardinality, and handles unseen values.
NUM_HASH_FEATURES = 1 << 15

# Gradients are summed in non-deterministic order; rounding removes the floating-point noise between runs.
SCORE_DECIMALS = 5


@dataclass(frozen=True)
class ScoringResult:
    """A model's predictions and evaluation metrics."""

    rows: DataFrame
    metrics: dict


def report_metrics(
    predictions: DataFrame, metrics: dict, output_dir: str
) -> ScoringResult:
    """Write ``metrics`` to ``metrics.json``, log them, and return them with ``predictions``."""
    (
        HadoopFolder(predictions.sparkSession, output_dir) / "metrics.json"
    ).claim().write_json(metrics)
    log.info("model metrics: %s", metrics)
    return ScoringResult(predictions, metrics)


def fit_hashed_pipeline(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    output_dir: str,
) -> PipelineModel:
    """Fit ``estimator`` on hashed features (nulls are ignored), save the model, and return the reloaded copy."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    path = (HadoopFolder(train_df.sparkSession, output_dir) / "model").claim().path
    Pipeline(stages=[hasher, estimator]).fit(train_df).write().overwrite().save(path)
    return PipelineModel.load(path)
