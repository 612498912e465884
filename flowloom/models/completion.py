"""Prediction of whether a flow will be completed, based on its first action."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.numbers import error_count, sum_or_zero
from flowloom.functions.times import local_hour
from flowloom.funnel import Funnel
from flowloom.models.common import (
    SCORE_DECIMALS,
    ScoringResult,
    fit_hashed_pipeline,
    report_metrics,
)
from flowloom.operators.flows import flow_outcomes
from flowloom.operators.quantiles import ranked_values
from flowloom.scratch import checkpoint_eagerly

# L2 regularisation strength: roughly how much evidence is needed before a user's own history outweighs the average.
_PRIOR_STRENGTH = 3.0


def build_entry_features(assignments: DataFrame, funnel: Funnel) -> DataFrame:
    """Return each flow's outcome and an ``opening`` struct of the features available when its first action ended."""
    features = alias_columns(
        user=F.col("user_id"),
        key=F.col("action_key"),
        browser=F.col("browser_type"),
        country=F.col("country"),
        hour=local_hour("start_time", funnel.zone).cast("string"),
        failed=error_count() > 0,
        log_seconds=F.log(F.when(F.col("duration") > 0, F.col("duration") / 1000)),
    )
    flows = flow_outcomes(
        assignments, funnel, opening=F.min_by(F.struct(*features), "action_no")
    )
    return flows.select("flusso_id", "local_day", "completed", "opening")


def area_under_roc(
    predictions: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Compute the exact ROC AUC from rank sums, counting ties as half. Return ``None`` unless both classes are present."""
    score_ranks = ranked_values(
        predictions, [], score_col, positives=F.count_if(label_col)
    )
    rank_sums = (F.col("n_below") + (F.col("n") + 1) / 2) * F.col("positives")
    rank_sum, n_positives, n_rows = score_ranks.agg(
        sum_or_zero(rank_sums), sum_or_zero("positives"), sum_or_zero("n")
    ).first()
    n_pairs = n_positives * (n_rows - n_positives)
    return (
        (rank_sum - n_positives * (n_positives + 1) / 2) / n_pairs if n_pairs else None
    )


def predict_completion(
    assignments: DataFrame, funnel: Funnel, first_scored_day: date, output_dir: str
) -> ScoringResult:
    """Train a logistic regression on flows before ``first_scored_day`` and predict a ``probability`` for the rest."""
    entry_features = build_entry_features(assignments, funnel)
    feature_cols = entry_features.schema["opening"].dataType.names
    flows = checkpoint_eagerly(entry_features.select("*", "opening.*").drop("opening"))
    is_train = F.col("local_day") < first_scored_day
    train_df = flows.filter(is_train).withColumn(
        "label", F.col("completed").cast("double")
    )
    test_df = flows.filter(~is_train)

    n_train, n_completed = train_df.agg(F.count("*"), F.count_if("completed")).first()
    if n_completed in (0, n_train):
        probability = F.lit((n_completed + 1) / (n_train + 2))
    else:
        estimator = LogisticRegression(
            regParam=_PRIOR_STRENGTH / n_train,
            standardization=False,
            maxIter=25,
            tol=1e-5,
        )
        test_df = fit_hashed_pipeline(
            train_df, feature_cols, estimator, output_dir
        ).transform(test_df)
        probability = F.round(vector_to_array("probability")[1], SCORE_DECIMALS)
    predictions = checkpoint_eagerly(
        test_df.select("flusso_id", "completed", probability.alias("probability"))
    )
    metrics = {
        "training_flows": n_train,
        "area_under_roc": area_under_roc(predictions, "probability", "completed"),
    }
    return report_metrics(predictions, metrics, output_dir)
