"""Model the baseline duration of each kind of action and flag unusually slow actions."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowloom.days import DEFAULT_ZONE
from flowloom.functions.columns import alias_columns
from flowloom.functions.times import local_hour
from flowloom.models.common import ScoringResult, fit_hashed_pipeline, report_metrics
from flowloom.operators.actions import normalize_timed_actions
from flowloom.operators.quantiles import summarize_distribution
from flowloom.scratch import checkpoint_eagerly

DEFAULT_DURATION_MS = 1000.0
SLOW_FACTOR = 3

_FEATURES = ("key_shape", "action_type", "browser_type", "country", "hour")
_PRIOR_STRENGTH = 3.0


def _mean_abs_log_error(expected: Column) -> Column:
    return F.avg(F.abs(F.log(F.col("duration") / expected)))


def learn_duration_baseline(
    raw: DataFrame, first_scored_day: date, output_dir: str, zone: str = DEFAULT_ZONE
) -> ScoringResult:
    """Train on actions before ``first_scored_day`` and score the rest with ``expected_ms`` and ``is_slow``.

    The model is log-linear, so a browser or hour has the same multiplicative effect on every action.
    Keys that differ only in their numbers, such as article pages, share one feature value.
    """
    output_columns = ("session_id", "user_id", "start_time", "action_key", "duration")
    derived_columns = {
        "key_shape": F.regexp_replace("action_key", "[0-9]+", "0"),
        "hour": local_hour("start_time", zone).cast("string"),
        "label": F.log("duration"),
    }
    features = (
        normalize_timed_actions(raw, zone)
        .filter(F.col("duration") > 0)
        .withColumns(derived_columns)
    )
    actions = checkpoint_eagerly(
        features.select(*output_columns, "local_day", *_FEATURES, "label")
    )
    is_training = F.col("local_day") < first_scored_day
    train_df = actions.filter(is_training)
    test_df = actions.filter(~is_training)

    stats = summarize_distribution(train_df, [], "duration", {"median": 0.5}).first()
    baseline = expected = F.lit(stats.median or DEFAULT_DURATION_MS)
    if stats.min_value != stats.max_value:
        estimator = LinearRegression(
            regParam=_PRIOR_STRENGTH / stats.n_rows,
            standardization=False,
            maxIter=20,
            tol=1e-4,
        )
        test_df = fit_hashed_pipeline(
            train_df, _FEATURES, estimator, output_dir
        ).transform(test_df)
        expected = F.greatest(F.round(F.exp("prediction"), 1), F.lit(1.0))
    scored = test_df.select(
        *output_columns,
        *alias_columns(
            expected_ms=expected, is_slow=F.col("duration") > SLOW_FACTOR * expected
        ),
    )
    metrics = scored.agg(
        *alias_columns(
            log_error=_mean_abs_log_error(F.col("expected_ms")),
            constant_log_error=_mean_abs_log_error(baseline),
        )
    )
    return report_metrics(scored, metrics.first().asDict(), output_dir)
