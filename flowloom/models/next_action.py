"""Predict a session's next action key with a Markov model that backs off to shorter histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowloom.analytics.navigation import build_session_sequences
from flowloom.days import DEFAULT_ZONE
from flowloom.functions.columns import alias_columns
from flowloom.models.common import ScoringResult, report_metrics
from flowloom.operators.ordered import with_lead, with_lag, with_row_number
from flowloom.operators.skew import HeavyKeys
from flowloom.scratch import checkpoint_eagerly
from flowloom.sources.files import HadoopFolder
from flowloom.sources.tables import write_table

# Histories with fewer observations than this back off to a shorter history.
MIN_SUPPORT = 5

_SEQUENCE_KEYS = ("local_day", "session_id")
_HISTORY_KEYS = (("previous_key", "action_key"), ("action_key",))
_NO_HISTORY = "[]"


def _history(keys: tuple[str, ...]) -> Column:
    return F.to_json(F.array(*keys))


def _build_transitions(raw: DataFrame, zone: str) -> DataFrame:
    actions = build_session_sequences(raw, _SEQUENCE_KEYS, zone)
    order_by = ["position"]
    actions = with_row_number(actions, _SEQUENCE_KEYS, order_by, "place")
    actions = with_lag(actions, _SEQUENCE_KEYS, order_by, "previous_key", "action_key")
    transitions = with_lead(
        actions, _SEQUENCE_KEYS, order_by, "next_key", "action_key"
    ).filter(F.isnotnull("next_key"))
    return transitions.select(
        *_SEQUENCE_KEYS,
        F.col("place").cast("int"),
        "previous_key",
        "action_key",
        "next_key",
    )


def fit_transition_model(transitions: DataFrame) -> DataFrame:
    """Return the most frequent next key (``likeliest``) per ``history`` of 0-2 keys; ties go to the smallest key."""
    history = F.explode(F.array(*map(_history, _HISTORY_KEYS), F.lit(_NO_HISTORY)))
    return (
        transitions.select(history.alias("history"), "next_key")
        .groupBy("history", "next_key")
        .count()
        .groupBy("history")
        .agg(
            *alias_columns(
                likeliest=F.min_by("next_key", F.struct(-F.col("count"), "next_key")),
                support=F.sum("count"),
            )
        )
        .filter((F.col("support") >= MIN_SUPPORT) | (F.col("history") == _NO_HISTORY))
    )


def apply_transition_model(transitions: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_key`` from the longest matching history and ``commonest_key`` from the empty history."""
    most_frequent_key = (
        model.filter(F.col("history") == _NO_HISTORY).select("likeliest").scalar()
    )
    scored = transitions.withColumns(
        {"commonest_key": most_frequent_key, "predicted_key": most_frequent_key}
    )
    for keys in reversed(_HISTORY_KEYS):
        heavy_histories = HeavyKeys.find(
            transitions.withColumn("history", _history(keys)), "history"
        )
        with_history = scored.withColumn("history", _history(keys))
        joined = heavy_histories.salted_join(
            with_history, model, ["history"], "left", spread=[*_SEQUENCE_KEYS, "place"]
        )
        scored = joined.withColumn(
            "predicted_key", F.coalesce("likeliest", "predicted_key")
        ).drop(*model.columns)
    return scored


def predict_next_action(
    raw: DataFrame, first_scored_day: date, output_dir: str, zone: str = DEFAULT_ZONE
) -> ScoringResult:
    """Train on days before ``first_scored_day`` and add ``predicted_key`` to each remaining action with a successor."""
    transitions = checkpoint_eagerly(_build_transitions(raw, zone))
    is_training = F.col("local_day") < first_scored_day
    model = write_table(
        fit_transition_model(transitions.filter(is_training)),
        HadoopFolder(raw.sparkSession, output_dir) / "model",
    )
    scored = apply_transition_model(transitions.filter(~is_training), model)

    def accuracy(prediction_col: str) -> Column:
        return F.avg(F.col(prediction_col).eqNullSafe(F.col("next_key")).cast("int"))

    metrics = scored.agg(
        *alias_columns(
            accuracy=accuracy("predicted_key"),
            constant_accuracy=accuracy("commonest_key"),
        )
    )
    predictions = scored.select(
        *_SEQUENCE_KEYS, "place", "action_key", "next_key", "predicted_key"
    )
    return report_metrics(predictions, metrics.first().asDict(), output_dir)
