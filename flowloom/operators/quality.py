"""Data quality checks on raw actions, run before flows are built."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowloom.days import DEFAULT_ZONE, SETTLEMENT_LAG_HOURS
from flowloom.functions.columns import alias_columns
from flowloom.functions.text import has_text
from flowloom.functions.times import local_day, settlement_time
from flowloom.operators.actions import conform_actions, is_tagged
from flowloom.schemas import SOURCE_COLUMNS


def is_late(
    lag_hours: float = SETTLEMENT_LAG_HOURS, zone: str = DEFAULT_ZONE
) -> Column:
    """Return true for rows that arrived at or after their day's settlement time, or null if the start time is null."""
    return F.col("arrived_at") >= settlement_time(
        local_day("start_time", zone), lag_hours, zone
    )


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Deduplicate actions, returning each with its number of ``copies`` and its earliest ``arrived_at``."""
    grouped = conform_actions(raw).groupBy(*SOURCE_COLUMNS)
    return grouped.agg(
        *alias_columns(copies=F.count("*"), arrived_at=F.min("arrived_at"))
    )


def unusable_actions(raw: DataFrame) -> DataFrame:
    """Return rows that cannot belong to any flow, with the first applicable ``reason``: ``untagged`` or ``no_start_time``."""
    reason = F.when(~is_tagged(), "untagged").when(
        F.isnull("start_time"), "no_start_time"
    )
    return (
        conform_actions(raw).withColumn("reason", reason).filter(F.isnotnull("reason"))
    )


def quality_report(
    raw: DataFrame, lag_hours: float = SETTLEMENT_LAG_HOURS, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count the delivered rows, the distinct actions, and the distinct actions with each defect, per local day."""
    defect_conditions = {
        "untagged": ~is_tagged(),
        "no_session": F.isnull("session_id"),
        "no_name": ~has_text("action_name"),
        "no_end": F.isnull("end_time"),
        "ends_before_start": F.col("end_time") < F.col("start_time"),
        "bad_duration": F.isnull("duration") | (F.col("duration") < 0),
        "late": is_late(lag_hours, zone),
    }
    return (
        first_arrivals(raw)
        .groupBy(local_day("start_time", zone).alias("local_day"))
        .agg(
            *alias_columns(delivered_rows=F.sum("copies"), actions=F.count("*")),
            *[
                F.count_if(condition).alias(name)
                for name, condition in defect_conditions.items()
            ],
        )
    )
