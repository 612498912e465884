"""Hourly flow volume and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.times import local_day, local_hour
from flowloom.operators.intervals import covered_length, sweep_intervals


def explode_hours(days: DataFrame) -> DataFrame:
    """Explode each row of ``days`` into 24 rows, with ``local_hour`` from 0 to 23."""
    return days.withColumn("local_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))


def count_flows_by_hour(flows: DataFrame, zone: str) -> DataFrame:
    """Count flows by the local day and hour of ``block_start``, zero-filling empty hours on days that have flows."""
    metrics = alias_columns(
        n_flussi=F.count("*"),
        completed=F.count_if("completed"),
        first_block_start=F.min("block_start"),
        last_block_start=F.max("block_start"),
    )
    days = (
        flows.groupBy(
            *alias_columns(
                local_day=local_day("block_start", zone),
                local_hour=local_hour("block_start", zone),
            )
        )
        .agg(F.struct(*metrics).alias("figures"))
        .groupBy("local_day")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("local_hour", "figures"))).alias(
                "hours"
            )
        )
    )
    hours = explode_hours(days).withColumn(
        "figures", F.col("hours")[F.col("local_hour")]
    )
    return hours.select("local_day", "local_hour", "figures.*").fillna(
        0, ["n_flussi", "completed"]
    )


def compute_peak_concurrent_flows(flows: DataFrame) -> DataFrame:
    """Compute each day's peak concurrency, when it was first reached, and the total time with any flow open."""
    positive_duration_flows = flows.filter(F.col("block_end") > F.col("block_start"))
    peak = F.max(F.struct("open", (-F.col("at")).alias("earliness")))
    return (
        sweep_intervals(
            positive_duration_flows, ["local_day"], "block_start", "block_end"
        )
        .groupBy("local_day")
        .agg(
            *alias_columns(
                n_flussi=F.sum("started"),
                peak_open=peak["open"],
                peak_at=-peak["earliness"],
                busy_ms=covered_length(),
            )
        )
    )
