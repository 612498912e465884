"""Forecast hourly attempts from historical weekly and daily seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowloom.analytics.load import explode_hours, count_flows_by_hour
from flowloom.functions.columns import alias_columns
from flowloom.functions.numbers import null_to_zero
from flowloom.models.common import SCORE_DECIMALS, ScoringResult, report_metrics
from flowloom.operators.manifests import day_spine
from flowloom.scratch import checkpoint_eagerly
from flowloom.sources.files import HadoopFolder
from flowloom.sources.tables import write_table


def _seasonal_forecast(historical_count: Column) -> Column:
    """Forecast each (day, hour) row as the weekday's mean level times the hour's workday or weekend share.

    Pooling days for the hourly profile smooths out the noise of individual hours. A weekday or day type with no
    history falls back to the average over all days.
    """
    weekday = F.weekday("local_day")
    is_weekend = weekday >= 5

    def mean_by(*keys: Column | str) -> Column:
        return F.avg(historical_count).over(Window.partitionBy(*keys))

    weekday_factor = F.coalesce(
        F.try_divide(mean_by(weekday), mean_by(is_weekend)), F.lit(1)
    )
    return null_to_zero(
        F.coalesce(
            mean_by(is_weekend, "local_hour") * weekday_factor, mean_by("local_hour")
        )
    )


def forecast_hourly_flows(
    flows: DataFrame, first_day: date, output_dir: str, zone: str, days: int = 7
) -> ScoringResult:
    """Return forecast and actual hourly flow counts for ``days`` days, trained on flows before ``first_day``.

    A historical day with no flows is treated as an outage and excluded from training.
    """
    counts = checkpoint_eagerly(
        count_flows_by_hour(flows, zone).select("local_day", "local_hour", "n_flussi")
    )
    last_day = first_day + timedelta(days=days - 1)
    is_training = F.col("local_day") < first_day
    # From here on there are only 24 rows per day, regardless of flow volume.
    hourly_counts = (
        counts.unionByName(
            explode_hours(day_spine(flows.sparkSession, first_day, last_day)),
            allowMissingColumns=True,
        )
        .groupBy("local_day", "local_hour")
        .agg(null_to_zero(F.sum("n_flussi")).alias("actual_flussi"))
    )
    expected = F.round(
        _seasonal_forecast(F.when(is_training, F.col("actual_flussi"))), SCORE_DECIMALS
    )
    forecast = hourly_counts.withColumn("forecast_flussi", expected).filter(
        F.col("local_day").between(first_day, last_day)
    )
    saved_forecast = write_table(
        forecast, HadoopFolder(flows.sparkSession, output_dir) / "forecast"
    )

    training_hours = 24 * F.date_diff(F.lit(first_day), F.min("local_day"))
    baseline = (
        counts.filter(is_training)
        .agg(null_to_zero(F.sum("n_flussi") / training_hours))
        .scalar()
    )
    metrics = saved_forecast.withColumn("constant", baseline).agg(
        *alias_columns(
            mean_absolute_error=F.avg(
                F.abs(F.col("actual_flussi") - F.col("forecast_flussi"))
            ),
            constant_mean_absolute_error=F.avg(
                F.abs(F.col("actual_flussi") - F.col("constant"))
            ),
        )
    )
    return report_metrics(saved_forecast, metrics.first().asDict(), output_dir)
