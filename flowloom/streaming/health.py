"""Error rate and server time per funnel step in sliding windows, with alerts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.numbers import error_count
from flowloom.functions.times import local_day
from flowloom.funnel import Funnel
from flowloom.operators.actions import with_action_id
from flowloom.operators.matching import explode_steps
from flowloom.schemas import DATE, DOUBLE, FLAG, INSTANT, INT, LONG, TEXT, make_schema
from flowloom.sources.tables import DayPartitionedTable, make_upsert_merge
from flowloom.streaming.actions import filter_flow_actions
from flowloom.streaming.base import Quarantine, StreamJob

_WINDOW_METRICS_SCHEMA = make_schema(
    window_start=LONG,
    step_index=INT,
    actions=LONG,
    with_errors=LONG,
    mean_server_ms=DOUBLE,
    alert=FLAG,
    local_day=DATE,
)
_LATE_ROW_SCHEMA = make_schema(session_id=TEXT, start_time=LONG, arrived_at=INSTANT)


@dataclass(frozen=True)
class HealthRules:
    """Sliding window settings, allowed lateness and alert thresholds.

    An alert requires at least ``least_errors`` failed actions and an error rate of at least 1 / ``errors_one_in``.
    """

    length: str = "60 minutes"
    slide: str = "15 minutes"
    max_delay_hours: int = 6
    least_errors: int = 3
    errors_one_in: int = 5


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, since Spark's streaming deduplication has no map-side step."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


class StepHealthJob(StreamJob):
    """Maintains current metrics per window and step. The stream must be ordered by ``arrived_at``.

    State covers only the last few hours. Spark evicts state by a query's minimum watermark, and this query has two:
    one on start time and one on arrival time, so that a future-dated action cannot close windows early.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        funnel: Funnel,
        rules: HealthRules = HealthRules(),
    ) -> None:
        super().__init__(spark, root)
        self._funnel = funnel
        self._rules = rules
        self._windows = DayPartitionedTable(
            self.folder / "windows", _WINDOW_METRICS_SCHEMA
        )
        self.stale_rows = Quarantine(self.folder / "stale_rows", _LATE_ROW_SCHEMA)

    def transform(self, *streams: DataFrame) -> DataFrame:
        (stream,), rules = streams, self._rules
        watermark_delay = f"{rules.max_delay_hours} hours"
        started_at = F.timestamp_millis("start_time")
        is_late = F.col("arrived_at") >= started_at + timedelta(
            hours=rules.max_delay_hours
        )
        late_df = (
            stream.select(*_LATE_ROW_SCHEMA.names)
            .withWatermark("arrived_at", watermark_delay)
            .filter(is_late)
        )
        on_time_df = with_action_id(
            filter_flow_actions(stream.filter(~is_late), self._funnel)
        ).select(
            "action_id",
            "start_time",
            "steps",
            "server_time",
            (error_count() > 0).alias("failed"),
        )
        deduplicated_df = (
            on_time_df.mapInArrow(_deduplicate_arrow_batches, on_time_df.schema)
            .withColumn("started_at", started_at)
            .withWatermark("started_at", watermark_delay)
            .dropDuplicates(["action_id", "started_at"])
        )
        window_metrics_df = (
            explode_steps(deduplicated_df, self._funnel)
            .groupBy(F.window("started_at", rules.length, rules.slide), "step_index")
            .agg(
                *alias_columns(
                    actions=F.count("*"),
                    with_errors=F.count_if("failed"),
                    mean_server_ms=F.avg("server_time"),
                )
            )
            .withColumn("window_start", F.unix_millis("window.start"))
        )
        return window_metrics_df.drop("window").unionByName(
            late_df, allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        failed_count = F.col("with_errors")
        rules = self._rules
        should_alert = (failed_count >= rules.least_errors) & (
            failed_count * rules.errors_one_in >= F.col("actions")
        )
        updates_df = batch.filter(F.isnotnull("window_start")).withColumns(
            {
                "alert": should_alert,
                "local_day": local_day("window_start", self._funnel.zone),
            }
        )
        self._windows.upsert(
            updates_df, make_upsert_merge("window_start", "step_index")
        )
        self.stale_rows.put(batch.filter(F.isnull("window_start")), batch_id)

    def result(self) -> DataFrame:
        return self._windows.read().drop("local_day")
