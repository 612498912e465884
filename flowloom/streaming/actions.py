"""Streaming jobs that ingest actions into day partitions and build the flows of settled days."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.days import (
    DEFAULT_ZONE,
    HOUR_MS,
    SETTLEMENT_LAG_HOURS,
    get_latest_settled_day,
)
from flowloom.functions.times import local_day
from flowloom.funnel import Funnel
from flowloom.operators.actions import (
    clean_actions,
    conform_actions,
    with_local_day,
    deduplicate_by_time_range,
    is_tagged,
    with_action_id,
)
from flowloom.operators.flows import build_flows, flows_schema
from flowloom.operators.matching import filter_funnel_actions
from flowloom.operators.quality import is_late, unusable_actions
from flowloom.operators.reconstruction import Matcher, match_flows
from flowloom.schemas import ACTION_SCHEMA, RAW_ACTIONS_SCHEMA, TEXT, make_schema
from flowloom.sources.files import DeleteFn
from flowloom.sources.tables import DayPartitionedTable, create_local_df
from flowloom.streaming.base import BatchLog, Quarantine, StreamJob

log = logging.getLogger(__name__)


def filter_flow_actions(df: DataFrame, funnel: Funnel) -> DataFrame:
    """Filter to the tagged funnel actions used to build flows, adding only ``local_day``."""
    return with_local_day(
        filter_funnel_actions(df.filter(is_tagged()), funnel), funnel.zone
    )


class ActionIngestJob(StreamJob):
    """Stores each tagged, timestamped action exactly once by local day, however late it or its duplicates arrive.

    A watermark cannot guarantee this, so each batch is deduplicated against the stored action ids, reading only the
    time ranges that the batch touches. Rows that start after all of those stored actions are new and skip the anti-join.
    """

    def __init__(
        self, spark: SparkSession, root: str, zone: str = DEFAULT_ZONE
    ) -> None:
        super().__init__(spark, root)
        self._zone = zone
        output_schema = self._normalised(
            create_local_df(spark, [], ACTION_SCHEMA)
        ).schema
        self.actions = BatchLog(
            self.folder / "actions", output_schema, sorted_by="start_time"
        )
        self.quarantine = Quarantine(
            self.folder / "quarantine", make_schema(RAW_ACTIONS_SCHEMA, reason=TEXT)
        )

    def _normalised(self, df: DataFrame) -> DataFrame:
        return clean_actions(
            with_action_id(deduplicate_by_time_range(df)), self._zone
        ).filter(F.isnotnull("start_time"))

    def _unknown(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        (max_start_time,) = existing_df.agg(F.max("start_time")).first()
        if max_start_time is None:
            return self._normalised(df)
        is_later = F.col("start_time") > max_start_time
        deduplicated_df = self._normalised(df.filter(~is_later)).join(
            existing_df, "action_id", "left_anti"
        )
        return self._normalised(df.filter(is_later)).unionByName(
            deduplicated_df.hint("rebalance", "local_day")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = self.actions.read_near(
            with_local_day(batch_df, self._zone),
            stretch=F.floor(F.col("start_time") / HOUR_MS),
        )
        existing_df = candidates_df.filter(F.col("batch_id") < batch_id)
        self.actions.put(
            self._unknown(conform_actions(batch_df), existing_df),
            batch_id,
            clustered=True,
        )
        self.quarantine.put(unusable_actions(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.actions.read().drop("batch_id")


class SettledFlowsJob(StreamJob):
    """Emits each local day's flows once, when the latest arrival time passes that day's settlement time.

    Rows are buffered in day partitions rather than in the state store, so each day is built by the same operators as
    in batch mode, including skew handling for heavy users. Rows arriving after their day settles are counted and dropped.
    If ``remove`` is given, it is called on a day's buffer partition in the batch after the one that emitted the day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        funnel: Funnel,
        lag_hours: float = SETTLEMENT_LAG_HOURS,
        *,
        matcher: Matcher | None = None,
        remove: DeleteFn | None = None,
    ) -> None:
        super().__init__(spark, root)
        self._funnel = funnel
        self._lag_hours = lag_hours
        self._matcher = matcher
        self._remove = remove
        self._waiting = BatchLog(self.folder / "waiting", ACTION_SCHEMA)
        self._flows = DayPartitionedTable(self.folder / "flows", flows_schema(funnel))

    def _progress(self, batch_id: int) -> tuple[date, int]:
        """Return the last settled day and the cumulative late row count as of the end of a batch."""
        progress = (
            self.folder / "progress" / str(batch_id) / "progress.json"
        ).read_json()
        return date.fromisoformat(
            progress.get("settled", date.min.isoformat())
        ), progress.get("ignored_rows", 0)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        zone = self._funnel.zone
        prev_settled_day, prev_late_count = self._progress(batch_id - 1)
        for day in self._waiting.days():
            if self._remove and day <= prev_settled_day:
                self._remove(self._waiting.day_folder(day).path)
        was_emitted = local_day("start_time", zone) <= F.lit(
            prev_settled_day.isoformat()
        ).cast("date")
        is_too_late = is_late(self._lag_hours, zone) | was_emitted
        max_arrival_s, late_count = batch_df.agg(
            F.max(F.unix_seconds("arrived_at")), F.count_if(is_too_late)
        ).first()
        self._waiting.put(
            filter_flow_actions(batch_df.filter(~is_too_late), self._funnel), batch_id
        )

        settled_day = prev_settled_day
        if max_arrival_s is not None:
            settled_day = max(
                settled_day,
                get_latest_settled_day(
                    datetime.fromtimestamp(max_arrival_s, UTC), self._lag_hours, zone
                ),
            )
        if days_to_emit := [
            day for day in self._waiting.days() if prev_settled_day < day <= settled_day
        ]:
            assignments_df = match_flows(
                self._waiting.read(days_to_emit), self._funnel, self._matcher
            )
            self._flows.replace_partitions(build_flows(assignments_df, self._funnel))
        progress = {
            "settled": settled_day,
            "ignored_rows": prev_late_count + late_count,
        }
        (self.folder / "progress" / str(batch_id) / "progress.json").write_json(
            progress
        )
        log.info(
            "batch %d emitted %d days and ignored %d late rows",
            batch_id,
            len(days_to_emit),
            late_count,
        )

    def ignored_rows(self) -> int:
        """Return the number of late rows dropped so far."""
        last_batch_id = max(
            map(int, (self.folder / "progress").subfolders()), default=0
        )
        return self._progress(last_batch_id)[1]

    def result(self) -> DataFrame:
        return self._flows.read()
