"""An incrementally updated table of each user's latest flow."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.functions.times import date_in_days
from flowloom.funnel import Funnel
from flowloom.operators.actions import conform_actions, with_local_day
from flowloom.operators.flows import flow_outcomes
from flowloom.operators.segmentation import USER_DAY, assign_steps, heavy_users
from flowloom.schemas import ACTION_SCHEMA, DATE, FLAG, INT, LONG, TEXT, make_schema
from flowloom.scratch import ScratchDirectory
from flowloom.sources.change_log import ChangeLog, make_latest_reducer
from flowloom.sources.day_store import count_by_day
from flowloom.sources.files import DeleteFn
from flowloom.streaming.actions import filter_flow_actions
from flowloom.streaming.base import BatchLog, StreamJob

_LATEST_FLOW_SCHEMA = make_schema(
    flusso_id=TEXT,
    n_actions=LONG,
    max_step=INT,
    last_step=INT,
    last_start=LONG,
    completed=FLAG,
)
_USER_DAY_SCHEMA = make_schema(
    user_id=TEXT, local_day=DATE, latest=_LATEST_FLOW_SCHEMA, flows=LONG, batch_id=LONG
)


class UserProgressJob(StreamJob):
    """Tracks each user's latest flow, its progress through the funnel, and the user's total flow count.

    A late action can split or renumber flows, so each batch recomputes only the affected user-days and upserts
    one row for each. The change log is compacted every ``merge_every`` batches; do not change this value during
    a job's lifetime. Directories made obsolete by compaction are passed to ``remove``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        funnel: Funnel,
        merge_every: int = 16,
        remove: DeleteFn | None = None,
    ) -> None:
        super().__init__(spark, root)
        self._funnel = funnel
        self._history = BatchLog(
            self.folder / "history", ACTION_SCHEMA, sorted_by="user_id"
        )
        latest_reducer = make_latest_reducer("batch_id", *USER_DAY)
        self._user_days = ChangeLog(
            self.folder / "users", _USER_DAY_SCHEMA, latest_reducer, merge_every, remove
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._history.put(filter_flow_actions(batch, self._funnel), batch_id)
        with ScratchDirectory(batch.sparkSession, "progress") as scratch_dir:
            # Reading the written rows back avoids repeating step matching, and a table of known size can be broadcast.
            written_df = self._history.read(self._days_of(batch)).filter(
                F.col("batch_id") == batch_id
            )
            self._rebuild(
                scratch_dir.keep(written_df.select(*USER_DAY).distinct(), "touched"),
                batch_id,
            )

    def _days_of(self, batch: DataFrame) -> list[date]:
        actions_df = with_local_day(conform_actions(batch), self._funnel.zone)
        return list(
            count_by_day(
                actions_df.filter(date_in_days("local_day", self._history.days()))
            )
        )

    def _rebuild(self, affected_keys_df: DataFrame, batch_id: int) -> None:
        history_df = self._history.read_near(affected_keys_df)
        heavy_keys = heavy_users(history_df, self._funnel.zone)
        assignments_df = assign_steps(
            heavy_keys.join(history_df, affected_keys_df, USER_DAY, "left_semi"),
            self._funnel,
            heavy=heavy_keys,
        )
        last_step = F.max(F.struct("action_no", "step_index"))["step_index"]
        latest_flow = F.max_by(F.struct(*_LATEST_FLOW_SCHEMA.names), "flusso_number")
        updates_df = (
            flow_outcomes(
                assignments_df,
                self._funnel,
                last_step=last_step,
                last_start=F.max("start_time"),
            )
            .groupBy(*USER_DAY)
            .agg(
                *alias_columns(
                    latest=latest_flow,
                    flows=F.count("*"),
                    batch_id=F.lit(batch_id).cast("long"),
                )
            )
        )
        self._user_days.put(updates_df, batch_id)

    def result(self) -> DataFrame:
        user_aggs = alias_columns(
            latest=F.max_by("latest", "local_day"), total_flussi=F.sum("flows")
        )
        return (
            self._user_days.read()
            .groupBy("user_id")
            .agg(*user_aggs)
            .select("user_id", "latest.*", "total_flussi")
        )
