"""Check whether each announced session's actions arrived on time, using the session and action streams.

A stream-stream join would pair every announcement of a session with every one of its actions, and keep a hot
session in a single task's state. Instead, each action is converted to the time intervals in which it counts as seen,
and a running total per session gives the count for all of its announcements in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.days import DEFAULT_ZONE, HOUR_MS
from flowloom.functions.columns import alias_columns
from flowloom.functions.times import local_day
from flowloom.operators.actions import with_action_id
from flowloom.operators.ordered import with_lag, with_running_total
from flowloom.operators.sessions import find_heavy_sessions
from flowloom.operators.skew import HeavyKeys
from flowloom.schemas import BYTES, FLAG, INSTANT, LONG, TEXT, make_schema
from flowloom.sources.change_log import ChangeLog, make_latest_reducer
from flowloom.sources.files import DeleteFn
from flowloom.streaming.base import BatchLog, StreamJob

# Common schema for both streams. Announcements have a null action id, and times are epoch microseconds.
_ARRIVAL_SCHEMA = make_schema(
    session_id=TEXT, at=LONG, action_id=BYTES, declared_actions=LONG
)
_COMPLETENESS_SCHEMA = make_schema(
    session_id=TEXT,
    announced_at=INSTANT,
    declared_actions=LONG,
    seen_actions=LONG,
    is_complete=FLAG,
    batch_id=LONG,
)


def _micros_to_millis(micros: Column) -> Column:
    return F.unix_millis(F.timestamp_micros(micros))


def check_session_completeness(
    arrivals_df: DataFrame, tolerance_us: int, heavy_keys: HeavyKeys
) -> DataFrame:
    """For each announcement, count the session's distinct actions that arrived within ``tolerance_us`` of it."""
    action_keys = ["session_id", "action_id"]
    # Duplicates less than one tolerance apart have overlapping intervals, so bucketing leaves few rows per action.
    intervals_df = (
        arrivals_df.filter(F.isnotnull("action_id"))
        .groupBy(*action_keys, F.floor(F.col("at") / tolerance_us))
        .agg(
            *alias_columns(
                since=F.min("at") - tolerance_us, until=F.max("at") + tolerance_us + 1
            )
        )
    )
    lagged_df = with_lag(intervals_df, action_keys, ["since"], "covered_until", "until")
    count_deltas = F.array(
        F.struct(
            *alias_columns(at=F.greatest("since", "covered_until"), change=F.lit(1))
        ),
        F.struct(*alias_columns(at=F.col("until"), change=F.lit(-1))),
    )
    timeline_df = (
        lagged_df.select("session_id", F.inline(count_deltas))
        .unionByName(
            arrivals_df.filter(F.isnull("action_id")), allowMissingColumns=True
        )
        .groupBy("session_id", "at")
        .agg(
            *alias_columns(
                change=F.sum(F.coalesce("change", F.lit(0))),
                announces=F.bool_or(F.isnull("change")),
                declared_actions=F.max("declared_actions"),
            )
        )
    )
    sliced_timeline = heavy_keys.sliced(timeline_df, _micros_to_millis(F.col("at")))
    counts_df = with_running_total(
        sliced_timeline, ["session_id"], ["at"], "seen_actions", F.col("change")
    )
    return counts_df.filter("announces").select(
        "session_id",
        F.timestamp_micros("at").alias("announced_at"),
        "declared_actions",
        "seen_actions",
        (F.col("seen_actions") >= F.col("declared_actions")).alias("is_complete"),
    )


class SessionCompletenessJob(StreamJob):
    """Maintains one completeness result per announcement. Start it with the session stream, then the action stream.

    Arrivals are partitioned by day and sorted by session. A batch updates only its own sessions' results within the
    tolerance of its rows, whichever stream those came from, so either stream may run ahead of the other.
    Result folders obsoleted by compaction are passed to ``remove``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tolerance_hours: int = 6,
        zone: str = DEFAULT_ZONE,
        remove: DeleteFn | None = None,
    ) -> None:
        super().__init__(spark, root)
        self._tolerance_us = tolerance_hours * HOUR_MS * 1000
        self._zone = zone
        self._arrivals = BatchLog(
            self.folder / "arrivals", _ARRIVAL_SCHEMA, sorted_by="session_id"
        )
        latest_reducer = make_latest_reducer("batch_id", "session_id", "announced_at")
        self._verdicts = ChangeLog(
            self.folder / "verdicts",
            _COMPLETENESS_SCHEMA,
            latest_reducer,
            remove=remove,
        )

    def _day(self, micros: Column) -> Column:
        return local_day(_micros_to_millis(micros), self._zone)

    def transform(self, *streams: DataFrame) -> DataFrame:
        sessions_df, actions_df = streams
        arrival_us = F.unix_micros("arrived_at").alias("at")
        announcements_df = sessions_df.select(
            "session_id",
            arrival_us,
            F.col("user_action_count").alias("declared_actions"),
        )
        action_arrivals_df = with_action_id(actions_df).select(
            "session_id", arrival_us, "action_id"
        )
        arrivals_df = announcements_df.unionByName(
            action_arrivals_df, allowMissingColumns=True
        ).filter(F.isnotnull("session_id"))
        return arrivals_df.withColumn("local_day", self._day(F.col("at")))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._arrivals.put(batch_df, batch_id)
        tolerance_us = self._tolerance_us
        start_us = F.col("affected_since")
        end_us = F.col("affected_until")
        affected_df = batch_df.groupBy("session_id").agg(
            *alias_columns(
                affected_since=F.min("at") - tolerance_us,
                affected_until=F.max("at") + tolerance_us,
            )
        )
        lookup_days = F.explode(
            F.sequence(
                self._day(start_us - tolerance_us), self._day(end_us + tolerance_us)
            )
        )
        arrivals_df = self._arrivals.read_near(
            affected_df.withColumn("local_day", lookup_days)
        )
        heavy_keys = find_heavy_sessions(arrivals_df)
        results_df = check_session_completeness(
            heavy_keys.join(arrivals_df, affected_df, ["session_id"], "left_semi"),
            tolerance_us,
            heavy_keys,
        )
        joined_df = heavy_keys.salted_join(
            results_df, affected_df, ["session_id"], "inner", spread=["announced_at"]
        )
        updates_df = joined_df.filter(
            F.unix_micros("announced_at").between(start_us, end_us)
        )
        self._verdicts.put(
            updates_df.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )

    def result(self) -> DataFrame:
        return self._verdicts.read().drop("batch_id")
