"""Streaming jobs over collector lines: event deduplication and incremental dashboard totals.

A duplicate can arrive arbitrarily late, so ``EventDedupJob`` and ``TargetTotalsJob`` keep a few values per event
indefinitely in the RocksDB state store. ``WindowedEventDedupJob`` is the bounded-state alternative.
"""

from __future__ import annotations

import itertools
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.analytics.collected import TARGETS
from flowloom.functions.columns import alias_columns
from flowloom.functions.numbers import sum_or_zero
from flowloom.functions.times import local_day
from flowloom.operators.skew import HeavyKeys
from flowloom.schemas import (
    COLLECTOR_LINES,
    DATE,
    DOUBLE,
    FLAG,
    INT,
    LONG,
    TEXT,
    make_schema,
)
from flowloom.scratch import ScratchDirectory
from flowloom.sources.collector_lines import VALID, parse_lines, parse_valid_lines
from flowloom.streaming.base import BatchLog, Quarantine, StreamJob

_EMITTED_LINE_SCHEMA = make_schema(
    COLLECTOR_LINES, event_id=TEXT, version=INT, max_step=INT
)
_EVENT_METRICS_SCHEMA = make_schema(
    completed=FLAG, total_errors=LONG, **dict.fromkeys(TARGETS, DOUBLE)
)
_EVENT_VERSION_KEYS = ["event_id", "version"]


def drop_recent_duplicates(lines: DataFrame, horizon: str) -> DataFrame:
    """Return a stream's valid lines, dropping duplicates that arrive within ``horizon``, such as ``"7 days"``.

    This is a cheaper alternative to ``EventDedupJob``: its state is bounded, but later duplicates are not dropped.
    """
    valid_df = parse_valid_lines(lines).withWatermark("received_at", horizon)
    return valid_df.dropDuplicatesWithinWatermark(["event_id", "version"])


class EventDedupJob(StreamJob):
    """Emits the first valid line per event id and version, and drops all duplicates however late they arrive."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._passed = BatchLog(self.folder / "events", _EMITTED_LINE_SCHEMA)
        self.quarantine = Quarantine(
            self.folder / "quarantine", make_schema(COLLECTOR_LINES, verdict=TEXT)
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Union the batch's parsed lines with each event's first receipt id. Only first receipts are kept in state."""
        (lines,) = streams
        # current_timestamp() is the batch timestamp, so a line from a later batch never sorts before an emitted one.
        arrival_order = F.struct("batch_at", "received_at", "receipt_id")
        first_receipts_df = (
            parse_valid_lines(lines, fields=())
            .withColumn("batch_at", F.current_timestamp())
            .groupBy("event_id", "version")
            .agg(F.min(arrival_order)["receipt_id"].alias("first_receipt_id"))
        )
        parsed_df = parse_lines(lines, ["maxStep"]).withColumn(
            "max_step", F.col("event.maxStep")
        )
        return parsed_df.unionByName(
            first_receipts_df.select("first_receipt_id"), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        first_receipts_df = batch.select(F.col("first_receipt_id").alias("receipt_id"))
        self._passed.put(
            batch.filter(F.col("verdict") == VALID).join(
                first_receipts_df, "receipt_id", "left_semi"
            ),
            batch_id,
        )
        self.quarantine.put(batch.filter(F.col("verdict") != VALID), batch_id)

    def result(self) -> DataFrame:
        return self._passed.read().drop("batch_id")


class WindowedEventDedupJob(StreamJob):
    """Drops a valid line if one with the same event id and version was emitted less than ``horizon`` before it.

    Lines must arrive in receipt order. The emitted lines, partitioned by receipt day, are the job's only state,
    and each batch reads only those within the horizon of its own lines.
    """

    def __init__(
        self, spark: SparkSession, root: str, horizon: timedelta = timedelta(hours=48)
    ) -> None:
        if horizon <= timedelta(0):
            raise ValueError("the horizon must be positive")
        super().__init__(spark, root)
        self._horizon_us = horizon // timedelta(microseconds=1)
        self._passed = BatchLog(
            self.folder / "events",
            make_schema(_EMITTED_LINE_SCHEMA, event_day=DATE),
            sorted_by="event_id",
        )
        self.quarantine = Quarantine(
            self.folder / "quarantine", make_schema(COLLECTOR_LINES, verdict=TEXT)
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        (lines,) = streams
        parsed_df = parse_lines(lines, ["maxStep"]).withColumnRenamed(
            "local_day", "event_day"
        )
        receipt_day = local_day(F.unix_millis("received_at"), "UTC")
        return parsed_df.withColumns(
            {"max_step": F.col("event.maxStep"), "local_day": receipt_day}
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = batch.filter(F.col("verdict") == VALID)
        received_us = F.unix_micros("received_at")
        lookback_start_day = local_day(
            F.unix_millis(F.timestamp_micros(received_us - self._horizon_us)), "UTC"
        )
        lookback_days = F.explode(F.sequence(lookback_start_day, "local_day")).alias(
            "local_day"
        )
        emitted_df = self._passed.read_near(
            valid_df.select("event_id", lookback_days)
        ).filter(F.col("batch_id") < batch_id)
        pending_df = valid_df.select(*_EVENT_VERSION_KEYS, "received_at", "receipt_id")
        heavy_keys = HeavyKeys.find(valid_df, "event_id")
        first_receipt_dfs = []
        with ScratchDirectory(self.folder.spark, "recent") as scratch_dir:
            # Each iteration emits every event's first eligible line, so a batch needs one iteration per horizon it spans.
            for iteration in itertools.count():
                cutoffs_df = emitted_df.groupBy(_EVENT_VERSION_KEYS).agg(
                    (F.max(received_us) + self._horizon_us).alias("until")
                )
                eligible_df = heavy_keys.join(
                    pending_df, cutoffs_df, _EVENT_VERSION_KEYS, "left"
                ).filter(received_us >= F.coalesce("until", received_us))
                pending_df = scratch_dir.keep(eligible_df.drop("until"), str(iteration))
                first_receipt = F.min(F.struct("received_at", "receipt_id")).alias(
                    "first"
                )
                first_receipt_dfs.append(
                    emitted_df := pending_df.groupBy(_EVENT_VERSION_KEYS)
                    .agg(first_receipt)
                    .select(*_EVENT_VERSION_KEYS, "first.*")
                )
                if pending_df.isEmpty():
                    break
            self._passed.put(
                valid_df.join(
                    reduce(DataFrame.unionByName, first_receipt_dfs),
                    "receipt_id",
                    "left_semi",
                ),
                batch_id,
            )
        self.quarantine.put(batch.filter(F.col("verdict") != VALID), batch_id)

    def result(self) -> DataFrame:
        return (
            self._passed.read()
            .drop("batch_id", "local_day")
            .withColumnRenamed("event_day", "local_day")
        )


def _compute_daily_deltas(metrics_df: DataFrame) -> DataFrame:
    """Aggregate event metrics into daily deltas. A ``sign`` of -1 retracts a row; decimals keep retractions exact."""
    sign = F.col("sign")
    return metrics_df.groupBy("local_day").agg(
        *alias_columns(
            events=sum_or_zero(F.when(F.isnotnull("figures"), sign)),
            completed=sum_or_zero(F.when(F.col("figures.completed"), sign)),
            total_errors=sum_or_zero(sign * F.col("figures.total_errors")),
            **{
                f"n_{target}": sum_or_zero(
                    F.when(F.isnotnull(f"figures.{target}"), sign)
                )
                for target in TARGETS
            },
            salva_elapsed=F.try_sum(
                (sign * F.col("figures.salva")).try_cast("decimal(38,12)")
            ),
        )
    )


class TargetTotalsJob(StreamJob):
    """Maintains daily dashboard totals over each event's latest record; superseded records are fully retracted.

    Each batch logs its changed events, looks up their previous contributions, and adds the delta to the totals.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._events = BatchLog(
            self.folder / "events",
            make_schema(event_id=TEXT, figures=_EVENT_METRICS_SCHEMA),
            sorted_by="event_id",
        )
        deltas_df = _compute_daily_deltas(
            self._events.read([]).withColumn("sign", F.lit(1))
        )
        self._totals = BatchLog(self.folder / "totals", deltas_df.schema)

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Return a row per changed event and day it has appeared on, with metrics on its latest record's day, else null."""
        (lines,) = streams
        elapsed_cols = {
            target: F.col(f"event.{target}.elapsedSeconds") for target in TARGETS
        }
        metric_cols = alias_columns(
            completed=F.col("event.completed"),
            total_errors=F.col("event.totalErrors"),
            **elapsed_cols,
        )
        record = F.struct(
            "received_at",
            "receipt_id",
            "local_day",
            F.struct(*metric_cols).alias("figures"),
        )
        return (
            parse_valid_lines(lines, ["completed", "totalErrors", *TARGETS])
            .groupBy("event_id")
            .agg(*alias_columns(latest=F.max(record), days=F.collect_set("local_day")))
            .select("event_id", "latest", F.explode("days").alias("local_day"))
            .withColumn(
                "figures",
                F.when(
                    F.col("local_day") == F.col("latest.local_day"),
                    F.col("latest.figures"),
                ),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = ["local_day", "event_id"]
        retractions_df = (
            self._events.read_near(batch)
            .filter(F.col("batch_id") < batch_id)
            .join(batch, key_cols, "left_semi")
            .groupBy(key_cols)
            .agg(
                *alias_columns(figures=F.max_by("figures", "batch_id"), sign=F.lit(-1))
            )
        )
        additions_df = batch.select(*key_cols, "figures", F.lit(1).alias("sign"))
        self._totals.put(
            _compute_daily_deltas(additions_df.unionByName(retractions_df)), batch_id
        )
        self._events.put(batch, batch_id)

    def result(self) -> DataFrame:
        deltas_df = self._totals.read().drop("batch_id")
        count_cols = [
            F.sum(name).alias(name)
            for name in deltas_df.drop("local_day", "salva_elapsed").columns
        ]
        mean_elapsed = F.try_divide(
            F.try_sum("salva_elapsed").cast("double"), F.sum("n_salva")
        )
        return (
            deltas_df.groupBy("local_day")
            .agg(*count_cols, mean_elapsed.alias("mean_salva_elapsed"))
            .filter(F.col("events") > 0)
        )
