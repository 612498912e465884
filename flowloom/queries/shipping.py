"""Queries that simulate shipping by running the real jobs against a copy of the state and a folder-backed collector."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.days import days_between, get_latest_settled_day, get_pending_days
from flowloom.functions.columns import alias_columns
from flowloom.functions.times import date_in_days
from flowloom.operators.actions import of_days
from flowloom.operators.events import flow_events
from flowloom.operators.manifests import ACTIONS, INCOMPLETE
from flowloom.operators.quality import is_late
from flowloom.operators.timed import TimedMatcher
from flowloom.plans import history, shipping
from flowloom.plans.daily import DailyJob
from flowloom.plans.export import write_hourly_events
from flowloom.plans.maintenance import PRUNED
from flowloom.plans.shipping import DayResult, ShippingStopped
from flowloom.queries.dataset import (
    DISCOVERY_PREFIXES,
    FIRST_DAY,
    IDLE_RULE,
    LAST_DAY,
    NOW,
    Dataset,
)
from flowloom.schemas import (
    DATE,
    EVENT_VERSION,
    FLAG,
    INT,
    LONG,
    PAGE_BUDGET,
    TEXT,
    make_schema,
)
from flowloom.scratch import ScratchDirectory
from flowloom.sources.collector import FolderCollector, CollectorClient
from flowloom.sources.collector_lines import parse_valid_lines
from flowloom.sources.day_store import DayStore
from flowloom.sources.files import HadoopFolder
from flowloom.sources.ship_state import ShipState
from flowloom.sources.tables import create_local_df

log = logging.getLogger(__name__)

_DAY_RESULT_SCHEMA = make_schema(
    local_day=DATE, status=TEXT, action_rows=LONG, n_flussi=LONG
)

# Page name overrides for the custom matcher, and the earliest day of the simulated outage.
_PAGE_OVERRIDES = {5: "Checkout", 6: "Checkout"}
_OUTAGE_START_DAY = date(2026, 10, 20)


def _make_simulated_shipper(
    spark: SparkSession, data: Dataset, run_id: int = 1, refuse_day: date | None = None
) -> CollectorClient:
    collector_dir = HadoopFolder(spark, data.workspace.path(f"collector-{run_id}"))
    collector_dir.create()
    return CollectorClient(
        FolderCollector(collector_dir.uri(), refuse_one_in=3, refuse_day=refuse_day),
        pause_s=0,
    )


def _copy_ship_state(
    spark: SparkSession, data: Dataset, with_watermark: bool = True
) -> ShipState:
    state = ShipState(spark, data.workspace.path("state"))
    state.adopt(
        data.table("ship_ledger"),
        data.table("ship_watermark") if with_watermark else None,
    )
    return state


def _run_until_stopped(ship_fn: Callable[[], list[DayResult]]) -> list[DayResult]:
    try:
        return ship_fn()
    except ShippingStopped as exc:
        log.warning("%s", exc)
        return exc.results


def ship_event_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send one event per flow in size-limited batches and return the deduplicated events the collector received."""
    data = Dataset(spark, data_dir)
    shipper = _make_simulated_shipper(spark, data)
    sent_counts = shipping.ship_all(data.raw, data.funnel_with_goods, shipper)
    log.info("sent %d events", sum(sent_counts.values()))
    received_df = parse_valid_lines(
        shipper.connection.received(spark), ["maxStep"]
    ).select(
        "event_id",
        "envelope.host",
        "envelope.source",
        "envelope.sourcetype",
        *alias_columns(
            index_name=F.col("envelope.index"), time_s=F.col("envelope.time")
        ),
        "local_day",
        F.col("event.maxStep").alias("max_step"),
        "batch_id",
        (F.octet_length("line_text") + 1).cast("long").alias("line_bytes"),
    )
    return received_df.dropDuplicates(["event_id"])


def ingest_settled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship settled days after the watermark, stopping at the first incomplete day, and return each day's status."""
    data = Dataset(spark, data_dir)
    state = _copy_ship_state(spark, data)
    shipper = _make_simulated_shipper(spark, data)
    results = _run_until_stopped(
        lambda: shipping.ingest_settled_days(
            data.extracts, state, data.funnel_with_goods, shipper, now=NOW
        )
    )
    watermark = state.watermark()
    rows = [(*result, EVENT_VERSION, watermark) for result in results]
    return create_local_df(
        spark,
        rows,
        make_schema(_DAY_RESULT_SCHEMA, schema_version=INT, watermark_after=DATE),
    )


def backfill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the days of the reporting period that are missing from the ledger and return the updated ledger."""
    data = Dataset(spark, data_dir)
    state = _copy_ship_state(spark, data, with_watermark=False)
    shipper = _make_simulated_shipper(spark, data)
    results = _run_until_stopped(
        lambda: shipping.backfill_days(
            data.extracts, state, data.funnel_with_goods, shipper, FIRST_DAY, LAST_DAY
        )
    )
    is_shipped = date_in_days(
        "local_day",
        [result.local_day for result in results if result.n_flussi is not None],
    )
    return state.ledger().select(
        "local_day",
        F.when(is_shipped, "shipped").otherwise("kept").alias("origin"),
        "n_flussi",
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch missing settled days, ship pending days, prune expired days and return the outcome for each day."""
    data = Dataset(spark, data_dir)
    store = DayStore(spark, data.workspace.path("store"))
    store.adopt(data.extracts)
    job = DailyJob(
        source=data.raw,
        prefixes=DISCOVERY_PREFIXES,
        store=store,
        state=_copy_ship_state(spark, data),
        funnel=data.funnel_with_goods,
        shipper=_make_simulated_shipper(spark, data),
        remove=data.workspace.remove,
    )
    report = job.run(NOW)
    results_by_day = {result.local_day: result for result in report.shipped}
    pruned_days = {
        entry.local_day
        for entry in report.retention
        if entry.decision == PRUNED and entry.size
    }
    rows = [
        (
            *results_by_day.get(day, DayResult(day, "skipped")),
            day in report.fetched,
            day in pruned_days,
        )
        for day in days_between(FIRST_DAY, LAST_DAY)
    ]
    days_df = create_local_df(
        spark, rows, make_schema(_DAY_RESULT_SCHEMA, fetched=FLAG, pruned=FLAG)
    )
    return days_df.select(
        "local_day", "fetched", "status", "action_rows", "n_flussi", "pruned"
    )


def reship_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship each day's on-time data, then reship days with late-arriving actions and return the changed flows."""
    data = Dataset(spark, data_dir)
    funnel = data.funnel_with_goods
    state = ShipState(spark, data.workspace.path("state"))
    shipper = _make_simulated_shipper(spark, data)
    reship_args = (data.workspace.path("flows"), state, funnel, shipper)
    shipping.reship_days(data.raw.filter(~is_late()), data.all_days, *reship_args)
    return shipping.reship_days(
        data.raw, shipping.find_late_days(data.raw, funnel.zone), *reship_args
    )


def publish_matcher_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and ship a custom matcher's events during a simulated outage; return each with the runs that sent it."""
    data = Dataset(spark, data_dir)
    funnel = data.funnel_with_goods
    state = _copy_ship_state(spark, data)
    matcher = TimedMatcher(funnel, IDLE_RULE, _PAGE_OVERRIDES)
    status_by_day = data.extracts.status(
        get_pending_days(get_latest_settled_day(NOW), state.watermark())
    )
    ready_days = list(
        itertools.takewhile(lambda day: status_by_day[day] != INCOMPLETE, status_by_day)
    )
    actions_df = of_days(
        data.raw, [day for day in ready_days if status_by_day[day] == ACTIONS]
    )
    with ScratchDirectory(spark, "matching") as workspace:
        events_df = flow_events(
            actions_df, funnel, matcher=matcher, workspace=workspace
        )
        export_stats = write_hourly_events(
            events_df, data.workspace.path("export"), funnel.zone, ready_days
        )["days"]

    outage_day = next(
        (
            day
            for day in ready_days
            if day >= _OUTAGE_START_DAY and export_stats[str(day)]["hourly_total"]
        ),
        None,
    )
    received_dfs = []
    for run_id, refuse_day in enumerate([outage_day, None, None], 1):
        shipper = _make_simulated_shipper(spark, data, run_id, refuse_day)
        ingest_args = (data.extracts, state, funnel, shipper)
        _run_until_stopped(
            partial(
                shipping.ingest_settled_days, *ingest_args, now=NOW, matcher=matcher
            )
        )
        received_dfs.append(
            shipper.connection.received(spark).withColumn("run", F.lit(run_id))
        )
    summary_cols = alias_columns(
        block_start_time=F.col("event.blockStartTime"),
        max_step=F.col("event.maxStep"),
        n_occurrences=F.col("event.nOccurrences"),
        pages=F.col("event.steps.pagina"),
        salva_elapsed=F.col("event.salva.elapsedSeconds"),
        salva_actions=F.col("event.salva.actionCount"),
    )
    lines_df = parse_valid_lines(reduce(DataFrame.unionByName, received_dfs))
    return lines_df.groupBy("event_id", "local_day", *summary_cols).agg(
        F.sort_array(F.collect_set("run")).alias("runs")
    )


def upgrade_shipped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend version 4 events as version 5 and return one row per received event and target."""
    data = Dataset(spark, data_dir)
    shipper = _make_simulated_shipper(spark, data)
    log.info(
        "upgraded events: %s",
        history.upgrade_events(data.table("collector_lines"), data.funnel, shipper),
    )
    action_count = F.array_size(F.flatten(F.array_compact("event.steps.actions")))
    target_structs = [
        F.struct(
            *alias_columns(
                target=F.lit(name), budget=F.col(f"event.{name}").cast(PAGE_BUDGET)
            )
        )
        for name in data.funnel.targets
    ]
    summary_cols = alias_columns(
        field_names=F.sort_array(
            F.json_object_keys(F.get_json_object("line_text", "$.event"))
        ),
        n_step_actions=F.coalesce(action_count, F.lit(0)).cast("long"),
    )
    return (
        parse_valid_lines(shipper.connection.received(spark))
        .select(
            "event_id",
            "local_day",
            "version",
            *summary_cols,
            F.inline(F.array(*target_structs)),
        )
        .select(
            "event_id",
            "target",
            "local_day",
            "version",
            "field_names",
            "n_step_actions",
            "budget.*",
        )
        .distinct()
    )
