"""Restore flow tables and upgrade events from the collector's data, for days whose actions are no longer stored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowloom.analytics.collected import explode_event_steps, aggregate_time_budgets
from flowloom.functions.columns import alias_columns, lookup_text
from flowloom.functions.documents import to_camel_case
from flowloom.functions.identifiers import EVENT_ID_PREFIX, extract_flow_id_user
from flowloom.functions.numbers import null_to_zero, rounded_seconds
from flowloom.functions.text import has_text
from flowloom.funnel import DEFAULT_CATEGORY, TARGET_STEPS, Funnel
from flowloom.operators.reconstruction import FlowTables
from flowloom.operators.sessions import SESSION_ATTRIBUTES
from flowloom.plans.shipping import require_accepted
from flowloom.schemas import (
    EVENT,
    EVENT_VERSION,
    LONG,
    PAGE_BUDGET,
    TEXT,
    TIMING_COLUMNS,
)
from flowloom.scratch import ScratchDirectory
from flowloom.sources.collector import CollectorClient
from flowloom.sources.collector_lines import parse_unique_events, parse_valid_lines
from flowloom.sources.day_store import count_by_day
from flowloom.sources.files import HadoopFolder
from flowloom.sources.flow_tables import MATCHED_COLUMNS
from flowloom.sources.tables import DayPartitionedTable

UPGRADED_VERSION = 4

# Maps flows table columns to their event fields, where the names differ.
_FLOW_FIELDS = {
    "duration_s": "durationSeconds",
    "active_s": "activeSeconds",
    "dead_time_s": "deadTimeSeconds",
    "js_errors": "javascriptErrors",
    "block_start": "blockStartTime",
    "block_end": "blockEndTime",
}
_SAME_NAME_FIELDS = (
    *(
        "user_id",
        "session_ids",
        "n_unique_actions",
        "n_occurrences",
        "max_step",
        "n_steps",
        "completed",
        "abandoned",
    ),
    *("request_errors", "total_errors", "has_error", *SESSION_ATTRIBUTES),
)
_UNSHIPPED_COLUMN_TYPES = {
    "request_error_count": LONG,
    "javascript_error_count": LONG,
    "action_name": TEXT,
    "target_url": TEXT,
}


def _camel_case_fields(struct_col: str, *names: str) -> list[Column]:
    return [F.col(struct_col)[to_camel_case(name)].alias(name) for name in names]


def _array_size_or_zero(array_col: Column) -> Column:
    return null_to_zero(F.array_size(array_col)).cast("long")


def _restore_flows(events: DataFrame) -> DataFrame:
    categories = F.array_compact("event.categories")
    return events.select(
        *("event_id", "local_day", "event.steps"),
        *alias_columns(
            flusso_id=F.regexp_replace("event_id", f"^{EVENT_ID_PREFIX}", ""),
            flusso_number=F.substring_index("event_id", "_", -1).try_cast("int"),
            session_id=F.array_min("event.sessionIds"),
            n_actions=_array_size_or_zero(
                F.flatten(F.array_compact("event.steps.actions"))
            ),
            categorie_beni=F.when(
                _array_size_or_zero(categories) > 0, F.array_join(categories, ",")
            ).otherwise(DEFAULT_CATEGORY),
            **{name: F.col("event")[field] for name, field in _FLOW_FIELDS.items()},
            **{name: F.col("event")[name].cast(PAGE_BUDGET) for name in TARGET_STEPS},
        ),
        *_camel_case_fields("event", *_SAME_NAME_FIELDS),
    )


def restore_flow_tables(lines: DataFrame, output_dir: str) -> FlowTables:
    """Rebuild and write the three flow tables for reporting, using the latest record of each event in ``lines``.

    Only the partitions for the events' days are overwritten. Rows keep their ``event_id``, ``step_place`` and
    ``action_place``. Columns that events do not include, such as URLs and per-action error counts, are null.
    """
    output_folder = HadoopFolder(lines.sparkSession, output_dir)
    with ScratchDirectory(lines.sparkSession, "restore") as scratch:
        flows = scratch.keep(
            _restore_flows(parse_unique_events(lines, *EVENT.names)), "flows"
        )
        days = count_by_day(flows)

        def write_partitions(df: DataFrame, table_name: str) -> DataFrame:
            table = DayPartitionedTable(output_folder / table_name, df.schema)
            table.write_empty_days(days)
            table.replace_partitions(df)
            return table.read()

        # Events store a trimmed user ID, but reports distinguish flows by the untrimmed one embedded in the flow ID.
        flow_cols = (
            "event_id",
            "flusso_id",
            "user_id",
            "local_day",
            "flusso_number",
            "block_start",
        )
        steps = (
            flows.withColumn("user_id", extract_flow_id_user("flusso_id"))
            .select(
                *flow_cols,
                *SESSION_ATTRIBUTES,
                F.posexplode("steps").alias("step_place", "step"),
            )
            .select(
                "*", *_camel_case_fields("step", "step_index", "step_label", "pagina")
            )
            .withColumn("step_place", F.col("step_place") + 1)
        )
        shipped_cols = (
            "seq",
            "session_id",
            "start_time",
            "action_key",
            "action_type",
            "duration",
            *TIMING_COLUMNS,
        )
        actions = (
            steps.select(
                "*", F.posexplode("step.actions").alias("action_place", "action")
            )
            .select("*", *_camel_case_fields("action", *shipped_cols))
            .withColumns(
                {
                    name: F.lit(None).cast(data_type)
                    for name, data_type in _UNSHIPPED_COLUMN_TYPES.items()
                }
            )
            .withColumns(
                {
                    "action_no": F.col("seq"),
                    "end_time": F.try_add("start_time", "duration"),
                }
            )
            .withColumn("action_place", F.col("action_place") + 1)
            .select("event_id", "step_place", "action_place", "seq", *MATCHED_COLUMNS)
        )
        step_cols = alias_columns(
            session_id=F.get("step.actions.sessionId", 0),
            matched_actions=_array_size_or_zero(F.col("step.actions")),
        )
        breakdown = steps.select("*", *step_cols).drop("step", *SESSION_ATTRIBUTES)
        return FlowTables(
            write_partitions(flows.drop("steps"), "flows"),
            write_partitions(actions, "matched_actions"),
            write_partitions(breakdown, "step_breakdown"),
        )


def _build_targets_json(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Build ``targets`` as JSON object members from the nested actions of each event that reaches a target."""

    def resolve_page(step_index: int) -> Column:
        matching_steps = F.filter(
            "event.steps",
            lambda step: (step["stepIndex"] == step_index) & has_text(step["pagina"]),
        )
        return F.coalesce(
            F.get(matching_steps, 0)["pagina"], F.lit(funnel.page_of(step_index))
        )

    target_pages = [
        F.struct(
            *alias_columns(
                target=F.lit(name),
                page=F.when(
                    F.col("event.maxStep") >= step_index, resolve_page(step_index)
                ),
            )
        )
        for name, step_index in funnel.targets.items()
    ]
    configured_page = lookup_text(
        "step.stepIndex", {step.index: step.pagina for step in funnel.steps}
    )
    steps = explode_event_steps(
        events.select("*", F.inline(F.array(*target_pages))),
        "event_id",
        "target",
        "page",
    )
    budgets = aggregate_time_budgets(
        steps.filter(F.col("page").isin(F.col("step.pagina"), configured_page)),
        "event_id",
        "target",
    )
    budgets = budgets.withColumn(
        "machine_ms", F.col("frontend_ms") + F.col("network_ms") + F.col("server_ms")
    )
    metrics = ("elapsed", "machine", "user", "frontend", "network", "server")
    seconds_cols = [
        rounded_seconds(f"{metric}_ms").alias(f"{metric}Seconds") for metric in metrics
    ]
    target_json = _to_json_members(
        F.create_map(
            "target",
            F.struct(*seconds_cols, F.col("action_count").alias("actionCount")),
        )
    )
    return budgets.groupBy("event_id").agg(
        F.sort_array(F.collect_list(target_json)).alias("targets")
    )


def _to_json_members(map_col: Column, *excluded_keys: str) -> Column:
    """Serialize a map to JSON without the enclosing braces or ``excluded_keys``. Return null if no entries remain."""
    filtered_map = F.map_filter(map_col, lambda key, _: ~key.isin(*excluded_keys))
    return F.nullif(
        F.regexp_replace(F.to_json(filtered_map), r"\A\{|\}\z", ""), F.lit("")
    )


def upgrade_events(
    lines: DataFrame, funnel: Funnel, client: CollectorClient, *, dry_run: bool = False
) -> dict[date, int]:
    """Upgrade events whose latest record in ``lines`` is version 4 to the current version, add targets and resend.

    All other event and envelope fields are preserved, including those unknown to this library. Returns
    the number of events per day; a dry run only counts them.
    """
    outdated_events = parse_unique_events(lines).filter(
        F.col("version") == UPGRADED_VERSION
    )
    if dry_run:
        return count_by_day(outdated_events)
    with ScratchDirectory(lines.sparkSession, "upgrade") as scratch:
        parsed_df = parse_valid_lines(
            lines.join(outdated_events, "receipt_id", "left_semi"), ["maxStep", "steps"]
        )
        events = scratch.keep(
            parsed_df.select("event_id", "local_day", "line_text", "event"), "events"
        )
        envelope_members = _to_json_members(
            F.from_json("line_text", "map<string, variant>"), "event"
        )
        event_members = _to_json_members(
            F.from_json("line_text", "event map<string, variant>")["event"],
            "version",
            *funnel.targets,
        )
        version_member = F.lit(f'"version":{EVENT_VERSION}')
        upgraded_event = F.format_string(
            '"event":{%s}', F.concat_ws(",", event_members, version_member, "targets")
        )
        line = F.format_string(
            "{%s}", F.concat_ws(",", envelope_members, upgraded_event)
        ).alias("line")
        upgraded_lines = events.join(
            _build_targets_json(events, funnel), "event_id", "left"
        ).select("local_day", line)
        return require_accepted(client.send_lines(upgraded_lines))
