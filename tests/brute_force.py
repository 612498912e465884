"""Row-by-row Python reference implementations of the matching rules, used to verify the distributed operators."""

from __future__ import annotations

from collections import Counter, defaultdict

from flowloom import Funnel
from flowloom.days import to_local_date
from flowloom.schemas import SOURCE_COLUMNS

ASSIGNMENT_COLUMNS = (
    "flusso_id",
    "action_no",
    "step_index",
    "session_id",
    "start_time",
    "end_time",
    "server_time",
    "city",
)


def get_ordered_actions(rows: list[dict]) -> list[dict]:
    """Return the distinct actions that have a user id and a start time, sorted in action order."""
    actions = [
        dict(values)
        for values in {
            tuple((name, row.get(name)) for name in SOURCE_COLUMNS) for row in rows
        }
    ]
    cleaned = [
        row
        | {
            name: row[name] or ""
            for name in ("action_name", "action_type", "target_url")
        }
        for row in actions
        if (row["user_id"] or "").strip() and row["start_time"] is not None
    ]
    return sorted(
        cleaned,
        key=lambda row: (
            row["start_time"],
            [(value is not None, value) for value in row.values()],
        ),
    )


def match_steps(row: dict, funnel: Funnel) -> list:
    name = row["action_name"].strip().lower()
    url = row["target_url"].lower()
    matches = [
        (step, variant)
        for step in funnel.steps
        for variant in step.variants
        if variant.url_fragment in url
        and any(
            name == pattern if variant.match_exact else pattern in name
            for pattern in variant.patterns
        )
    ]
    overrides_entry = any(
        variant.url_fragment for step, variant in matches if step != funnel.steps[0]
    )
    return [
        step
        for step in dict(matches)
        if not (overrides_entry and step == funnel.steps[0])
    ]


def _make_assignment(row: dict, **fields) -> dict:
    return {name: (row | fields)[name] for name in ASSIGNMENT_COLUMNS}


def assignments(
    rows: list[dict], funnel: Funnel, across_days: bool = False
) -> list[dict]:
    flows = {}
    prev_was_entry = {}
    flow_counts = Counter()
    result = []
    for row in get_ordered_actions(rows):
        if not (steps := match_steps(row, funnel)):
            continue
        user = row["user_id"]
        day = to_local_date(row["start_time"])
        key = user if across_days else (user, day)
        is_entry = funnel.steps[0] in steps
        if is_entry and not (funnel.steps[0].can_repeat and prev_was_entry.get(key)):
            flow_counts[user, day] += 1
            flows[key] = {
                "flusso_id": f"{user}_{day:%Y%m%d}_{flow_counts[user, day]}",
                "action_no": 0,
                "seen": set(),
            }
        prev_was_entry[key] = is_entry
        if flow := flows.get(key):
            assigned_steps = [
                step for step in steps if step.can_repeat or step not in flow["seen"]
            ]
            flow["seen"].update(assigned_steps)
            flow["action_no"] += bool(assigned_steps)
            result += [
                _make_assignment(row, step_index=step.index, **flow)
                for step in assigned_steps
            ]
    return result


def assign_flows_by_rule(
    rows: list[dict], funnel: Funnel, rule, initial_state
) -> list[dict]:
    states = {}
    flow_counts = Counter()
    flow_actions = defaultdict(set)
    result = []
    for row_index, row in enumerate(get_ordered_actions(rows)):
        user, day = key = row["user_id"], to_local_date(row["start_time"])
        for step in match_steps(row, funnel):
            states[key], decision = rule(states.get(key, initial_state), step.index)
            flow_counts[key] += decision.name == "OPEN"
            if decision.name != "IGNORE" and flow_counts[key]:
                flow_id = f"{user}_{day:%Y%m%d}_{flow_counts[key]}"
                flow_actions[flow_id].add(row_index)
                result.append(
                    _make_assignment(
                        row,
                        flusso_id=flow_id,
                        action_no=len(flow_actions[flow_id]),
                        step_index=step.index,
                    )
                )
    return result


def assign_flows_by_time(
    rows: list[dict], funnel: Funnel, max_idle_ms: int, min_handover_ms: int
) -> list[dict]:
    flows, flow_counts, result = {}, Counter(), []
    for row in get_ordered_actions(rows):
        steps, (user, day) = match_steps(row, funnel), (
            row["user_id"],
            to_local_date(row["start_time"]),
        )
        if funnel.steps[0] in steps:
            flow_counts[user, day] += 1
            flows[user, day] = []
        if not steps or (flow_actions := flows.get((user, day))) is None:
            continue
        prev_row = flow_actions[-1] if flow_actions else row
        gap_ms = row["start_time"] - prev_row["start_time"]
        if gap_ms <= max_idle_ms and (
            row["session_id"] == prev_row["session_id"] or gap_ms >= min_handover_ms
        ):
            flow_actions.append(row)
            flow_fields = {
                "flusso_id": f"{user}_{day:%Y%m%d}_{flow_counts[user, day]}",
                "action_no": len(flow_actions),
            }
            result += [
                _make_assignment(row, step_index=step.index, **flow_fields)
                for step in steps
            ]
    return result
