"""Run the funnel jobs from a shell or a scheduler. Each prints a JSON summary and exits with 1 if it fails."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from flowloom.days import TimeRange, as_instant
from flowloom.installation import Installation
from flowloom.plans.build import Build, build_flow_tables, extract_and_build
from flowloom.plans.daily import DailyJob
from flowloom.plans.export import export_events, export_hourly_events
from flowloom.plans.extract import extract_days
from flowloom.plans.investigate import investigate_sessions
from flowloom.plans.maintenance import RETENTION_DAYS
from flowloom.plans.report import write_metrics_report
from flowloom.plans.shipping import ShippingStopped, backfill_days, ingest_settled_days
from flowloom.session import build_session
from flowloom.sources.id_lists import NoSessionsError, read_id_lines
from flowloom.sources.table_api import FetchError

Options = argparse.Namespace


def _rows_to_dicts(rows: Sequence) -> list[dict]:
    return [row._asdict() for row in rows]


def _summarize_build(build: Build) -> dict:
    return {
        "days": [
            row.asDict() for row in build.day_totals().orderBy("local_day").collect()
        ]
    }


def _extract(site: Installation, options: Options) -> dict:
    """Extract a range into the day store and, with an output folder, build its flow tables."""
    what = (
        site.source,
        site.store,
        TimeRange.between(options.start, options.end),
        site.prefixes,
    )
    if not options.output:
        return {"fetched": extract_days(*what, force=options.force)}
    return _summarize_build(
        extract_and_build(
            *what,
            options.output,
            site.funnel,
            force=options.force,
            matcher=site.matcher,
        )
    )


def _build(site: Installation, options: Options) -> dict:
    """Write the flow, matched-action and step tables of some actions."""
    what = (site.spark, options.actions, options.output, site.funnel)
    return _summarize_build(
        build_flow_tables(
            *what,
            day=options.day,
            across_days=options.across_days,
            matcher=site.matcher,
        )
    )


def _export(site: Installation, options: Options) -> dict:
    """Write the flow events of some actions as JSON lines, or as hourly JSON arrays."""
    what = (site.spark, options.actions, options.output, site.funnel)
    how = {
        "day": options.day,
        "hash_user_id": options.hash_user_id,
        "matcher": site.matcher,
    }
    return (
        export_hourly_events(*what, **how)
        if options.hourly
        else export_events(*what, arrays=options.arrays, **how)
    )


def _ingest(site: Installation, options: Options) -> dict:
    """Ship the settled days after the watermark."""
    what = (site.store.extracts(), site.state, site.funnel, site.shipper)
    when = {
        "now": options.now,
        "lag_hours": site.lag_hours,
        "first_day": options.first_day,
    }
    return {
        "days": _rows_to_dicts(
            ingest_settled_days(
                *what, **when, matcher=site.matcher, dry_run=options.dry_run
            )
        )
    }


def _backfill(site: Installation, options: Options) -> dict:
    """Ship a past range of days without moving the watermark."""
    what = (
        site.store.extracts(),
        site.state,
        site.funnel,
        site.shipper,
        options.first_day,
        options.last_day,
    )
    return {
        "days": _rows_to_dicts(
            backfill_days(
                *what,
                force=options.force,
                matcher=site.matcher,
                dry_run=options.dry_run,
            )
        )
    }


def _daily(site: Installation, options: Options) -> dict:
    """Fetch and ship the pending days, and list the stored days that are past retention."""
    what = (
        site.source,
        site.prefixes,
        site.store,
        site.state,
        site.funnel,
        site.shipper,
        site.lag_hours,
    )
    job = DailyJob(*what, matcher=site.matcher)
    switches = {
        name: getattr(options, name)
        for name in ("retention_days", "force", "refetch", "dry_run")
    }
    report = job.run(options.now, options.day, **switches)
    expired = [day for day in report.retention if day.folders]
    return {
        "fetched": report.fetched,
        "days": _rows_to_dicts(report.shipped),
        "expired": _rows_to_dicts(expired),
    }


def _investigate(site: Installation, options: Options) -> dict:
    """Rebuild the flows of listed sessions."""
    time_range = (
        TimeRange.between(*options.range)
        if options.range
        else TimeRange.last_days(options.last_days)
    )
    what = (
        read_id_lines(site.spark, *options.lists),
        site.sessions,
        site.source,
        time_range,
        options.output,
    )
    how = {"extra_ids": options.id, "force": options.force, "matcher": site.matcher}
    return investigate_sessions(*what, site.funnel, **how).summary


def _report(site: Installation, options: Options) -> dict:
    """Write the timing report and the traces of stored flow tables."""
    write_metrics_report(site.spark, options.tables, options.output, site.funnel)
    return {"report": options.output}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowloom", description=__doc__)
    parser.add_argument("settings", help="the installation's TOML file")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(
        run: Callable[[Installation, Options], dict], **switches: str
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name, meaning in switches.items():
            command.add_argument(
                f"--{name.replace('_', '-')}", action="store_true", help=meaning
            )
        return command

    day = date.fromisoformat
    dry_run = "count without sending or changing anything"
    now = {
        "type": as_instant,
        "default": datetime.now(UTC),
        "help": "act as if it were this ISO-8601 time",
    }

    command = job(_extract, force="also fetch days that are complete")
    command.add_argument("start", help="ISO-8601, included")
    command.add_argument("end", help="ISO-8601, excluded")
    command.add_argument("--output", help="folder for the flow tables")

    building = job(_build, across_days="let attempts run past midnight")
    exporting = job(
        _export,
        arrays="also write JSON arrays",
        hourly="split by hour",
        hash_user_id="hash the users",
    )
    for command in (building, exporting):
        command.add_argument(
            "actions", help="a Parquet folder of actions or, with --day, a day store"
        )
        command.add_argument("output")
        command.add_argument("--day", type=day)

    command = job(_ingest, dry_run=dry_run)
    command.add_argument("--now", **now)
    command.add_argument(
        "--first-day", type=day, help="where to start if there is no watermark"
    )

    command = job(
        _backfill, force="also send days that the ledger has", dry_run=dry_run
    )
    command.add_argument("first_day", type=day)
    command.add_argument("last_day", type=day)

    command = job(
        _daily,
        force="allow an unsettled day",
        refetch="fetch complete days again",
        dry_run=dry_run,
    )
    command.add_argument("--now", **now)
    command.add_argument("--day", type=day, help="handle only this day")
    command.add_argument("--retention-days", type=int, default=RETENTION_DAYS)

    command = job(_investigate, force="fetch the actions again")
    command.add_argument("output")
    command.add_argument(
        "lists", nargs="*", help="text files with one session id per line"
    )
    command.add_argument(
        "--id", action="append", default=[], help="a further session id"
    )
    where = command.add_mutually_exclusive_group(required=True)
    where.add_argument(
        "--range",
        nargs=2,
        metavar=("START", "END"),
        help="look between two ISO-8601 times",
    )
    where.add_argument("--last-days", type=int, help="look back so many days from now")

    command = job(_report)
    command.add_argument("tables", help="the folder of the flow tables")
    command.add_argument("output")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run the job that ``arguments`` name, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowloom").setLevel(logging.INFO)
    try:
        summary = options.run(
            Installation(spark or build_session(), options.settings), options
        )
    except ShippingStopped as stop:
        summary = {"error": str(stop), "days": _rows_to_dicts(stop.results)}
    except (
        ValueError,
        FileExistsError,
        FileNotFoundError,
        FetchError,
        NoSessionsError,
    ) as problem:
        summary = {"error": str(problem)}
    print(json.dumps(summary, indent=2, default=str))
    return 1 if "error" in summary else 0
