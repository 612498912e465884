"""End-to-end CLI tests, from the settings file to the delivered events."""

from __future__ import annotations

import json

import pytest

from flowloom.cli import main
from flowloom.schemas import FUNNEL_STEPS, USER_SESSIONS
from flowloom.sources.tables import create_local_df
from tests.builders import ENTRY, PREFIXES, SAVE, make_attempt, make_df
from tests.stand_ins import read_received_ids


@pytest.fixture
def run(spark, tmp_path, capsys):
    steps = [
        (1, 1, "Start", "Entry", [ENTRY], None, True, True),
        (2, 2, "Save", "Save", [SAVE], None, True, False),
    ]
    create_local_df(spark, steps, FUNNEL_STEPS).write.parquet(str(tmp_path / "steps"))
    make_df(spark, make_attempt(0) + make_attempt(1)).write.parquet(
        str(tmp_path / "raw")
    )
    make_df(spark, make_attempt(0), USER_SESSIONS).write.parquet(
        str(tmp_path / "sessions")
    )
    settings_path = tmp_path / "installation.toml"
    settings_path.write_text(f"""
        tables.raw_actions = "{tmp_path}/raw"
        tables.funnel_steps = "{tmp_path}/steps"
        tables.user_sessions = "{tmp_path}/sessions"
        folders = {{ store = "{tmp_path}/store", state = "{tmp_path}/state", rehearsal = "{tmp_path}/inbox" }}
        source.prefixes = {json.dumps(PREFIXES)}
        funnel = {{ completion_step = 2, targets = {{ salva = 2 }} }}
        """)

    def run_job(*args) -> tuple[int, dict]:
        exit_code = main([str(settings_path), *map(str, args)], spark)
        return exit_code, json.loads(capsys.readouterr().out)

    return run_job


def test_backfill_extract_ingest_and_daily_commands(run, tmp_path):
    exit_code, summary = run("backfill", "2026-07-21", "2026-07-21")
    assert exit_code == 1 and summary["days"][0]["status"] == "incomplete"
    assert run("extract", "2026-07-22", "2026-07-21")[0] == 1
    assert run("extract", "2026-07-21T00:00+02:00", "2026-07-22T00:00+02:00") == (
        0,
        {"fetched": ["2026-07-21"]},
    )
    assert run("ingest", "--now", "2026-07-22T12:00")[1]["days"][0]["n_flussi"] == 1
    exit_code, summary = run(
        "daily", "--now", "2026-07-23T12:00", "--retention-days", "1"
    )
    assert (
        exit_code == 0
        and summary["fetched"] == ["2026-07-22"]
        and summary["expired"][0]["local_day"] == "2026-07-21"
    )
    assert read_received_ids(tmp_path / "inbox") == [
        "f:ann_b_20260721_1",
        "f:ann_b_20260722_1",
    ]


def test_build_export_and_investigate_commands(run, tmp_path):
    assert [
        day["completed"]
        for day in run("build", tmp_path / "raw", tmp_path / "tables")[1]["days"]
    ] == [1, 1]
    assert (
        run("export", tmp_path / "raw", tmp_path / "events", "--hash-user-id")[1][
            "flussi"
        ]
        == 2
    )
    _, summary = run(
        "investigate",
        tmp_path / "case",
        "--id",
        "s0",
        "--range",
        "2026-07-01",
        "2026-08-01",
    )
    assert (summary["found_sessions"], summary["completed"]) == (1, 1)
