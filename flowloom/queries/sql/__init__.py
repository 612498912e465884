"""The queries' results stated in plain DuckDB SQL, with no regard for scale, so that tests can compare the two.

Each file is one statement over the input tables, named for what it computes. A ``-- uses:`` line names the other
statements that it reads as tables.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

from flowloom.functions.text import WHITE_SPACE
from flowloom.schemas import SOURCE_COLUMNS

_PLACEHOLDERS = {
    "$white_space": "("
    + " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
    + ")",
    "$source_columns": ", ".join(SOURCE_COLUMNS),
    "$action_order": ", ".join(
        f"{name} NULLS FIRST" for name in ("start_time", *SOURCE_COLUMNS)
    ),
}


def names() -> set[str]:
    """The names of all statements."""
    return {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def _render_sql(name: str) -> str:
    text = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$[a-z_]+", lambda found: _PLACEHOLDERS[found[0]], text)


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    direct = [
        used
        for line in re.findall(r"^-- uses: (.*)$", _render_sql(name), re.MULTILINE)
        for used in line.split(", ")
    ]
    return {name: direct} | {
        key: value
        for used in direct
        for key, value in _resolve_dependencies(used).items()
    }


def build_statement(name: str) -> str:
    """A statement that runs on its own: those that it uses come first, as common table expressions."""
    parts = [
        f"{part} AS MATERIALIZED (\n{_render_sql(part)})"
        for part in TopologicalSorter(_resolve_dependencies(name)).static_order()
    ]
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"
