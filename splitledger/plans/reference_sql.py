"""Reference SQL of the queries, for checking the Spark plans on small data.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect, over views
named after the raw tables) what one query returns for the default run
parameters.  A file may start with ``-- uses: a, b``; the named queries are
then prepended as common table expressions.  ``sql/shared`` holds parts that
only other queries use.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _read(name: str) -> tuple[list[str], str]:
    path = os.path.join(SQL_DIR, f"{name}.sql")
    with open(path if os.path.exists(path) else os.path.join(SQL_DIR, "shared", f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    uses = re.findall(r"^--\s*uses:\s*(.+)$", text, flags=re.MULTILINE)
    deps = [d.strip() for line in uses for d in line.split(",") if d.strip()]
    return deps, text


def reference_sql(name: str) -> str:
    """The full SQL text of ``name`` with its dependencies inlined."""
    deps, body = _read(name)
    if not deps:
        return body
    ctes = ", ".join(f"{d} AS ({reference_sql(d)})" for d in deps)
    stripped = re.sub(r"^(\s*--[^\n]*\n)*", "", body).lstrip()
    if stripped.upper().startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {ctes}, " + stripped[len("WITH RECURSIVE"):]
    if stripped.upper().startswith("WITH"):
        return f"WITH {ctes}, " + stripped[4:]
    return f"WITH {ctes} " + stripped
