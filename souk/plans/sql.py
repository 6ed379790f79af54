"""Reference SQL for the jobs, as plain DuckDB-dialect text beside the jobs.

Each ``<name>.sql`` file in this folder states in SQL what the job of the
same name returns, over views named after the tables. The files are test
material: the jobs themselves are DataFrame plans. A file may start with a
line ``-- with: a, b`` to reuse other files as common table expressions.
"""

from __future__ import annotations

import os

_FOLDER = os.path.dirname(os.path.abspath(__file__))
_WITH_PREFIX = "-- with:"


def sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_FOLDER) if f.endswith(".sql"))


def _raw(name: str) -> str:
    with open(os.path.join(_FOLDER, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read().strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The complete SQL of job ``name``, with its reused parts inlined."""
    text = _raw(name)
    first, _, rest = text.partition("\n")
    if not first.startswith(_WITH_PREFIX):
        return text
    parts = [p.strip() for p in first[len(_WITH_PREFIX):].split(",") if p.strip()]
    ctes = ",\n".join(f"{part} AS (\n{reference_sql(part)}\n)" for part in parts)
    body = rest.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
