"""Reference SQL for the deterministic queries, written for DuckDB.

Each ``<query>.sql`` file states what its query returns over views named
after the exports (``subscriber_usage``, ``intl_usage``, ...).  They share
the derivations in ``prelude.sql`` (NaN to NULL, golden and serving rows),
which :func:`reference_sql` splices in front of the query's own CTEs.  The
tests compare every query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and entry.name != "prelude.sql":
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    prelude = _strip_comments(_read("prelude"))
    body = _strip_comments(_read(name))
    if body[:4].upper() == "WITH":
        return f"WITH {prelude},\n{body[4:].lstrip()}"
    return f"WITH {prelude}\n{body}"
