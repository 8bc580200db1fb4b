"""Reference SQL of the queries, for checking them with an independent SQL engine.

Each ``sql/<query>.sql`` file states in plain SQL (DuckDB dialect, tables as
views under their own names) what one query returns.  A file may include
another query's result as a subquery with ``{{other_query}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    folder = resources.files("tracelab.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL of ``name`` with its includes expanded."""
    text = (resources.files("tracelab.plans") / "sql" / f"{name}.sql").read_text()
    text = text.strip().rstrip(";")
    return _INCLUDE.sub(lambda m: "(" + load(m.group(1)) + ")", text)


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
