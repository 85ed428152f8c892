"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` file answers one query over tables registered as views
under their own names. A ``{{other}}`` marker includes ``other.sql`` as a
parenthesised subquery (or, for ``*_expr`` files, as a bare expression), so
shared parts such as the population tables are written once. Files whose
name starts with ``_`` are such parts, not queries. The files are
used by the test suite to check the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{([a-z0-9_]+)\}\}")


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with its includes expanded."""

    def expand(m: re.Match) -> str:
        inner = _strip_comments(reference_sql(m[1]))
        return inner if m[1].endswith("_expr") else f"(\n{inner}\n)"

    return _INCLUDE.sub(expand, _raw(name))


def available() -> list[str]:
    """Names of the queries that have reference SQL (not the shared parts)."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if not n.startswith("_"))
