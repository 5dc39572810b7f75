"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file holds one statement over the input tables
(``state_messages``, ``poll_snapshots``, ``archive_lines``,
``country_regions``). A ``-- uses:`` line names shared CTE files
(``parsed``, ``summarizable``, ``summary``, ``positions``, ``alerts``) that
are placed in front of it. A ``-- same as:`` line makes a query share the
statement of another query that must return the same rows. The tests run
these statements in DuckDB and compare them with the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent
SHARED = ("parsed", "summarizable", "summary", "positions", "alerts")


def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem not in SHARED)


def reference_sql(name: str) -> str:
    """The complete statement for ``name``, shared CTEs included."""
    text = _read(name)
    uses: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- same as:"):
            return reference_sql(line.split(":", 1)[1].strip())
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line.split(":", 1)[1].split(",") if u.strip()]
    if not uses:
        return text
    return "WITH\n" + ",\n".join(_read(u).rstrip() for u in uses) + "\n" + text
