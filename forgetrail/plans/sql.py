"""Reference SQL for DuckDB that states what some jobs return, used to test them.

Each ``<name>.sql`` file in the ``sql`` folder beside the plans is one query
over the stored tables, registered as views under their own names. Files that
start with ``-- uses canon`` read the canonical events, defined once in
``canonical_events.sql`` as the CTE ``canon``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
CANON_MARKER = "-- uses canon"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    text = _read(name)
    if name == "canonical_events":
        return text + (
            "SELECT event_id, type, created_at, actor, repository, repository_owner, repository_name, repository_url, "
            "action, issue, number, object, member, push_size, head, pr_commits, target, target_followers, "
            "target_repos, conflicts FROM canon"
        )
    if text.startswith(CANON_MARKER):
        canon = _read("canonical_events").rstrip()
        body = text.split("\n", 1)[1].lstrip()
        if body.upper().startswith("WITH "):
            return canon + ",\n" + body[5:]
        return canon + "\n" + body
    return text


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
