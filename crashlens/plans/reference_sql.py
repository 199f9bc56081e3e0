"""Reference SQL for the relational jobs, runnable in DuckDB over the raw tables.

Each ``sql/<name>.sql`` file states what the job of the same name returns,
written independently of the Spark code. ``sql/cleaned_tables.sql`` and
``sql/delivered_tables.sql`` hold the shared definitions (cleaned tables,
current versions, summary, details, cleaned delivery lines) as common table
expressions; ``reference_sql(name)`` prepends them. The raw tables must be
visible to DuckDB under their own names (``crashes``, ``crash_places``,
``crash_vehicles``, ``road_users``, ``delivery_lines``).
"""

from __future__ import annotations

from importlib import resources

_SHARED = ("cleaned_tables", "delivered_tables")


def _read(name: str) -> str:
    return resources.files("crashlens.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("crashlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] not in _SHARED)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    return with_shared_tables(_read(name))


def with_shared_tables(statement: str) -> str:
    """``statement`` preceded by the shared definitions."""
    shared = ",\n".join(
        "\n".join(line for line in _read(part).splitlines() if not line.startswith("--")).strip() for part in _SHARED
    )
    body = statement.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {shared},\n{body[5:]}"
    return f"WITH {shared}\n{body}"
