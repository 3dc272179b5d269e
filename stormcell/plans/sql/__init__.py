"""Plain SQL statements of what some jobs return, one ``<job name>.sql`` file each.

They are written for DuckDB over the input tables registered as views under
their own names, and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The SQL text stored for job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all_sql() -> dict[str, str]:
    """Every stored statement, keyed by job name."""
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in sorted(folder.iterdir(), key=lambda e: e.name) if entry.name.endswith(".sql")}
