"""DuckDB SQL that states what some jobs return, used to test those jobs.

Each ``<job>.sql`` file reads the input tables as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_names() -> list[str]:
    """Names of the jobs that have a SQL statement of their result."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def oracle_text(name: str) -> str:
    """The SQL text stating the result of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
