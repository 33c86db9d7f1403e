"""Reference SQL (DuckDB dialect) restating what each job returns, used to test the jobs.

Each file computes one job's result from the input tables, registered as
views under their own names. The SQL is written for clarity, not scale: it
forms all pairs where a job uses a bounded search.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of a job, by the job's name."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
