"""Reference SQL for the reports, one file per report, written for DuckDB.

Each file states what its report returns in plain SQL over the six tables
registered as views under their own names.  The test suite runs the file and
the Spark report on the same data and compares the results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Reports that have a reference query."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference query of one report."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
