"""Analyses, reports, data-quality and incremental jobs built from the operators.

Many analyses come with a expected-result SQL statement, kept as ``<analysis>.sql`` beside the
analysis code. It states the result over views named after the delivered tables and serves as
an independent check of the DataFrame plan (it runs on DuckDB in the test suite).
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = ("podiumcart.plans.games", "podiumcart.plans.commerce", "podiumcart.plans", "podiumcart.sources",
                 "podiumcart.streaming")


def expected_sql(name: str) -> str | None:
    """The expected-result SQL statement of analysis ``name``, or None when it has none."""
    for package in _SQL_PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    return None


def expected_sql_names() -> list[str]:
    """Names of all analyses that carry a expected-result SQL statement."""
    names = []
    for package in _SQL_PACKAGES:
        names += [p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
