"""Reference SQL (DuckDB dialect) stating what each analysis returns.

Each ``<analysis>.sql`` file runs over the input tables registered as views
under their own names (``interest_metrics``, ``interest_map``,
``client_audience``, ``interest_events``, ``metric_revisions``).  The test
suite compares every analysis with its SQL.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of analysis ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """Reference SQL of every analysis that has one, by analysis name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
