"""Reference SQL (DuckDB dialect) stating what several jobs return, used by the tests.

``panel_base.sql`` derives the shared tables (observations, monthly index, decisions, features) from the
raw tables; each ``<job>.sql`` continues it with the job's own result.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and p.name != "panel_base.sql")


def reference_sql(name: str) -> str:
    """The full statement for job ``name``: the shared base followed by the job's own part."""
    return _read("panel_base") + "\n" + _read(name)
