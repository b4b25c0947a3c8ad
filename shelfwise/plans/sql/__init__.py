"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the query it states; the tests run it over the same
raw tables (registered as views under their table names) and compare.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
