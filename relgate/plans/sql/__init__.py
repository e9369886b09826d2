"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file reads the raw tables under their own names and derives everything
else itself, so it can check the Spark plan independently.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
