"""Reference SQL, in the DuckDB dialect, for reports whose result plain SQL can state.

Each ``<report>.sql`` file reads the delivered tables under their own names
and returns the same rows as the report of that name.  The tests run them
with DuckDB over small tables and compare; the library never executes them.
"""

from __future__ import annotations

from importlib.resources import files


def reference_sql(name: str) -> str:
    """The reference SQL of report ``name``."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.name[: -len(".sql")] for p in files(__package__).iterdir() if p.name.endswith(".sql"))
