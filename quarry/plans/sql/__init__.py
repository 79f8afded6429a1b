"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each file computes one result over the input tables registered as views under
their table names; the test suite runs it next to the Spark job and compares.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of the reference query ``name`` (file ``name.sql`` in this folder)."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
