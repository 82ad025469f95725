"""Reference SQL for the reports, in DuckDB's dialect.

Each ``<query>.sql`` file states what the query of that name returns, over
the tables registered as views under their own names.  The tests run each
file in DuckDB and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
