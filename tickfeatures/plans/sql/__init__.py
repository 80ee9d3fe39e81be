"""DuckDB reference SQL for jobs whose result SQL can state exactly.

Each ``{job}.sql`` file reads the tables as views named after them.  The SQL is an
independent formulation (a plain window per bucket, no split by second), used by the
tests to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
