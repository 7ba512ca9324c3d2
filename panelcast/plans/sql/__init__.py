"""DuckDB SQL that states exactly what a job returns, one file per job.

The tables are registered as views under their own names.  Tests compare
each job's result with its SQL.
"""

from __future__ import annotations

from importlib import resources


def load_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
