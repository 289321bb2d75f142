"""DuckDB SQL stating what some jobs return, one ``<job>.sql`` file per job.

The statements read the landed tables as views named after them and are used to
check the Spark jobs in tests.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every ``.sql`` file shipped in this package."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
