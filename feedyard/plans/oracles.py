"""DuckDB SQL that states what some jobs return, used to test them.

Each ``sql/<job>.sql`` file is a plain SELECT over the landed tables,
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to its SQL text, for every SQL file shipped with the package."""
    folder = resources.files("feedyard.plans") / "sql"
    if not folder.is_dir():
        return {}
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
