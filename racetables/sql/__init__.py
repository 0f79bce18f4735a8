"""DuckDB statements that state, without Spark, what table-level queries return.

Each ``<query>.sql`` file reads the project's tables as views under their own names. They
serve as independent checks of the Spark queries in tests.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every statement shipped in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
