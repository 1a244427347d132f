"""Reference SQL for DuckDB, one ``<query>.sql`` file per query it states exactly.

Each file sits beside the module whose code computes the query. It reads the
eight source tables as views under their own names and returns what the job
of the same name returns; tests run both and compare. The SQL is written
from the documented definitions, independently of the Spark code.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    out: dict[str, str] = {}
    stack = [resources.files("ordermarts")]
    while stack:
        folder = stack.pop()
        for entry in folder.iterdir():
            if entry.is_dir():
                stack.append(entry)
            elif entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
