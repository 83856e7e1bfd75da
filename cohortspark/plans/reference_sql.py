"""Reference SQL that states what a study query returns.

One ``.sql`` file per query in ``sql/``, written for DuckDB over the same
tables registered as views under their names. The test suite compares each
query with its file.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    with open(os.path.join(_DIR, f"{name}.sql")) as fh:
        return fh.read()
