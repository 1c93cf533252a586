"""Reference implementations of the jobs in plain DuckDB SQL.

The statements live in the ``sql`` folder next to each job's module and read the data folder's tables
as views. They favour clarity over performance, and the tests compare job output against their results.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, expanding each ``${other}`` placeholder to that statement as a subquery."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: f"(\n{load_statement(match[1])})",
        path.read_text(encoding="utf-8"),
    )
