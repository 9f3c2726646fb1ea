"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each ``.sql`` file is stored next to the code it checks. A ``{{name}}`` placeholder includes another SQL file.
"""

from __future__ import annotations

import re
from pathlib import Path


def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def read_check_sql(name: str) -> str:
    """Return the named SQL with its includes expanded. It expects views named after the input tables."""
    text = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{read_check_sql(match[1])}", text)
