"""Reference implementations of the queries in plain, unoptimized DuckDB SQL.

The statements live in the ``sql`` folder next to the code they describe, and the tests compare
their results. A statement can reference another one by its file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists; random samples, estimates and ML models have none."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the named statement, inlining its dependencies as CTEs."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    referenced_tables = dict.fromkeys(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql))
    ctes = [
        f"{table} AS (\n{load_statement(table)}\n)"
        for table in referenced_tables
        if table in _find_sql_files()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
