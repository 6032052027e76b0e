"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favour clarity over speed, and the tests compare job output against them. They expect
the shop's tables as views. A ``-- uses: a, b`` directive includes the named SQL files as CTEs.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_statement(name: str, directory: Path = SQL_DIR) -> str:
    """Load ``<name>.sql`` as a self-contained statement, with its dependencies inlined as CTEs."""
    sql = (directory / f"{name}.sql").read_text()
    dependencies = _resolve_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Map the name of each transitive dependency to its SQL, in topological order."""
    dependencies: dict[str, str] = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            body = (SQL_DIR / f"{name}.sql").read_text()
            dependencies |= _resolve_dependencies(body) | {name: body}
    return dependencies
