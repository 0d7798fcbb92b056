"""Reference SQL queries for the jobs' expected output, in DuckDB's dialect.

Each query is stored next to its job, in a file named after it. They are written for clarity rather
than scale, and are used to verify the jobs independently. A ``-- uses: a, b`` line declares the
statements that a file depends on.
"""

import re
from pathlib import Path

STATEMENT_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))
}


def load_statement(name: str) -> str:
    """Load a query over the catalogue's tables, inlining its dependencies as CTEs."""
    sql = STATEMENT_FILES[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{load_statement(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
