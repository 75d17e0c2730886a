"""Reference SQL statements for cross-checking job results on a second engine.

Each package keeps its statements, in DuckDB's dialect, in `sql/<name>.sql`. A statement
references the raw tables and other statements by name, as if they were views.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {
        file.stem: file for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_statement(name: str) -> str:
    """Build a self-contained query over the raw tables, including dependencies as CTEs."""
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = statement_files()[cte_name].read_text(encoding="utf-8")
        for table in _TABLE_REFERENCE_PATTERN.findall(body):
            if table in statement_files() and table not in cte_bodies:
                add_cte(table)
        cte_bodies[cte_name] = body

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
