"""DuckDB reference queries for validating job results against a second engine.

Each query lives in `<package>/sql/<name>.sql` and is written for clarity rather than scale. It reads a data folder's
tables by name and can declare dependencies on other queries in a first-line header, `-- uses: a, b`.
A `{name}` placeholder inlines another query so that it can run on different input rows.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PREFIX = "-- uses:"
_INCLUDE_PATTERN = re.compile(r"\{([a-z]\w*)\}")


def build_query(name: str, *extra_roots: Path) -> str:
    """Build a self-contained version of the named query, with its dependencies as common table expressions."""
    sql_files = {
        path.stem: path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        sql = sql_files[query_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            header, _, sql = sql.partition("\n")
            for dependency in header.removeprefix(_USES_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(
            query_name,
            _INCLUDE_PATTERN.sub(
                lambda match: build_query(match[1], *extra_roots), sql
            ),
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
