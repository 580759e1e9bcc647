"""Reference SQL for validating query results against a second engine (DuckDB).

Each package keeps one file per result in its `sql` directory. A file may select from the dependencies listed in its
`-- uses:` line; `SqlDefinitions.sql` prepends them as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the SQL files in the library and in `extra_dirs`, keyed by name."""

    def __init__(self, *extra_dirs: Path):
        sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
        self._files = {
            file.stem: file for sql_dir in sql_dirs for file in sql_dir.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str, **overrides: str) -> str:
        """Build a self-contained query for `name`. `overrides` maps table names to queries that replace them."""
        ctes = {**overrides, **self._with_needs(name)}
        cte_sql = ",\n".join(
            f"{cte_name} AS (\n{body.strip()}\n)" for cte_name, body in ctes.items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM {name}"

    def _with_needs(self, name: str) -> dict[str, str]:
        query = self._files[name].read_text(encoding="utf-8")
        dependencies = [
            dep.strip()
            for line in _USES_PATTERN.findall(query)
            for dep in line.split(",")
        ]
        return {
            cte_name: body
            for dep in dependencies
            for cte_name, body in self._with_needs(dep).items()
        } | {name: query}
