"""DuckDB reference SQL that the tests use to cross-check query results.

Statements live in the ``sql`` folder next to each query's code and favour clarity over speed.
Each declares the statements it reads as tables in its first line. For example, in

    -- uses: spells, new_series = monthly_attrition(roster_upsert)

the second entry is ``monthly_attrition`` with ``roster_upsert`` substituted for the raw roster.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_USES_LINE = re.compile(r"-- uses: (.*)")
_USE = re.compile(r"(\w+)(?: = (\w+)\((\w+)\))?")


class SqlStatementRegistry:
    """Registry of SQL statements from this library and from packages in any additional folders."""

    def __init__(self, extra_dirs: Iterable[Path] = ()):
        roots = [Path(__file__).parent, *extra_dirs]
        self._files = {
            path.stem: path for root in roots for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        """Return the statement with its dependencies as CTEs, ready to run on input table views."""
        return self._compose(name, {})

    def _compose(self, name: str, ctes: dict[str, str]) -> str:
        self._gather(name, ctes)
        definitions = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
        )
        return f"WITH {definitions}\nSELECT * FROM {name}\n"

    def _gather(self, name: str, ctes: dict[str, str]) -> None:
        sql = self._files[name].read_text(encoding="utf-8")
        for cte_name, statement, roster_table in _USE.findall(
            " ".join(_USES_LINE.findall(sql))
        ):
            dependency = roster_table or cte_name
            if dependency in self and dependency not in ctes:
                self._gather(dependency, ctes)
            if statement:
                ctes[cte_name] = self._compose(
                    statement, {"raw_employees": f"FROM {roster_table}\n"}
                )
        ctes[name] = sql
