"""Reference SQL statements that define each query's results independently of its Spark plan.

Each package stores them in its ``sql`` directory, in the DuckDB dialect, over the archive tables.
The tests compare every query with its statement. A statement can read other statements as tables
by declaring them as dependencies in a ``-- uses: first, second`` line. With ``first as other``,
``first`` overrides ``other`` wherever subsequent statements reference it.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    return {file.stem for file in _PACKAGE_DIR.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Return the named statement as self-contained SQL, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(statement_name: str, cte_name: str) -> None:
        (file,) = _PACKAGE_DIR.glob(f"*/sql/{statement_name}.sql")
        sql = file.read_text(encoding="utf-8")
        for dependency in (
            entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
        ):
            source, _, alias = dependency.partition(" as ")
            if (alias or source) not in ctes:
                collect_ctes(source, alias or source)
        ctes[cte_name] = sql

    collect_ctes(name, name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
