"""Reference SQL (DuckDB dialect) that the tests use to validate the results of the Spark queries.

Each file in `sql/` selects from the season's tables and from the dependencies listed in its `uses` line.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent / "sql"
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def defined_names() -> list[str]:
    """Return the names of all SQL definitions, both queries and shared intermediate steps."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a definition and its transitive dependencies, keyed by name in topological order."""
    sql = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8").strip()
    ctes: dict[str, str] = {}
    for dependencies in _USES.findall(sql):
        for dependency in dependencies.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement that computes the named result from the season's tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
