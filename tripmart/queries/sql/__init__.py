"""DuckDB reference SQL for the expected query results, run against views named after the input tables.

Each ``.sql`` file defines the relation of the same name and may reference relations defined in other files.
"""

import re
from importlib import resources

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_expected_sql(name: str) -> str:
    """Build a self-contained query for a relation, including its dependencies as CTEs."""
    cte_sql = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in _resolve_ctes(name).items()
    )
    return f"WITH RECURSIVE {cte_sql}\nSELECT * FROM {name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    sql_dir = resources.files(__name__)
    sql = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = {}
    for relation in _RELATION_PATTERN.findall(sql):
        if relation != name and (sql_dir / f"{relation}.sql").is_file():
            dependencies |= _resolve_ctes(relation)
    return dependencies | {name: sql}
