"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

The statements live in ``sql`` folders next to the jobs and favour clarity over performance, so
they serve both as an exact specification and as an independent check. A statement may select from
the input tables and from other statements, referenced by file name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_definition(name: str) -> bool:
    """Return whether the named job has a SQL definition."""
    return name in _load_sql_statements()


def sql_definition(name: str) -> str:
    """Build a self-contained query for the named job, with its dependencies as CTEs."""
    statements = _load_sql_statements()
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        deps[current] = [ref for ref in table_refs if ref in statements]
        pending += [dep for dep in deps[current] if dep not in deps]
    ctes = (
        f"{cte} AS (\n{statements[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
