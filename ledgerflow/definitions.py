"""Reference definitions of the queries in DuckDB SQL.

Each package stores them in its ``sql`` directory, one file per relation. They favor clarity over
speed, reference each other by name, and provide the expected results for testing the Spark jobs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the SQL of every definition, keyed by relation name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    referenced = re.findall(r"\b(?:FROM|JOIN) (\w+)", statements()[name])
    direct_deps = [relation for relation in referenced if relation in statements()]
    return list(
        dict.fromkeys(
            relation
            for dep in direct_deps
            for relation in [*resolve_dependencies(dep), dep]
        )
    )


def build_standalone_sql(name: str) -> str:
    """Inline a definition's dependencies as CTEs so that it reads only the input tables."""
    ctes = [
        f"{relation} AS (\n{statements()[relation]})"
        for relation in [*resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
