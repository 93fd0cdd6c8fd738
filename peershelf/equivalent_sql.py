"""Reference implementation of the jobs in plain DuckDB SQL, using the default rules.

Each `.sql` file in the package defines one relation, named after the file, over the warehouse tables and the
relations in its `-- uses:` line. The SQL is not optimized for scale, so it serves as a readable specification
and an independent check. Peer-stage relations cover all periods; `build_selection_sql` can filter to one.
"""

import re
from datetime import date
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the SQL of every relation, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def resolve_dependencies(sql: str) -> list[str]:
    """Return the transitive dependencies of `sql` in topological order."""
    direct_deps = [
        name
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*resolve_dependencies(definitions()[name]), name]
        )
    )


def selection(name: str, period: date | None = None) -> str:
    """Build a SELECT for a relation. If `period` is given, filter to it and drop the period column."""
    if period is None:
        return f"-- uses: {name}\nSELECT * FROM {name}"
    return f"-- uses: {name}\nSELECT * EXCLUDE (period_start) FROM {name} WHERE period_start = DATE '{period}'"


def build_standalone_sql(sql: str) -> str:
    """Inline the dependencies of `sql` as CTEs, producing one statement that reads only the warehouse tables."""
    ctes = [
        f"{name} AS (\n{definitions()[name]})" for name in resolve_dependencies(sql)
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{sql}\n)"])
        + "\nSELECT * FROM result"
    )


def build_selection_sql(name: str, period: date | None = None) -> str:
    """Build the standalone SQL for a `selection`."""
    return build_standalone_sql(selection(name, period))
