"""DuckDB reference statements that define each query's expected result independently of Spark.

A statement references the input tables by name. It can declare dependencies on other statements
in its first line, for example ``-- uses: scored_hits, daily_prices``.
"""

import functools
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def build_statement(name: str) -> str:
    """Build the named statement, including all its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_find_sql_files()[cte_name].read_text('utf-8')})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _find_sql_files()[name].read_text("utf-8").partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    all_deps = [
        dep
        for direct_dep in direct_deps
        for dep in _resolve_dependencies(direct_dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
