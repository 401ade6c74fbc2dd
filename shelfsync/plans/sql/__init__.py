"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Input tables must be registered as views of the same name. A file declares its dependencies in a
`-- uses: a, b` line and queries each one like a table. In that line, `a as c` aliases table `a` as `c`.
"""

from __future__ import annotations

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load a SQL file and its transitive dependencies in topological order, keyed by name."""
    if " as " in name:
        table, alias = name.split(" as ")
        return {alias: f"FROM {table}\n"}
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                ctes |= _load_with_dependencies(dependency.strip())
    return ctes | {name: sql}


def has_statement(name: str) -> bool:
    """Return whether the file `NAME.sql` exists."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Return `NAME.sql` as a self-contained statement with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
