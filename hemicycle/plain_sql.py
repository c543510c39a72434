"""DuckDB SQL reference implementations of the named queries, used to verify their results.

Each package stores its statements in `sql/`, one file per result. A statement declares its
dependencies in `-- uses:` lines.
"""

from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    return name in _FILES


def statement(name: str) -> str:
    """Build the SQL for `name` over the input table views, inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = _FILES[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split():
                    add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
