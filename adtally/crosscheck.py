"""Reference SQL for cross-checking query results with DuckDB on a sample of the data.

Each statement is stored in the ``sql`` folder next to its query's code and declares its dependencies in a
``-- uses:`` line.
"""

import re
from collections.abc import Sequence
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def find_sql_files(extra_dirs: Sequence[Path] = ()) -> dict[str, Path]:
    return {
        path.stem: path
        for directory in (PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def build_standalone_sql(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Return the named statement with its dependencies inlined as CTEs, so it reads only the input tables."""
    sql_files = find_sql_files(extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
