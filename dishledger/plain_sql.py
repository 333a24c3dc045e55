"""Reference implementations of the jobs in plain DuckDB SQL over the feeds, used to verify results in tests.

Each statement is stored in the `sql` folder of the package that contains its job. A statement
can declare dependencies on others with a `-- uses: a, b` line.
"""

import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str, *extra_folders: Path) -> str:
    """Load the statement in `<name>.sql`, prepending its transitive dependencies as CTEs."""
    sql_files = _find_sql_files(Path(__file__).parent, *extra_folders)
    ctes: dict[str, str] = {}

    def add_ctes(cte_names: Iterable[str]) -> None:
        for cte_name in cte_names:
            if cte_name not in ctes:
                sql = sql_files[cte_name].read_text()
                add_ctes(
                    dependency
                    for line in _USES_PATTERN.findall(sql)
                    for dependency in line.split(", ")
                )
                ctes[cte_name] = sql

    add_ctes([name])
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


@cache
def _find_sql_files(*folders: Path) -> dict[str, Path]:
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}
