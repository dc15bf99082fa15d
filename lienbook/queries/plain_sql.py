"""Reference implementations of the queries in DuckDB SQL over the staged tables, used by tests to check Spark results.

Each ``sql/<name>.sql`` file contains one statement. A ``-- needs: a, b as c`` comment declares the other files it
reads as tables; ``b as c`` substitutes file ``b`` for table ``c``, including in all dependencies listed after it.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def statement(name: str, *extra_folders: Path, **overrides: str) -> str:
    """Build the named SQL statement with its dependencies as CTEs. ``overrides`` maps table names to SQL files."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, table: str) -> None:
        if table in ctes:
            return
        [path] = [
            path
            for folder in (SQL_FOLDER, *extra_folders)
            for path in folder.glob(f"{file_stem}.sql")
        ]
        sql = path.read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- needs: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                dependency_stem, _, alias = dependency.partition(" as ")
                add_cte(dependency_stem, alias or dependency_stem)
        ctes[table] = sql

    for table, file_stem in {**overrides, name: name}.items():
        add_cte(file_stem, table)
    definitions = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
