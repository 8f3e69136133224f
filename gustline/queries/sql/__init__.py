"""DuckDB SQL reference implementations of the queries, written for clarity rather than scale.

Each file contains one SELECT that can reference archive tables and other SQL files by name.
"""

import re
from collections.abc import Collection
from importlib.resources import files

_SQL_BY_NAME = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}


def names() -> list[str]:
    return sorted(_SQL_BY_NAME)


def _resolve_dependencies(name: str, exclude: Collection[str]) -> list[str]:
    refs = re.findall(r"\b(?:FROM|JOIN) (\w+)", _SQL_BY_NAME[name])
    refs = [ref for ref in refs if ref in _SQL_BY_NAME and ref not in exclude]
    return list(
        dict.fromkeys(
            [
                *(dep for ref in refs for dep in _resolve_dependencies(ref, exclude)),
                name,
            ]
        )
    )


def statement(name: str, exclude: Collection[str] = ()) -> str:
    """Build the SQL statement for `name`, with a CTE for each dependency not in `exclude`."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_SQL_BY_NAME[dep]})"
        for dep in _resolve_dependencies(name, exclude)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
