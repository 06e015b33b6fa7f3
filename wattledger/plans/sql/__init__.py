"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

These statements favour clarity over performance and share no logic with the Spark code, which the
tests compare against them. A file declares its dependencies on other files in
`-- uses:` lines.
"""

import re
from importlib import resources


def statement(name: str) -> str:
    """Return the statement in `<name>.sql`, with its dependencies prepended as CTEs."""
    ctes = [f"{dep} AS (\n{_text(dep)})" for dep in _dependencies(name)]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{_text(name)})"
        if ctes
        else _text(name)
    )


def has_sql_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _dependencies(name: str) -> list[str]:
    declarations = re.findall(r"^-- uses: (.+)$", _text(name), re.MULTILINE)
    direct_deps = [dep for line in declarations for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            item for dep in direct_deps for item in (*_dependencies(dep), dep)
        )
    )
