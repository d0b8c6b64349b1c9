"""Unoptimised DuckDB reference queries for the jobs that have exactly defined results.

The queries read the input tables as views of the same names. The tests compare job output against them.
A file's `-- uses:` header lists the other queries that it depends on.
"""

import re
from importlib import resources


def names() -> list[str]:
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_text(cte)})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    header = re.search(r"^-- uses: (.+)$", _text(name), re.MULTILINE)
    dependencies = header[1].split(", ") if header else []
    return [
        cte for dependency in dependencies for cte in _resolve_dependencies(dependency)
    ] + [name]
