"""DuckDB SQL equivalents of selected corpus jobs, run against the same tables."""

from importlib.resources import files


def read_statement(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text()
