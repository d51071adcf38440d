"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries are unoptimized, using global sorts and step-by-step recursion, and are meant for
verifying the jobs on small datasets. Each job module has its own directory. A file can reference
another file's result by file name, and ``$name`` inlines one of the ``fragments``.
"""

import re
from functools import cache
from importlib.resources import files

_FRAGMENT_PATTERN = re.compile(r"\$(\w+)")
_SOURCE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _texts() -> dict[str, str]:
    sql_dirs = [entry for entry in files(__name__).iterdir() if entry.is_dir()]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


def _expand_fragments(name: str) -> str:
    return _FRAGMENT_PATTERN.sub(
        lambda match: _expand_fragments(match[1]), _texts()[name]
    )


def list_statement_names() -> set[str]:
    """Return the names of all SQL files, without the extension."""
    return set(_texts())


def build_statement(name: str) -> str:
    """Build the query for ``name.sql``, with all its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _expand_fragments(cte_name)
        for dependency in _SOURCE_NAME_PATTERN.findall(sql):
            if dependency in _texts() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
