"""Reference implementations of the jobs in plain DuckDB SQL.

The statements live in the ``sql`` folders next to the jobs and are used to validate them on small
datasets. They favor clarity, using brute force where that is clearest. Each may select from the
source tables and from other statements by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    sql_paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_paths}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, then ``name`` itself."""
    tokens = re.findall(r"\w+", re.sub(r"--.*|'[^'\n]*'", "", _load_statements()[name]))
    references = (
        token
        for token in dict.fromkeys(tokens)
        if token in _load_statements() and token != name
    )
    return list(
        dict.fromkeys(
            [*(dep for ref in references for dep in _resolve_dependencies(ref)), name]
        )
    )


def has_statement(name: str) -> bool:
    return name in _load_statements()


def build_statement(name: str) -> str:
    """Build a self-contained query over the source tables, with dependencies as CTEs."""
    ctes = (
        f"{dep} AS MATERIALIZED (\n{_load_statements()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
