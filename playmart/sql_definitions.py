"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each statement is stored in the `sql` folder next to its query and is named after it. It documents what the query
returns, and the tests compare the two. `{star}` and `{delivery}` in a statement are placeholders for shared CTEs.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def _read_sql(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8").strip()


def expand_shared_ctes(statement: str) -> str:
    """Replace the placeholders in a statement with the shared CTEs."""
    return re.sub(
        r"\{(star|delivery)\}",
        lambda match: _read_sql("playmart.star", f"{match[1]}_relations"),
        statement,
    )


def sql_definition(query: Callable) -> str:
    """Return the reference SQL for a query function. It reads from views named after the dataset's inputs."""
    return expand_shared_ctes(
        _read_sql(query.__module__.rpartition(".")[0], query.__name__)
    )
