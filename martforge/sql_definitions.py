"""Reference implementations of the queries in plain DuckDB SQL, used to verify results independently.

A query's SQL lives in ``sql/<query name>.sql`` next to its module. A file can declare dependencies
with a ``-- uses: first, second`` line; these are prepended as common table expressions (CTEs).
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE = Path(__file__).parent


def has_sql(query: Callable) -> bool:
    """Return whether the query has a SQL definition of its full result."""
    return _sql_path_for_query(query).exists()


def sql_for_query(query: Callable) -> str:
    """Build a self-contained SQL statement that computes the query's result from the ``raw_`` tables."""
    return _build_statement(_sql_path_for_query(query))


def sql_for_name(name: str) -> str:
    """Like ``sql_for_query``, but look up any of the package's SQL files by name."""
    return _build_statement(_sql_path_for_name(name))


def _sql_path_for_query(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def _sql_path_for_name(name: str) -> Path:
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path


def _build_statement(path: Path) -> str:
    cte_bodies: dict[str, str] = {}

    def add_cte(sql_path: Path) -> None:
        sql = sql_path.read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in dependencies.split(", "):
                if name not in cte_bodies:
                    add_cte(_sql_path_for_name(name))
        cte_bodies[sql_path.stem] = sql

    add_cte(path)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in cte_bodies.items())
    return f"WITH {ctes}\nSELECT * FROM {path.stem}"
