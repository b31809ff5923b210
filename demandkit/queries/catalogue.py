"""Look up queries and their SQL equivalents by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

_QUERIES_DIR = Path(__file__).parent


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every query exported through ``__all__`` by this package's modules, keyed by name."""
    module_infos = pkgutil.walk_packages([str(_QUERIES_DIR)], f"{__package__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _QUERIES_DIR.rglob("*.sql")}


def expand_sql(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the contents of ``name.sql`` as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"({equivalent_sql(name)})" for name in template.get_identifiers()}
    )


def has_equivalent_sql(name: str) -> bool:
    """Return whether the query has a SQL equivalent. Queries based on estimates or trained models do not."""
    return name in _find_sql_files()


def equivalent_sql(name: str) -> str:
    """Return the query's equivalent DuckDB SQL, which reads from views named after the tables."""
    return expand_sql(_find_sql_files()[name].read_text(encoding="utf-8"))
