"""Reference implementations of the jobs in DuckDB SQL, over views of the input tables.

The queries favour clarity over speed and share no logic with the Spark code, so tests can
cross-check the two implementations. Each file contains one SELECT, is named for what it computes,
and may reference other files by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

from weatherframe.catalog import FIELDS, SUN_TIME_FIELDS


def _field_catalog_sql() -> str:
    rows = ", ".join(
        f"('{interval}', {list(field_names)})"
        for interval, field_names in FIELDS.items()
    )
    return f"SELECT * FROM (VALUES {rows}) AS catalog(interval_name, fields)"


def _named_fields_sql(interval: str) -> str:
    """Build a query for an interval's time steps, with one column per catalog field."""
    columns = ", ".join(
        f"field_values[{position}]::{'BIGINT' if name in SUN_TIME_FIELDS else 'DOUBLE'} AS {name}"
        for position, name in enumerate(FIELDS[interval], 1)
    )
    return (
        f"SELECT * EXCLUDE (interval_name, field_values), {columns} "
        f"FROM block_steps WHERE interval_name = '{interval}'"
    )


@cache
def _queries_by_name() -> dict[str, str]:
    file_queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    generated_queries = {
        f"{interval}_steps": _named_fields_sql(interval) for interval in FIELDS
    }
    return file_queries | generated_queries | {"field_catalog": _field_catalog_sql()}


def names() -> set[str]:
    """Return the query names accepted by :func:`build_statement`: job results and shared CTEs."""
    return set(_queries_by_name())


def _query_dependencies(name: str) -> list[str]:
    return sorted(
        set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", _queries_by_name()[name])) & names()
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies as common table expressions."""
    dependencies, pending = {}, [name]
    while pending:
        query_name = pending.pop()
        dependencies[query_name] = _query_dependencies(query_name)
        pending += [
            source for source in dependencies[query_name] if source not in dependencies
        ]
    topological_order = TopologicalSorter(dependencies).static_order()
    ctes = (
        f"{query_name} AS (\n{_queries_by_name()[query_name]})"
        for query_name in topological_order
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
