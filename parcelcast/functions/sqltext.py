"""Helpers for composing Spark SQL expressions.

Wide tables need hundreds of expressions per projection. A SQL string costs one JVM call, whereas
the equivalent chain of ``Column`` methods costs dozens.
"""

from __future__ import annotations

import datetime
import json
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape "$" because Spark applies variable substitution to "${...}", even inside quotes.
_STRING_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def backticked(name: str) -> str:
    """Escape a column name that may contain dots or backticks, for APIs that take names, not SQL."""
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> str:
    """Quote any column name as a SQL identifier, including names derived from the data."""
    return (
        f"IDENTIFIER({literal(backticked(name))})" if "${" in name else backticked(name)
    )


def quoted_list(names: Iterable[str]) -> str:
    """Format column names as comma-separated SQL identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: str | int | float | datetime.date | None) -> str:
    """Format a Python scalar as a SQL literal. Floats become doubles and datetimes ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def literal_list(values: Iterable) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def constant_literal(collection: list | dict, data_type: str) -> str:
    """Build a constant array or map that is a single query plan node regardless of its size."""
    return f"from_json({literal(json.dumps(collection))}, '{data_type}')"


def double_array(values: Iterable[float]) -> str:
    """Build a constant ``array<double>``."""
    return constant_literal([float(value) for value in values], "array<double>")


def partition_clause(partition_cols: Iterable[str]) -> str:
    """Build a window's ``PARTITION BY`` clause, or an empty string if there are no columns."""
    columns = quoted_list(partition_cols)
    return f"PARTITION BY {columns}" if columns else ""


def aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Build aliased columns from ``name: SQL`` pairs for ``select`` and ``agg``."""
    exprs_by_alias = {**(expressions or {}), **named_exprs}
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in exprs_by_alias.items()]
