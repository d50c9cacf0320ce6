"""Quoting helpers for building expressions as SQL strings.

An expression over a hundred columns takes one JVM call as a SQL string, but thousands through the Column API.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(candidate: str, existing_columns: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it has no case-insensitive collision with ``existing_columns``."""
    lowercase_names = {name.lower() for name in existing_columns}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal from strings, such as column names."""
    return expr(f"array({', '.join(map(text_literal, values))})").cast("array<string>")


def array_of(columns: Iterable[str], data_type: str) -> Column:
    """Cast ``columns`` to ``data_type`` and combine them into an array."""
    values = ", ".join(f"CAST({quoted(name)} AS {data_type})" for name in columns)
    return expr(f"array({values})").cast(f"array<{data_type}>")
