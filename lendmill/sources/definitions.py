"""Relational database DDL for the loan table and the prediction log."""

from collections.abc import Iterator
from typing import NamedTuple

from lendmill.schema import LOAN_DATA, MAX_TEXT_LENGTH, PREDICTION_LOG

TABLES = {"loan_data": LOAN_DATA, "pred_loan_data": PREDICTION_LOG}

SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "string": f"VARCHAR({MAX_TEXT_LENGTH})",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}
DEFAULTS = {"id": "generated", "created_at": "now"}


class ColumnDefinition(NamedTuple):
    column_name: str
    sql_type: str
    primary_key: bool
    nullable: bool
    default_value: str | None


def column_definitions(table: str) -> Iterator[ColumnDefinition]:
    """Yield the column definitions for a table in ``TABLES``, in schema order."""
    for field in TABLES[table]:
        is_key = field.name == "id"
        yield ColumnDefinition(
            field.name,
            SQL_TYPES[field.dataType.simpleString()],
            is_key,
            not is_key,
            DEFAULTS.get(field.name),
        )


def create_table_statement(table: str, next_id: int = 1) -> str:
    """Build the standard SQL ``CREATE TABLE`` for a table in ``TABLES``. The identity column starts at ``next_id``."""
    default_clauses = {
        "generated": f" GENERATED BY DEFAULT AS IDENTITY (START WITH {next_id:d})",
        "now": " DEFAULT CURRENT_TIMESTAMP",
        None: "",
    }
    columns = [
        f"{column.column_name} {column.sql_type}{default_clauses[column.default_value]}{' PRIMARY KEY' * column.primary_key}"
        for column in column_definitions(table)
    ]
    return f"CREATE TABLE {table} (\n    " + ",\n    ".join(columns) + "\n)"
