"""DuckDB SQL equivalents of the jobs in ``loading``."""

from lendmill.plans.common_sql import (
    CLEANED_TABLE,
    CLEANING_CTES,
    unpivot,
    format_each,
    month,
)
from lendmill.schema import ATTRIBUTES, CLEANED_COLUMNS, FEATURES, INT_COLUMNS, LABEL

_INTEGERS = [LABEL, *[name for name in FEATURES if name in INT_COLUMNS]]
_DOUBLES = [name for name in FEATURES if name not in INT_COLUMNS]
_NAN_TO_NULL = format_each(
    "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", (LABEL, *FEATURES)
)

_VALIDATED_INSERTS = f"""(
    SELECT *, CASE WHEN {format_each("length({0}) > 255", ("region", *ATTRIBUTES), " OR ")} THEN 'too_long'
        WHEN {format_each("{0} <> trunc({0}) OR {0} NOT BETWEEN -2147483648 AND 2147483647", _INTEGERS, " OR ")}
        THEN 'bad_integer' END AS problem
    FROM (SELECT * REPLACE ({_NAN_TO_NULL}) FROM loan_inserts))"""

LOAD_LOAN_DATA = f"""
    WITH checked AS {_VALIDATED_INSERTS},
    judged AS (
        SELECT row_no, id, CASE WHEN problem IS NOT NULL THEN problem
            WHEN id IN (SELECT id FROM loan_data) OR EXISTS (
                SELECT * FROM checked e WHERE e.id = c.id AND e.row_no < c.row_no AND e.problem IS NULL)
            THEN 'duplicate_id' ELSE 'inserted' END AS outcome
        FROM checked c)
    SELECT row_no, CASE WHEN id IS NULL AND outcome = 'inserted'
        THEN (SELECT coalesce(max(id), 0) FROM (SELECT id FROM loan_data UNION ALL SELECT id FROM loan_inserts))
            + row_number() OVER (PARTITION BY id, outcome ORDER BY row_no)
        ELSE id END AS id, outcome
    FROM judged"""

MERGE_LOAN_CORRECTIONS = f"""
    WITH winners AS (
        SELECT * EXCLUDE (row_no, problem) FROM {_VALIDATED_INSERTS} WHERE problem IS NULL AND id IS NOT NULL
        QUALIFY row_no = max(row_no) OVER (PARTITION BY id))
    SELECT *, 'kept' AS merge_action FROM loan_data WHERE id NOT IN (SELECT id FROM winners)
    UNION ALL
    SELECT * REPLACE ({format_each("{0}::int AS {0}", _INTEGERS)}),
        CASE WHEN id IN (SELECT id FROM loan_data) THEN 'updated' ELSE 'inserted' END
    FROM winners"""

LOAD_CLEANED_LOANS = f"""
    WITH {CLEANING_CTES}
    SELECT (SELECT coalesce(max(id), 0) FROM loan_data)
        + row_number() OVER (ORDER BY issue_d, {", ".join(CLEANED_COLUMNS)}) AS id, *
    FROM (
        SELECT * REPLACE ({month("issue_d")} AS issue_d, {format_each("{0}::varchar::double AS {0}", _DOUBLES)})
        FROM {CLEANED_TABLE})
    WHERE issue_d > DATE '2017-12-01'"""


def _table_definition(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name,
            CASE column_type WHEN 'DOUBLE' THEN 'DOUBLE PRECISION' WHEN 'VARCHAR' THEN 'VARCHAR(255)'
                ELSE split_part(column_type, ' ', 1) END AS sql_type,
            column_name = 'id' AS primary_key, column_name <> 'id' AS nullable,
            CASE column_name WHEN 'id' THEN 'generated' WHEN 'created_at' THEN 'now' END AS default_value,
            CASE WHEN column_name = 'id' THEN (SELECT coalesce(max(id), 0) + 1 FROM {table}) END AS next_id,
            count(value) AS n_values,
            CASE WHEN column_type = 'VARCHAR' THEN max(length(value))::int END AS longest_text,
            CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (length(value) > 255) END AS n_too_long
        FROM (DESCRIBE {table}) LEFT JOIN {unpivot(f"(SELECT COLUMNS(*)::varchar FROM {table})")} USING (column_name)
        GROUP BY column_name, column_type"""


DEFINE_DATABASE_TABLES = (
    f"{_table_definition('loan_data')} UNION ALL {_table_definition('pred_loan_data')}"
)
