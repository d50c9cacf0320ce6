"""DuckDB SQL equivalents of the jobs in ``profiling``."""

from lendmill.plans.common_sql import FINISHED, IS_BAD, unpivot, month, number, texts
from lendmill.schema import FLOAT_COLUMNS, INT_COLUMNS

LOAN_STATUS_COUNTS = f"""
    SELECT loan_status, count(*) AS n_rows,
        CASE WHEN loan_status IS NULL OR loan_status IN ('Current', 'Oct-2015') THEN 'excluded'
            WHEN {IS_BAD} THEN 'bad loan' ELSE 'good loan' END AS treatment,
        row_number() OVER (ORDER BY count(*) DESC, loan_status NULLS LAST)::int AS count_rank
    FROM accepted_loans GROUP BY loan_status"""

NULL_PROFILE_BY_YEAR = f"""
    WITH dated AS (SELECT year({month("issue_d")})::int AS issue_year, * FROM accepted_loans)
    SELECT issue_year, column_name, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS null_count,
        null_count / n_rows AS null_ratio
    FROM {unpivot("dated", "COLUMNS(* EXCLUDE (issue_year))")} GROUP BY issue_year, column_name"""

CONVERSION_LOSS_AUDIT = f"""
    WITH targets AS (
        SELECT unnest([{texts(FLOAT_COLUMNS)}]) AS column_name, 'float' AS target_type
        UNION ALL SELECT unnest([{texts(INT_COLUMNS)}]), 'int'),
    judged AS (
        SELECT column_name, value, CASE WHEN value IS NULL THEN 'null'
            WHEN target_type = 'float' AND {number("value", "float")} IS NOT NULL THEN 'exact'
            WHEN target_type = 'int' AND {number("value", "int")} = {number("value")} THEN 'exact'
            WHEN target_type = 'int' AND {number("value", "int")} IS NOT NULL THEN 'truncated'
            ELSE 'invalid' END AS fate
        FROM {unpivot("accepted_loans")} JOIN targets USING (column_name))
    SELECT t.column_name, target_type, count(*) FILTER (fate = 'null') AS n_null,
        count(*) FILTER (fate IN ('exact', 'truncated')) AS n_valid, count(*) FILTER (fate = 'invalid') AS n_invalid,
        count(*) FILTER (fate = 'truncated') AS n_truncated,
        (SELECT i.value FROM judged i WHERE i.column_name = t.column_name AND i.fate = 'invalid'
            GROUP BY i.value ORDER BY count(*) DESC, i.value LIMIT 1) AS commonest_invalid
    FROM targets t LEFT JOIN judged j USING (column_name) GROUP BY t.column_name, target_type"""

COLUMN_CARDINALITY = f"""
    SELECT column_name, count(occurs) AS n_distinct, count(occurs) > count(value) AS has_null,
        CASE WHEN n_distinct <= 1 THEN 'constant' WHEN n_distinct = 2 THEN 'binary' ELSE 'multi' END AS kind
    FROM (DESCRIBE accepted_loans)
    LEFT JOIN (SELECT DISTINCT column_name, value, true AS occurs FROM {unpivot(FINISHED)}) USING (column_name)
    GROUP BY column_name"""
