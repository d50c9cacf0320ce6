"""DuckDB SQL reference queries for the jobs in ``cleaning``."""

from lendmill.plans.common_sql import (
    CLEANED_TABLE,
    CLEANING_CTES,
    EMP_YEARS,
    FILLED,
    FINISHED,
    LABELLED,
    LIMIT_PREDICATES,
    OUTLIER_LIMITS,
    PERIOD,
    unpivot,
    format_each,
    month,
    number,
)
from lendmill.schema import FEATURES, MONTH_COLUMNS, NUMBER_TYPES

LABEL_FINISHED_LOANS = (
    f"SELECT id, loan_status, loan_describe_int, loan_describe FROM {LABELLED}"
)

DROP_SPARSE_COLUMNS = f"""
    SELECT column_name, coalesce(n_null, 0) AS null_count, n_null / n_rows AS null_ratio,
        coalesce(5 * n_null > n_rows, false) AS dropped
    FROM (DESCRIBE accepted_loans) LEFT JOIN (
        SELECT column_name, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null
        FROM {unpivot(FINISHED)} GROUP BY column_name) USING (column_name)"""

MAP_EMPLOYMENT_AND_REGION = f"""
    SELECT id, emp_length, addr_state, {EMP_YEARS} AS emp_years, trunc(emp_years)::int AS emp_length_int, region
    FROM accepted_loans LEFT JOIN state_regions USING (addr_state)"""

_MONTHS = ", ".join(f"{month(name)} AS {name}" for name in MONTH_COLUMNS)

PARSE_LOAN_MONTHS = (
    f"SELECT *, {PERIOD} AS period FROM (SELECT id, {_MONTHS} FROM accepted_loans)"
)

FILL_EMPLOYMENT_MEDIAN = f"""
    SELECT id, region, emp_length_int, emp_length_int IS DISTINCT FROM own_years AS was_filled FROM {FILLED}"""

FILL_LAST_PAYMENT_MODE = f"""
    SELECT id, region, last_pymnt_d, last_pymnt_d IS DISTINCT FROM own_last_pymnt_d AS was_filled FROM {FILLED}"""

DROP_INCOMPLETE_LOANS = f"""
    SELECT * FROM loan_data WHERE COLUMNS(*) IS NOT NULL AND {format_each("NOT isnan({0}::double)", FEATURES, " AND ")}"""

_LIMITED_COLUMNS = ", ".join(
    f"{number(name, NUMBER_TYPES[name])} AS {name}" for name in OUTLIER_LIMITS
)

FILTER_OUTLIERS = f"SELECT id, {_LIMITED_COLUMNS} FROM accepted_loans WHERE {' AND '.join(LIMIT_PREDICATES)}"

_LIMIT_STEPS = " UNION ALL ".join(
    f"SELECT {3 + n_limits}, '{name}', count(*) FROM complete WHERE {' AND '.join(LIMIT_PREDICATES[:n_limits])}"
    for n_limits, name in enumerate(OUTLIER_LIMITS, start=1)
)

CLEANING_FUNNEL = f"""
    WITH {CLEANING_CTES}
    SELECT *, coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_removed FROM (
        SELECT 1 AS step_no, 'raw' AS step, count(*) AS rows_left FROM accepted_loans
        UNION ALL SELECT 2, 'status', count(*) FROM filled
        UNION ALL SELECT 3, 'complete', count(*) FROM complete
        UNION ALL {_LIMIT_STEPS})"""

CLEAN_ACCEPTED_LOANS = f"WITH {CLEANING_CTES} SELECT * FROM {CLEANED_TABLE}"

PUBLISH_PERIOD_TABLES = f"""
    WITH {CLEANING_CTES}
    SELECT {PERIOD} AS period, * FROM (SELECT * REPLACE ({month("issue_d")} AS issue_d) FROM {CLEANED_TABLE})
    WHERE issue_d IS NOT NULL"""
