"""DuckDB SQL reference queries for the jobs in ``exploration``."""

from lendmill.plans.common_sql import (
    CLEANING_CTES,
    FILLED,
    LABELLED,
    PERIOD,
    SCORABLE,
    unpivot,
    unpivot_features,
    month,
    number,
    pearson,
    texts,
)
from lendmill.schema import (
    CATEGORY_COLUMNS,
    FEATURES,
    LABEL,
    NUMBER_TYPES,
    OUTCOME_COLUMNS,
)

_RISK_AGGREGATES = "count(*) AS n_loans, count(*) FILTER (loan_describe_int = 0) AS bad_loans, bad_loans / n_loans AS bad_rate"

PORTFOLIO_RISK_BY_REGION = f"""
    SELECT region, {_RISK_AGGREGATES}, avg({number("loan_amnt")}) AS avg_loan_amnt, avg(emp_length_int) AS avg_emp_length
    FROM {FILLED} GROUP BY region"""

BAD_RATE_BY_VINTAGE = f"""
    SELECT year({month("issue_d")})::int AS issue_year, grade, term, {_RISK_AGGREGATES},
        sum({number("loan_amnt")}) AS loan_amnt_total, avg({number("int_rate")}) AS avg_int_rate
    FROM {LABELLED} GROUP BY issue_year, grade, term"""

_OUTCOMES = ", ".join(f"{number(name)} AS {name}" for name in OUTCOME_COLUMNS)

OUTCOME_LEAKAGE_REPORT = f"""
    WITH amounts AS (
        SELECT loan_describe_int AS good, {_OUTCOMES},
            ({number("l.total_rec_prncp")} = {number("loan_amnt")})::double AS principal_repaid
        FROM {LABELLED} l)
    SELECT measure, count(value) AS n_loans, avg(value) FILTER (good = 1) AS mean_good,
        avg(value) FILTER (good = 0) AS mean_bad, {pearson("value", "good")} AS correlation
    FROM (SELECT unnest([{texts(OUTCOME_COLUMNS)}, 'principal_repaid']) AS measure)
    LEFT JOIN {unpivot("amounts", "COLUMNS(* EXCLUDE (good))")} ON column_name = measure AND value IS NOT NULL
    GROUP BY measure"""

DESCRIBE_CLEANED_LOANS = f"""
    WITH {CLEANING_CTES}
    SELECT column_name, count(value) AS n_values, avg(number) AS mean, stddev_samp(number) AS stddev,
        min(number) AS min_number, max(number) AS max_number,
        min(value) FILTER (NOT is_numeric) AS min_text, max(value) FILTER (NOT is_numeric) AS max_text
    FROM remaining LEFT JOIN cleaned_cells USING (column_name)
    WHERE column_name IN ({texts([*NUMBER_TYPES, *CATEGORY_COLUMNS])}, 'loan_describe_int', 'emp_length_int')
    GROUP BY column_name"""

CLEANED_CATEGORY_COUNTS = f"""
    WITH {CLEANING_CTES}
    SELECT column_name, value AS category, count(*) AS n_loans, count(*) / (SELECT count(*) FROM cleaned) AS share,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::int AS count_rank
    FROM cleaned_cells WHERE column_name IN ({texts(CATEGORY_COLUMNS)}) GROUP BY column_name, value"""

_MATRIX_CELLS = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_loans, {pearson(a, b)} AS correlation FROM taken"
    for a in (*FEATURES, LABEL)
    for b in (*FEATURES, LABEL)
)

FEATURE_CORRELATION_MATRIX = f"""
    WITH taken AS MATERIALIZED (SELECT * FROM loan_data WHERE loan_describe_int IN (0, 1) AND {SCORABLE})
    {_MATRIX_CELLS}"""

PERIOD_FEATURE_SUMMARY = f"""
    SELECT period, column_name AS feature, count(value) AS n_values, count(*) - count(value) AS n_missing,
        avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
        quantile_disc(value, 0.5) AS median, max(value) AS max_value
    FROM {unpivot_features("loan_data", PERIOD + " AS period")} WHERE period IS NOT NULL GROUP BY period, column_name"""
