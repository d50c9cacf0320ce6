"""DuckDB SQL reference queries for the jobs in ``scoring``."""

from lendmill.plans.common_sql import (
    CURRENT_MODEL,
    MESSAGES,
    SCORABLE,
    SCORES,
    format_each,
)
from lendmill.schema import FEATURES

SCORE_PORTFOLIO = f"SELECT id, margin, probability, prediction FROM {SCORES}"

LOOKUP_POLLED_LOANS = (
    "SELECT * FROM loan_data WHERE id IN (SELECT loan_id FROM polled_ids)"
)

SERVING_FEATURE_VECTORS = f"""
    SELECT run_at, id, [{format_each("{0}::double", FEATURES)},
        (term IS NOT DISTINCT FROM (SELECT term_a FROM {CURRENT_MODEL}))::double,
        (term IS NOT DISTINCT FROM (SELECT term_b FROM {CURRENT_MODEL}))::double] AS features, loan_describe_int
    FROM (SELECT DISTINCT * FROM polled_ids) JOIN loan_data ON id = loan_id WHERE {SCORABLE}"""

SCORE_REQUEST_BATCH = f"""
    SELECT id AS loan_data_id, probability, prediction FROM {SCORES}
    WHERE margin IS NOT NULL AND id IN (SELECT loan_id FROM {MESSAGES})"""

APPEND_PREDICTIONS = f"""
    SELECT * FROM pred_loan_data
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM pred_loan_data) + row_number() OVER (ORDER BY id), id,
        CASE WHEN prediction = 1 THEN '1.0' ELSE '0.0' END, TIMESTAMPTZ '2025-11-15 00:00:00+00'
    FROM {SCORES} s WHERE margin IS NOT NULL AND NOT EXISTS (SELECT * FROM pred_loan_data WHERE loan_data_id = s.id)"""

BACKFILL_LOST_PREDICTIONS = f"""
    SELECT run_at, loan_id, prediction FROM (SELECT DISTINCT * FROM polled_ids) JOIN {SCORES} ON id = loan_id
    WHERE NOT EXISTS (
        SELECT * FROM pred_loan_data
        WHERE loan_data_id = loan_id AND created_at >= run_at AND created_at < run_at + INTERVAL 10 MINUTE)"""
