"""DuckDB SQL equivalents of the jobs in ``reporting``."""

from lendmill.plans.common_sql import (
    CURRENT_MODEL,
    LATEST_PREDICTIONS,
    SCORABLE,
    unpivot_features,
)

REFRESH_PREDICTION_VIEW = (
    f"SELECT * FROM loan_data LEFT JOIN {LATEST_PREDICTIONS} USING (id)"
)

_LOANS_WITH_DECISIONS = f"""(
    SELECT *, CASE prediction WHEN '1.0' THEN 'approved' WHEN '0.0' THEN 'declined' ELSE 'undecided' END AS decision
    FROM ({REFRESH_PREDICTION_VIEW}))"""

_APPROVAL_AGGREGATES = """count(*) AS n_loans, count(*) FILTER (decision = 'approved') AS approved,
    count(*) FILTER (decision = 'declined') AS declined, count(*) FILTER (decision = 'undecided') AS undecided,
    approved / nullif(approved + declined, 0) AS approval_rate,
    coalesce(sum(loan_amnt) FILTER (decision = 'approved' AND isfinite(loan_amnt)), 0) AS approved_amount"""

APPROVAL_DASHBOARD = f"""
    WITH decided AS {_LOANS_WITH_DECISIONS}
    SELECT 'region' AS dimension, region AS category, {_APPROVAL_AGGREGATES} FROM decided GROUP BY region
    UNION ALL SELECT 'purpose', purpose, {_APPROVAL_AGGREGATES} FROM decided GROUP BY purpose
    UNION ALL SELECT 'term', term, {_APPROVAL_AGGREGATES} FROM decided GROUP BY term
    UNION ALL SELECT 'all', NULL, {_APPROVAL_AGGREGATES} FROM decided"""

APPLICANT_PROFILE_BY_DECISION = f"""
    SELECT decision, column_name AS feature, count(value) AS n_values, avg(value) AS mean,
        stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
    FROM {unpivot_features(_LOANS_WITH_DECISIONS, "decision")} GROUP BY decision, column_name"""

LOGGED_PREDICTION_QUALITY = f"""
    SELECT region, count(*) FILTER (loan_describe_int = 1 AND decision = 'approved') AS good_approved,
        count(*) FILTER (loan_describe_int = 0 AND decision = 'approved') AS bad_approved,
        count(*) FILTER (loan_describe_int = 1 AND decision = 'declined') AS good_declined,
        count(*) FILTER (loan_describe_int = 0 AND decision = 'declined') AS bad_declined,
        (good_approved + bad_declined) / count(*) AS accuracy,
        good_approved / nullif(good_approved + bad_approved, 0) AS precision_good,
        good_approved / nullif(good_approved + good_declined, 0) AS recall_good
    FROM {_LOANS_WITH_DECISIONS} WHERE decision <> 'undecided' AND loan_describe_int IN (0, 1) GROUP BY region"""

DAILY_SCORING_STATS = """
    SELECT scoring_day, count(*) AS n_predictions, count(DISTINCT loan_data_id) AS n_loans,
        count(DISTINCT loan_data_id) FILTER (scoring_day = first_day) AS first_time_loans,
        count(*) FILTER (prediction = '1.0') AS approved, count(*) FILTER (prediction = '0.0') AS declined,
        approved / nullif(approved + declined, 0) AS approval_rate
    FROM (
        SELECT *, min(scoring_day) OVER (PARTITION BY loan_data_id) AS first_day
        FROM (SELECT *, make_timestamp(epoch_us(created_at))::date AS scoring_day FROM pred_loan_data))
    GROUP BY scoring_day"""

PREDICTION_FLIPS = """
    SELECT loan_data_id, count(*) AS n_decisions, count(*) FILTER (flipped) AS n_flips,
        arg_min(prediction, place) AS first_prediction, arg_max(prediction, place) AS last_prediction,
        max(created_at) FILTER (flipped) AS last_flip_at
    FROM (
        SELECT *, row_number() OVER history AS place, prediction <> lag(prediction) OVER history AS flipped
        FROM pred_loan_data WHERE loan_data_id IS NOT NULL AND prediction IN ('1.0', '0.0')
        WINDOW history AS (PARTITION BY loan_data_id ORDER BY created_at NULLS FIRST, id))
    GROUP BY loan_data_id HAVING n_flips > 0"""

SCORING_RUN_REPORT = f"""
    SELECT run_at, count(*) AS ids_read, count(*) - count(DISTINCT loan_id) AS repeated_ids,
        count(DISTINCT loan_id) FILTER (id IS NULL) AS unknown_ids,
        count(DISTINCT id) FILTER (NOT {SCORABLE}) AS unscorable_loans,
        count(DISTINCT id) FILTER ({SCORABLE}) AS scorable_loans
    FROM polled_ids LEFT JOIN loan_data ON id = loan_id GROUP BY run_at"""

TERM_REFIT_AUDIT = f"""
    WITH counts AS (
        SELECT run_at, term, count(DISTINCT id) AS n FROM polled_ids LEFT JOIN loan_data ON id = loan_id
        GROUP BY run_at, term),
    learned AS (
        SELECT run_at, count(term)::int AS n_terms, list(term ORDER BY n DESC, term) FILTER (term IS NOT NULL) AS terms
        FROM counts GROUP BY run_at)
    SELECT run_at, n_terms, terms[1] AS first_term, terms[2] AS second_term,
        CASE WHEN n_terms <> 2 THEN 'wrong_width'
            WHEN terms = (SELECT [term_a, term_b] FROM {CURRENT_MODEL}) THEN 'same'
            WHEN terms = (SELECT [term_b, term_a] FROM {CURRENT_MODEL}) THEN 'swapped'
            ELSE 'other_terms' END AS verdict
    FROM learned"""
