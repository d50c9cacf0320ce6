"""DuckDB SQL reference queries for the jobs in ``evaluation``."""

from lendmill.plans.common_sql import PERIOD, SCORES, SCORES_BY_MODEL

_IS_EVALUABLE = "loan_describe_int IN (0, 1) AND margin IS NOT NULL"


def rank_sum_auc(scores: str, group: str) -> str:
    """Build SQL that counts good and bad loans per ``group`` and derives ROC AUC from the good loans' mean rank."""
    return f"""(
        SELECT {group}, count(*) FILTER (loan_describe_int = 1) AS good_loans,
            count(*) FILTER (loan_describe_int = 0) AS bad_loans,
            (avg(mid_rank) FILTER (loan_describe_int = 1) - (good_loans + 1) / 2) / nullif(bad_loans, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group} ORDER BY margin)
                + (count(*) OVER (PARTITION BY {group}, margin) - 1) / 2 AS mid_rank
            FROM {scores} WHERE {_IS_EVALUABLE})
        GROUP BY {group})"""


SAVED_MODEL_AUC = f"""
    WITH dated AS (SELECT *, {PERIOD} AS period FROM {SCORES_BY_MODEL} WHERE issue_d IS NOT NULL)
    SELECT * FROM {rank_sum_auc("dated", "model_id, period")}"""

# The exact AUC that ``approx_segment_auc`` estimates.
EXACT_SEGMENT_AUC = f"SELECT * FROM {rank_sum_auc(SCORES, 'region, term')}"

ROC_BY_CUTOFF = f"""
    WITH later AS (SELECT * FROM {SCORES} WHERE {_IS_EVALUABLE} AND issue_d > DATE '2017-12-01')
    SELECT *, good_approved / (SELECT nullif(count(*), 0) FROM later WHERE loan_describe_int = 1) AS true_positive_rate,
        bad_approved / (SELECT nullif(count(*), 0) FROM later WHERE loan_describe_int = 0) AS false_positive_rate,
        bad_approved / nullif(good_approved + bad_approved, 0) AS approved_bad_rate
    FROM (
        SELECT cutoff::int AS cutoff_percent, count(*) FILTER (loan_describe_int = 1) AS good_approved,
            count(*) FILTER (loan_describe_int = 0) AS bad_approved
        FROM range(101) cutoffs(cutoff) LEFT JOIN later ON probability > cutoff / 100 GROUP BY cutoff)"""

MONTHLY_MODEL_QUALITY = f"""
    WITH dated AS (
        SELECT *, date_trunc('month', issue_d)::date AS issue_month FROM {SCORES}
        WHERE {_IS_EVALUABLE} AND issue_d IS NOT NULL)
    SELECT issue_month, count(*) FILTER (loan_describe_int = 1 AND prediction = 1) AS good_approved,
        count(*) FILTER (loan_describe_int = 0 AND prediction = 1) AS bad_approved,
        count(*) FILTER (loan_describe_int = 1 AND prediction = 0) AS good_declined,
        count(*) FILTER (loan_describe_int = 0 AND prediction = 0) AS bad_declined,
        good_approved / nullif(good_approved + bad_approved, 0) AS precision_good,
        good_approved / nullif(good_approved + good_declined, 0) AS recall_good, auc
    FROM dated JOIN {rank_sum_auc("dated", "issue_month")} USING (issue_month) GROUP BY issue_month, auc"""

COMPARE_MODEL_VERSIONS = f"""
    SELECT o.model_id, o.prediction::int AS old_prediction, n.prediction::int AS new_prediction, count(*) AS n_loans,
        count(*) FILTER (n.loan_describe_int = 0) AS bad_loans, count(*) FILTER (n.loan_describe_int = 1) AS good_loans,
        sum(n.loan_amnt) AS loan_amnt_total
    FROM {SCORES_BY_MODEL} o JOIN {SCORES} n ON o.id = n.id AND o.model_id <> n.model_id
    WHERE n.margin IS NOT NULL GROUP BY o.model_id, o.prediction, n.prediction"""
