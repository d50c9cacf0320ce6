"""DuckDB SQL equivalents of the jobs in ``monitoring``."""

from lendmill.plans.common_sql import (
    CURRENT_MODEL,
    SCORES,
    unpivot,
    format_each,
    month,
    number,
)
from lendmill.schema import FEATURES, INT_COLUMNS

_FEATURE_NAMES = ", ".join(FEATURES)
_AS_DOUBLES = format_each("{0}::double AS {0}", FEATURES)
_WEIGHTED_SUM = " + ".join(
    f"m.w_{name} * {number(name, 'int' if name in INT_COLUMNS else 'double')}"
    for name in FEATURES
)

_SCORED_EXPORT = f"""(
    SELECT e.*, 1 / (1 + exp(-(m.intercept + {_WEIGHTED_SUM}
            + CASE WHEN term = m.term_a THEN m.term_a_weight ELSE 0 END
            + CASE WHEN term = m.term_b THEN m.term_b_weight ELSE 0 END))) AS probability,
        probability > m.threshold AS approved
    FROM (SELECT DISTINCT * FROM accepted_loans) e, {CURRENT_MODEL} m)"""

POPULATION_STABILITY = f"""
    WITH loans AS (
        SELECT issue_d, {_AS_DOUBLES}, margin FROM {SCORES} WHERE margin IS NOT NULL AND issue_d IS NOT NULL),
    cells AS (
        SELECT column_name AS variable, value,
            CASE WHEN issue_d > DATE '2017-12-01' THEN date_trunc('month', issue_d)::date END AS issue_month
        FROM {unpivot("loans", f"{_FEATURE_NAMES}, margin")}),
    baseline AS (
        SELECT variable, list(value ORDER BY value) AS sorted FROM cells WHERE issue_month IS NULL GROUP BY ALL),
    cuts AS (SELECT variable, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM baseline),
    binned AS (SELECT *, len([cut FOR cut IN cuts IF cut < value]) AS own_bin FROM cells JOIN cuts USING (variable)),
    shares AS (
        SELECT variable, issue_month, bin, count(*) AS n_loans,
            (count(*) FILTER (own_bin = bin) + 0.5::double) / (n_loans + 5) AS share
        FROM binned, range(10) bins(bin) GROUP BY variable, issue_month, bin)
    SELECT variable, m.issue_month, m.n_loans, sum((m.share - b.share) * ln(m.share / b.share)) AS psi
    FROM shares m JOIN shares b USING (variable, bin)
    WHERE m.issue_month IS NOT NULL AND b.issue_month IS NULL GROUP BY ALL"""

EXPLAIN_DECLINED_LOANS = f"""
    WITH loans AS (SELECT id, issue_d, prediction, {_AS_DOUBLES} FROM {SCORES} WHERE margin IS NOT NULL),
    cells AS {unpivot("loans", _FEATURE_NAMES)},
    typical AS (
        SELECT column_name, avg(value) AS typical_value FROM cells WHERE issue_d <= DATE '2017-12-01' GROUP BY ALL),
    model AS (SELECT {format_each("w_{0} AS {0}", FEATURES)} FROM {CURRENT_MODEL}),
    weighed AS (
        SELECT id, column_name AS feature, c.value AS feature_value, typical_value,
            w.value * (c.value - typical_value) AS contribution
        FROM cells c JOIN typical USING (column_name) JOIN {unpivot("model")} w USING (column_name) WHERE prediction = 0)
    SELECT id, feature,
        row_number() OVER (PARTITION BY id ORDER BY round(contribution, 9), feature)::int AS reason_rank,
        feature_value, typical_value, contribution
    FROM weighed WHERE round(contribution, 9) < 0"""

SCORING_HEALTH_ALERTS = """
    WITH runs AS (
        SELECT run_at::date AS scoring_day, NOT bool_or(EXISTS (
            SELECT * FROM pred_loan_data
            WHERE loan_data_id = loan_id AND created_at >= run_at
                AND created_at < run_at + INTERVAL 10 MINUTE)) AS failed
        FROM polled_ids GROUP BY run_at),
    days AS (
        SELECT unnest(generate_series(min(scoring_day), max(scoring_day), INTERVAL 1 DAY))::date AS scoring_day
        FROM runs),
    daily AS (
        SELECT scoring_day, (SELECT count(*) FROM runs r WHERE r.scoring_day = d.scoring_day)::double AS runs,
            (SELECT count(*) FROM runs r WHERE r.scoring_day = d.scoring_day AND failed)::double AS failed_runs,
            count(id)::double AS predictions,
            avg((prediction = '1.0')::double) FILTER (prediction IN ('1.0', '0.0')) AS approval_rate
        FROM days d LEFT JOIN pred_loan_data ON created_at::date = scoring_day GROUP BY scoring_day)
    SELECT scoring_day, metric, metric_value,
        CASE WHEN count(metric_value) OVER earlier >= 7 THEN avg(metric_value) OVER earlier END AS baseline,
        coalesce(abs(metric_value - baseline) > 3 * stddev_samp(metric_value) OVER earlier + 1e-9, false) AS alert
    FROM daily UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (runs, failed_runs, predictions, approval_rate))
    WINDOW earlier AS (PARTITION BY metric ORDER BY scoring_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)"""

RUNNING_LOANS_AT_RISK = f"""
    SELECT region, grade, count(*) AS n_loans, count(probability) AS n_scored,
        count(*) FILTER (NOT approved) AS predicted_bad, coalesce(sum(owed), 0) AS outstanding,
        coalesce(sum(owed) FILTER (probability IS NULL), 0) AS unscored_outstanding,
        coalesce(sum(owed * (1 - probability)), 0) AS principal_at_risk
    FROM (SELECT *, {number("out_prncp")} AS owed FROM {_SCORED_EXPORT}) s LEFT JOIN state_regions USING (addr_state)
    WHERE loan_status = 'Current' AND NOT EXISTS (
        SELECT * FROM accepted_loans f WHERE f.id = s.id AND f.loan_status NOT IN ('Current', 'Oct-2015'))
    GROUP BY region, grade"""

DECISION_COST_REPORT = f"""
    WITH loans AS (
        SELECT year({month("issue_d")})::int AS issue_year, approved,
            regexp_replace(loan_status, '^Does not meet the credit policy[.] Status:', '') AS status,
            {number("total_pymnt")} - {number("funded_amnt")} AS gain
        FROM {_SCORED_EXPORT})
    SELECT issue_year, count(*) AS n_loans, count(*) FILTER (NOT approved) AS n_declined,
        coalesce(sum(gain) FILTER (status = 'Fully Paid' AND approved), 0) AS profit_earned,
        coalesce(sum(gain) FILTER (status = 'Fully Paid' AND NOT approved), 0) AS profit_forgone,
        coalesce(sum(-gain) FILTER (status = 'Charged Off' AND approved), 0) AS loss_incurred,
        coalesce(sum(-gain) FILTER (status = 'Charged Off' AND NOT approved), 0) AS loss_avoided
    FROM loans WHERE status IN ('Fully Paid', 'Charged Off') AND gain IS NOT NULL AND approved IS NOT NULL
    GROUP BY issue_year"""
