"""DuckDB SQL reference queries that compute the final results of the jobs in ``streams`` as a single batch."""

from lendmill.plans.common_sql import LATEST_PREDICTIONS, MESSAGES, SCORES

_RUN_START = "to_timestamp(floor(epoch(sent_at) / 300) * 300)"
_HOUR_START = "to_timestamp(floor(epoch(sent_at) / 3600) * 3600)"

PARSE_REQUEST_STREAM = f"""
    SELECT msg_partition, msg_offset, sent_at, parse_status, loan_id, loan_amnt, purpose FROM {MESSAGES}"""

STREAM_REQUEST_DEMAND = f"""
    SELECT {_RUN_START} AS run_start, purpose, count(*) AS n_requests,
        coalesce(sum(TRY_CAST(loan_amnt AS int)), 0)::bigint AS amount_total,
        count(*) - count(TRY_CAST(loan_amnt AS int)) AS n_without_amount
    FROM {MESSAGES} WHERE loan_id IS NOT NULL GROUP BY run_start, purpose"""

STREAM_REQUESTED_LOANS = f"""
    SELECT loan_id, count(*) AS n_requests, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
        list(purpose ORDER BY sent_at, msg_partition, msg_offset)[-1] AS last_purpose
    FROM {MESSAGES} WHERE loan_id IS NOT NULL GROUP BY loan_id"""

STREAM_CONSUMER_PROGRESS = """
    SELECT msg_partition, count(*) AS n_deliveries, count(DISTINCT msg_offset) AS n_messages,
        n_deliveries - n_messages AS n_redelivered, min(msg_offset) AS first_offset,
        max(msg_offset) + 1 AS next_offset, next_offset - first_offset - n_messages AS n_missing,
        max(sent_at) AS latest_sent_at
    FROM loan_requests GROUP BY msg_partition"""

STREAM_APPROVALS_BY_REGION = f"""
    SELECT {_HOUR_START} AS hour_start, region, count(*) AS n_requests, count(*) FILTER (prediction = 1) AS approved,
        approved / n_requests AS approval_rate, avg(probability) AS mean_probability
    FROM {MESSAGES} JOIN {SCORES} ON id = loan_id WHERE margin IS NOT NULL GROUP BY hour_start, region"""

SCORE_REQUEST_STREAM = f"""
    SELECT DISTINCT {_RUN_START} AS run_start, id AS loan_data_id, prediction
    FROM {MESSAGES} JOIN {SCORES} ON id = loan_id WHERE margin IS NOT NULL"""

RESUME_SCORING_STREAM = f"""
    SELECT msg_partition, msg_offset, loan_id,
        CASE WHEN loan_id IS NULL THEN 'no_id' WHEN id IS NULL THEN 'unknown_loan'
            WHEN margin IS NULL THEN 'unscorable' ELSE 'scored' END AS outcome, prediction
    FROM {MESSAGES} LEFT JOIN {SCORES} ON id = loan_id"""

SCORE_AS_CONSUMER_GROUP = f"""
    WITH bounds AS (
        SELECT msg_partition, max(msg_offset) + 1 AS next_offset,
            coalesce(min(msg_offset) FILTER (epoch(sent_at) >= epoch(DATE '2025-11-02')), next_offset) AS start_offset
        FROM loan_requests GROUP BY msg_partition)
    SELECT b.msg_partition, start_offset, next_offset, count(msg_offset) AS n_consumed, count(margin) AS n_scored,
        count(*) FILTER (prediction = 1) AS approved
    FROM bounds b LEFT JOIN {MESSAGES} m ON m.msg_partition = b.msg_partition AND msg_offset >= start_offset
    LEFT JOIN {SCORES} ON id = loan_id GROUP BY b.msg_partition, start_offset, next_offset"""

UPSERT_PREDICTION_VIEW = f"""
    SELECT id, region, purpose, term, loan_amnt, prediction_id, prediction, created_at
    FROM loan_data JOIN {LATEST_PREDICTIONS} USING (id)"""
